"""Spike detection: sudden deviations from a machine's recent sensor values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetspark.operators.feed import (
    SAMPLE_ORDER,
    deduplicate_deliveries,
    has_machine_and_sample_time,
)
from fleetspark.operators.ordering import LEAD_IN, Blocks
from fleetspark.operators.ranges import Ranges

# A value's baseline is the median of this many preceding values.
BASELINE_WINDOW_SIZE = 5

_SPIKES_SCHEMA = (
    "reading_no bigint, sensor string, id_machine string, sampleperiod timestamp, "
    "sensor_value double, baseline double"
)


def find_spikes(
    feed: DataFrame, ranges: Ranges, range_fraction: float = 0.5
) -> DataFrame:
    """Find values that deviate from their baseline by more than a fraction of the sensor's range.

    Spark partitions and sorts the readings; NumPy computes the rolling medians per batch. The SQL
    equivalent needs sixty null-skipping ``lag`` columns and is several times as expensive.
    """
    thresholds = {
        name: (bounds.high - bounds.low) * range_fraction
        for name, bounds in ranges.items()
    }

    def find_sensor_spikes(series: pa.Table, sensor: str) -> pa.Table:
        values = series[sensor].to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(
            values[:-1], BASELINE_WINDOW_SIZE
        )
        baseline = np.sort(windows)[:, BASELINE_WINDOW_SIZE // 2]
        spike_indices = np.flatnonzero(
            np.abs(values[BASELINE_WINDOW_SIZE:] - baseline) > thresholds[sensor]
        )
        window_starts = series.take(spike_indices)
        candidates = series.take(spike_indices + BASELINE_WINDOW_SIZE)
        same_machine = (
            window_starts["id_machine"].to_numpy()
            == candidates["id_machine"].to_numpy()
        )
        spikes = {
            "reading_no": candidates["reading_no"],
            "sensor": pa.repeat(sensor, len(spike_indices)),
            "id_machine": candidates["id_machine"],
            "sampleperiod": candidates["sampleperiod"],
            "sensor_value": candidates[sensor],
            "baseline": baseline[spike_indices],
        }
        return pa.table(spikes).filter(same_machine & ~candidates[LEAD_IN].to_numpy())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_buffers: dict[str, list[pa.RecordBatch]] = {
            sensor: [] for sensor in thresholds
        }
        for batch in batches:
            for sensor in thresholds:
                non_null_batch = batch.select(
                    ["id_machine", *SAMPLE_ORDER, LEAD_IN, sensor]
                ).drop_null()
                series = pa.Table.from_batches(
                    [*lookback_buffers[sensor], non_null_batch]
                )
                lookback_buffers[sensor] = series[-BASELINE_WINDOW_SIZE:].to_batches()
                if len(series) > BASELINE_WINDOW_SIZE:
                    yield from find_sensor_spikes(series, sensor).to_batches()

    blocks = Blocks.of(feed, "id_machine", SAMPLE_ORDER)
    readings = (
        deduplicate_deliveries(feed)
        .where(has_machine_and_sample_time())
        .drop("received_at")
    )
    return (
        blocks.gather_with_lead_in(readings, BASELINE_WINDOW_SIZE, sparse=list(ranges))
        .sortWithinPartitions(*blocks.keys, *blocks.order)
        .mapInArrow(scan_partition, _SPIKES_SCHEMA)
    )
