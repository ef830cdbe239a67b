"""Range alerts and drift detection on the live feed, using sample time as event time.

Both consume the timely, deduplicated readings from :mod:`fleetspark.streaming.deliveries`. Data
sampled before the watermark is *final*: no later batch adds to it, and its state is evicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from fleetspark.functions.basics import nested_literal, named_struct
from fleetspark.functions.clock import to_micros, interval_start
from fleetspark.operators import drift
from fleetspark.operators.feed import SAMPLE_ORDER
from fleetspark.operators.ordering import Blocks
from fleetspark.operators.ranges import Ranges, at_cutoff
from fleetspark.operators.reshape import summarize_per_sensor
from fleetspark.sources.scratch import materialize
from fleetspark.sources.store import Store
from fleetspark.streaming.deliveries import WATERMARK_DELAY, start_timely_streams
from fleetspark.streaming.floods import splitting_floods
from fleetspark.streaming.renewal import Renewing
from fleetspark.streaming.runner import Output, Streams
from fleetspark.streaming.state import POOLS, Update, decided_once, findings, with_state

# Drift detection splits a flooding (hot-key) machine's readings into event-time slices this long.
SLICE_DURATION = timedelta(seconds=2)

_UNSLICED = 2**63 - 1
_MINUTES_SCHEMA = (
    "id_machine string, minute_start timestamp, sensor string, breaches bigint, "
    "value_count bigint, min_value double, max_value double, batch bigint"
)
_RUNS_SCHEMA = (
    "id_machine string, slice_end bigint, sensor string, "
    "first_time bigint, first_number bigint, first_value double, "
    "last_time bigint, last_number bigint, last_value double, "
    "step_count bigint, at_edge boolean, final boolean"
)
# Each reading or run is one NumPy record that refers to its machine by index into ``machines``.
_DRIFT_STATE_SCHEMA = (
    "machines array<string>, unsettled array<binary>, open_runs array<binary>"
)


def start_range_alerts(feed: DataFrame, ranges: Ranges, output: Output) -> Streams:
    """Count out-of-range values per machine, sensor and one-minute event-time window.

    A window is written on its first breach, and again whenever it receives more values.
    """

    def count_breaches(sensor: str) -> Column:
        value = col(sensor)
        normal_range = ranges[sensor]
        return count_if((value < normal_range.low) | (value >= normal_range.high))

    def start_query(readings: DataFrame, query_output: Output) -> StreamingQuery:
        watermarked = readings.withWatermark(
            "sampleperiod", f"{WATERMARK_DELAY.seconds} seconds"
        )
        aggregates = {"value_count": count, "min_value": F.min, "max_value": F.max}
        minute_stats = summarize_per_sensor(
            watermarked.withColumn("minute", window("sampleperiod", "1 minute")),
            ranges,
            ["id_machine", "minute"],
            breaches=count_breaches,
            **aggregates,
        )
        alerts = minute_stats.where("breaches > 0").withColumn(
            "minute_start", col("minute.start")
        )
        return query_output.append_batches(
            alerts.drop("minute"), "range_alerts", mode="update"
        )

    return start_timely_streams(feed, output, start_query)


def read_range_alerts(store: Store) -> DataFrame:
    """Return the latest range alert for each machine, minute and sensor."""
    keys = "id_machine", "minute_start", "sensor"
    metrics = struct("breaches", "value_count", "min_value", "max_value")
    return (
        store.read("range_alerts", _MINUTES_SCHEMA)
        .groupBy(*keys)
        .agg(max_by(metrics, "batch").alias("figures"))
        .select(*keys, "figures.*")
        .select("*", at_cutoff("max_value"))
    )


def _make_run_tracker(sensors: Sequence[str]) -> Update:
    """Build a state update function that splits a pool's values into rising, falling or flat runs.

    State holds the pending readings and, per machine and sensor, the endpoints of the last run of
    final readings, so it stays small however long a run lasts. A slice is finalised as a whole. Its
    first and last runs may continue into adjacent slices, so they are emitted with ``at_edge`` set,
    along with a zero-step run spanning the gap between them. An unsliced machine's open run is also
    marked ``at_edge``, as it continues into a slice if the machine becomes a hot key. Only machines
    with new or newly finalised readings produce output.
    """
    columns = StructType.fromDDL(_RUNS_SCHEMA).names
    sensor_names = np.array(sensors, object)
    order_fields = [("time", "<i8"), ("number", "<i8")]
    point_dtype = np.dtype([*order_fields, ("value", "<f8")])
    reading_dtype = np.dtype(
        [("machine", "<i4"), *order_fields, ("values", "<f8", (len(sensors),))]
    )
    run_dtype = np.dtype(
        [
            ("series", "<i4"),
            ("first", point_dtype),
            ("last", point_dtype),
            ("steps", "<i8"),
        ]
    )

    def get_direction(runs: np.ndarray) -> np.ndarray:
        first = runs["first"]["value"]
        last = runs["last"]["value"]
        return (last > first).astype(np.int8) - (last < first)

    def is_first(runs: np.ndarray) -> np.ndarray:
        return np.diff(runs["series"], prepend=-1) != 0

    def is_last(runs: np.ndarray) -> np.ndarray:
        return np.diff(runs["series"], append=-1) != 0

    def extend_runs(open_runs: np.ndarray, readings: np.ndarray) -> np.ndarray:
        """Return the runs of each (machine, sensor) series after appending later readings."""
        row_indices, sensor_indices = np.nonzero(~np.isnan(readings["values"]))
        new_segments = np.zeros(len(row_indices), run_dtype)
        new_segments["series"] = (
            readings["machine"][row_indices] * len(sensor_names) + sensor_indices
        )
        for name, _ in order_fields:
            new_segments["last"][name] = readings[name][row_indices]
        new_segments["last"]["value"] = readings["values"][row_indices, sensor_indices]
        new_segments["first"] = new_segments["last"]
        segments = np.concatenate([open_runs, new_segments])
        segments = segments.take(np.argsort(segments["series"], kind="stable"))
        is_run_start = is_first(segments)
        successors = np.flatnonzero(~is_run_start)
        segments["first"][successors], segments["steps"][successors] = (
            segments["last"].take(successors - 1),
            1,
        )
        directions = get_direction(segments)
        is_run_start[successors] = (segments["steps"][successors - 1] > 0) & (
            directions[successors] != directions[successors - 1]
        )
        runs = segments.compress(is_run_start)
        runs["last"] = segments["last"].compress(np.roll(is_run_start, -1))
        runs["steps"] = np.add.reduceat(segments["steps"], np.flatnonzero(is_run_start))
        return runs

    def classify_runs(
        runs: np.ndarray, is_final: bool, is_slice: bool
    ) -> Iterator[tuple]:
        first_mask = is_first(runs)
        last_mask = is_last(runs)
        at_edge = last_mask | (first_mask & is_slice)
        yield runs[at_edge], True, is_final
        yield runs[~at_edge & (get_direction(runs) != 0)], False, is_final
        if is_slice:
            gap_runs = runs[first_mask]
            gap_runs["first"] = gap_runs["last"]
            gap_runs["last"], gap_runs["steps"] = runs["first"][last_mask], 0
            yield gap_runs[
                np.flatnonzero(last_mask) - np.flatnonzero(first_mask) > 1
            ], True, is_final

    def build_output(
        run_groups: list[tuple], machines: np.ndarray, slice_end: int
    ) -> pd.DataFrame:
        run_arrays, *flags = zip(*run_groups, strict=True)
        runs = np.concatenate(run_arrays)
        sizes = list(map(len, run_arrays))
        machine_indices, sensor_indices = np.divmod(runs["series"], len(sensor_names))
        endpoints = (
            runs[end][name] for end in ("first", "last") for name in point_dtype.names
        )
        flag_columns = (np.repeat(flag, sizes) for flag in flags)
        values = (
            machines[machine_indices],
            slice_end,
            sensor_names[sensor_indices],
            *endpoints,
            runs["steps"],
            *flag_columns,
        )
        return pd.DataFrame(dict(zip(columns, values, strict=True)))

    def load_state_and_input(
        batches: Iterator[pd.DataFrame], state: GroupState
    ) -> tuple[np.ndarray, ...]:
        """Return the pool's machine IDs, open runs, buffered readings and new readings."""
        machines, buffered, open_runs = state.get if state.exists else ([], [], [])
        index_by_machine = {name: index for index, name in enumerate(machines)}
        incoming = [np.zeros(0, reading_dtype)]
        for batch in filter(len, batches):
            records, machine_ids = (
                np.zeros(len(batch), reading_dtype),
                batch["id_machine"].tolist(),
            )
            records["machine"] = [
                index_by_machine.setdefault(name, len(index_by_machine))
                for name in machine_ids
            ]
            records["time"], records["number"] = (
                batch["time"].to_numpy(),
                batch["reading_no"].to_numpy(),
            )
            records["values"] = batch[list(sensors)].to_numpy()
            incoming.append(records)
        return (
            np.array(list(index_by_machine), object),
            np.frombuffer(b"".join(open_runs), run_dtype),
            np.frombuffer(b"".join(buffered), reading_dtype),
            np.concatenate(incoming),
        )

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        machines, open_runs, buffered, incoming = load_state_and_input(batches, state)
        readings = np.concatenate([buffered, incoming])
        readings = readings.take(np.lexsort((readings["number"], readings["time"])))
        slice_end = int(key[1])
        watermark = state.getCurrentWatermarkMs() * 1000
        is_slice = slice_end != _UNSLICED
        is_closed = slice_end <= watermark
        num_final = (
            0
            if is_slice and not is_closed
            else np.searchsorted(readings["time"], watermark)
        )
        final_readings = readings[:num_final]
        pending_readings = readings[num_final:]
        runs = extend_runs(open_runs, final_readings)
        if is_closed:
            state.remove()
            run_groups = list(classify_runs(runs, True, is_slice))
        else:
            open_runs, closed_runs = (
                runs[is_last(runs)],
                runs[~is_last(runs) & (get_direction(runs) != 0)],
            )
            encoded_state = (
                array.view(f"V{array.itemsize}").tolist()
                for array in (pending_readings, open_runs)
            )
            state.update((machines.tolist(), *encoded_state))
            if len(pending_readings):
                timeout_micros = (
                    slice_end if is_slice else int(pending_readings["time"][0])
                )
                state.setTimeoutTimestamp(timeout_micros // 1000 + 1)
            has_updates = np.zeros(len(machines), bool)
            has_updates[incoming["machine"]] = has_updates[
                final_readings["machine"]
            ] = True
            pending_runs = extend_runs(open_runs, pending_readings)
            pending_runs = pending_runs[
                has_updates[pending_runs["series"] // len(sensor_names)]
            ]
            run_groups = [
                (closed_runs, False, True),
                *classify_runs(pending_runs, False, is_slice),
            ]
        if len(output_df := build_output(run_groups, machines, slice_end)):
            yield output_df

    return update


def _get_slicing_start_times(store: Store, machines: Sequence[str]) -> dict[str, int]:
    """Return, per machine, a sample time in microseconds later than all its published values.

    Slicing from that time ensures a replayed batch keeps the keys it was published under.
    """
    defaults = dict.fromkeys(machines, -_UNSLICED)
    published_runs = store.read("runs", _RUNS_SCHEMA).where(
        col("id_machine").isin(*machines)
    )
    return defaults | dict(
        published_runs.groupBy("id_machine").agg(F.max("last_time") + 1).collect()
    )


def start_drift(
    feed: DataFrame,
    sensors: Sequence[str],
    output: Output,
    hot_machines: Sequence[str] = (),
    num_pools: int = POOLS,
) -> Streams:
    """Detect rising and falling runs in event-time order, even when readings arrive out of order.

    Machines are hashed into ``num_pools`` state keys. That count is fixed on the first start.
    """
    num_pools = decided_once(
        output.store.spark, output.checkpoint, "pools", lambda: num_pools
    )

    def track_runs(
        readings: DataFrame, slicing_start_times: dict[str, int]
    ) -> StreamingQuery:
        event_time = unix_micros("sampleperiod").alias("time")
        slicing_start = try_element_at(
            nested_literal(slicing_start_times, "map<string, bigint>"),
            col("id_machine"),
        )
        slice_end = unix_micros(
            interval_start("sampleperiod", SLICE_DURATION)
        ) + to_micros(SLICE_DURATION)
        slice_key = (
            when(event_time >= slicing_start, slice_end)
            .otherwise(_UNSLICED)
            .alias("slice_end")
        )
        pool = pmod(F.hash("id_machine"), num_pools).alias("pool")
        runs = with_state(
            readings.select(
                pool, slice_key, "id_machine", event_time, "reading_no", *sensors
            ),
            ["pool", "slice_end"],
            _make_run_tracker(sensors),
            _RUNS_SCHEMA,
            _DRIFT_STATE_SCHEMA,
            watermark=(timestamp_micros("time"), WATERMARK_DELAY),
        )
        return replace(output, when_idle=True).append_batches(runs, "runs")

    def start_query(readings: DataFrame, query_output: Output) -> Renewing:
        return splitting_floods(
            readings,
            query_output,
            hot_machines,
            partial(_get_slicing_start_times, query_output.store),
            track_runs,
        )

    return start_timely_streams(feed, output, start_query)


def _merge_boundary_runs(boundary_runs: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Merge runs across slice boundaries with the batch operator, as one weighted step each."""
    endpoints = explode(array_distinct(F.array("first", "last"))).alias("point")
    sensor_columns = (
        when(col("sensor") == name, col("point.value")).alias(name) for name in sensors
    )
    points = boundary_runs.select("id_machine", "sensor", endpoints).select(
        "id_machine", *(f"point.{name}" for name in SAMPLE_ORDER), *sensor_columns
    )
    steps = drift.steps(points, sensors, Blocks.of(points, "id_machine", SAMPLE_ORDER))
    step_counts = boundary_runs.select(
        "sensor", "first", "last", col("step_count").alias("stands_for")
    )
    weighted_steps = steps.join(step_counts, ["sensor", "first", "last"], "left")
    weighted_steps = weighted_steps.withColumn(
        "step_count", coalesce("stands_for", "step_count")
    )
    return drift.join_steps(weighted_steps)


def read_drift_episodes(
    store: Store, min_steps: int = drift.SUSTAINED_STEPS, include_open: bool = True
) -> DataFrame:
    """Return the drift episodes of at least ``min_steps`` steps detected by the stream.

    If ``include_open`` is False, only readings finalised by the watermark are considered.
    """

    def build_endpoint(end: str) -> Column:
        time = timestamp_micros(f"{end}_time")
        number = f"{end}_number"
        return named_struct(
            sampleperiod=time, reading_no=number, value=f"{end}_value"
        ).alias(end)

    read_runs = partial(
        findings, store, "runs", _RUNS_SCHEMA, ["id_machine", "slice_end"]
    )
    stored_runs = read_runs(include_open)
    is_slice = col("slice_end") != _UNSLICED
    if not include_open:
        # A finalised slice also finalises the run that was open when slicing began.
        unsliced_open_runs = read_runs().where(col("at_edge") & ~is_slice)
        stored_runs = stored_runs.unionByName(
            unsliced_open_runs.join(
                stored_runs.where(is_slice), "id_machine", "left_semi"
            )
        )
    columns = (
        "id_machine",
        "sensor",
        build_endpoint("first"),
        build_endpoint("last"),
        "step_count",
    )
    runs = stored_runs.where("NOT at_edge").select(*columns)
    boundary_runs = materialize(stored_runs.where("at_edge").select(*columns))
    if sensors := sorted(
        row.sensor for row in boundary_runs.select("sensor").distinct().collect()
    ):
        runs = runs.unionByName(_merge_boundary_runs(boundary_runs, sensors))
    return drift.runs_to_episodes(runs.where(col("step_count") >= max(min_steps, 1)))
