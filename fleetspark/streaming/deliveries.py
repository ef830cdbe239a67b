"""Feed deduplication and late-data filtering for the sensor streams.

The ingest query tracks reading numbers as bitmaps in Spark's state store and appends each reading's
first delivery to the ``deliveries`` table. Rejected readings go to the ``timely=false`` partition:
those with a missing machine ID or sample time, with clock skew, or so far out of arrival order that
their event time is already finalised. A downstream query reads the timely rows, so its watermark
drops nothing.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from fleetspark.functions.basics import finite
from fleetspark.functions.clock import TICK, to_micros
from fleetspark.operators.feed import CLOCK_TOLERANCE, is_timely
from fleetspark.schemas import FEED_SCHEMA, SENSORS
from fleetspark.sources.parquet import read_parquet
from fleetspark.sources.store import Store
from fleetspark.streaming.runner import Output, Streams
from fleetspark.streaming.state import Update, pack, unpack, with_state

# A timely reading's sample time never lags this far behind that of a reading in an earlier batch.
WATERMARK_DELAY = 2 * CLOCK_TOLERANCE + TICK

# Duplicates are detected for at least this long after the first delivery.
DEDUP_STATE_TTL = timedelta(days=7)

_BLOCK_BITS = 12
_DELIVERIES_SCHEMA = "reading_no bigint, arrival bigint, packed string, " + ", ".join(
    f"{sensor} double" for sensor in SENSORS
)


def _make_batch_deduplicator() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a function keeping each reading's first delivery per Arrow batch, to reduce shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("arrival")
            yield sorted_batch.take(
                np.unique(sorted_batch["reading_no"].to_numpy(), return_index=True)[1]
            )

    return deduplicate


def _make_stateful_deduplicator() -> Update:
    """Build a state update function that deduplicates with a bitmap per block of reading numbers."""
    block_size = 2**_BLOCK_BITS
    ttl_ms = DEDUP_STATE_TTL // timedelta(milliseconds=1)
    columns = ["reading_no", "arrival", "packed", *SENSORS]

    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        bitmap, latest_ms = state.get if state.exists else (bytes(block_size // 8), 0)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        deduplicated = None
        for batch in batches:
            deduplicated = (
                pd.concat([deduplicated, batch])
                .sort_values("arrival")
                .drop_duplicates("reading_no")
            )
        offsets = deduplicated["reading_no"].to_numpy() % block_size
        watermark_ms = state.getCurrentWatermarkMs()
        new_readings, seen[offsets] = deduplicated[seen[offsets] == 0], 1
        latest_ms = max(
            latest_ms, watermark_ms, int(deduplicated["arrival"].max()) // 1000
        )
        state.update((np.packbits(seen).tobytes(), latest_ms))
        state.setTimeoutTimestamp(latest_ms + ttl_ms)
        yield new_readings[columns].assign(watermark=watermark_ms * 1000)

    return update


def _start_ingest_query(feed: DataFrame, output: Output) -> StreamingQuery:
    passthrough_schema = feed.drop("reading_no", "received_at", *SENSORS).schema
    deliveries = (
        feed.withColumns({sensor: finite(col(sensor)) for sensor in SENSORS})
        .withColumn("arrival", unix_micros("received_at"))
        .select("reading_no", "arrival", pack(passthrough_schema), *SENSORS)
        .mapInArrow(_make_batch_deduplicator(), _DELIVERIES_SCHEMA)
        .withColumn("block", shiftright("reading_no", _BLOCK_BITS))
    )
    arrival_time = timestamp_micros("arrival")
    deduplicated = with_state(
        deliveries,
        ["block"],
        _make_stateful_deduplicator(),
        output=f"{_DELIVERIES_SCHEMA}, watermark bigint",
        state="seen binary, newest bigint",
        watermark=(arrival_time, TICK),
    )
    is_within_watermark = unix_micros("sampleperiod") >= col("watermark") - to_micros(
        CLOCK_TOLERANCE
    )
    classified = (
        unpack(deduplicated, passthrough_schema)
        .withColumn("received_at", arrival_time)
        .select(*feed.columns, (is_timely() & is_within_watermark).alias("timely"))
    )
    return output.append_files(classified, "deliveries", ["timely"])


def start_timely_streams(
    feed: DataFrame,
    output: Output,
    start_query: Callable[[DataFrame, Output], StreamingQuery],
) -> Streams:
    """Start the deduplicating ingest query and run ``start_query`` on its timely readings."""

    def start_downstream(query_output: Output) -> StreamingQuery:
        reader = query_output.store.spark.readStream.schema(
            f"{FEED_SCHEMA}, timely boolean"
        )
        return start_query(
            reader.parquet(f"{query_output.store.root}/deliveries").where("timely"),
            query_output,
        )

    return output.chain(
        lambda query_output: _start_ingest_query(feed, query_output), start_downstream
    )


def read_rejected_deliveries(store: Store) -> DataFrame:
    """Return the first deliveries rejected as untimely or missing a machine ID or sample time."""
    deliveries = read_parquet(
        store.spark, f"{store.root}/deliveries", f"{FEED_SCHEMA}, timely boolean"
    )
    return deliveries.where("NOT timely").drop("timely")
