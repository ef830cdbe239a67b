"""Event-time aggregations over the document stream: tick statistics and reporting sessions.

Both keep their state in Spark's state store, and neither drops late documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    make_interval,
    max_by,
    session_window,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from fleetspark.functions.clock import TICK, to_micros
from fleetspark.operators.readings import with_machine_id
from fleetspark.operators.throughput import batch_size_aggregates
from fleetspark.sources.store import Store
from fleetspark.streaming.runner import Output
from fleetspark.streaming.state import Update, findings, with_state

# A machine's session ends when it is inactive for longer than this.
SESSION_GAP = timedelta(seconds=30)

_TICKS_SCHEMA = "tick_start timestamp, tick_end timestamp, docs bigint, body_bytes bigint, batch bigint"

# Timestamps in sessions and partial sessions are epoch microseconds.
_PARTIAL_SESSIONS_SCHEMA = (
    "id_machine string, started bigint, ended bigint, readings bigint"
)
_SESSIONS_SCHEMA = f"{_PARTIAL_SESSIONS_SCHEMA}, final boolean"
_SESSION_STATE_SCHEMA = "sessions array<array<bigint>>"


def start_tick_statistics(documents: DataFrame, output: Output) -> StreamingQuery:
    """Write the document count and total size per tick, emitting an update whenever they grow.

    State is one row per tick regardless of fleet size, so no watermark is needed.
    """
    ticks = documents.groupBy(F.window("created_on", f"{TICK.seconds} seconds")).agg(
        *batch_size_aggregates()
    )
    bounds = (col("window")[side].alias(f"tick_{side}") for side in ("start", "end"))
    updates = ticks.select(*bounds, "docs", "body_bytes")
    return output.append_batches(updates, "ticks", mode="update")


def read_tick_statistics(store: Store) -> DataFrame:
    """Return the latest statistics for each tick."""
    latest_values = (
        max_by(name, "batch").alias(name) for name in ("docs", "body_bytes")
    )
    return (
        store.read("ticks", _TICKS_SCHEMA)
        .groupBy("tick_start", "tick_end")
        .agg(*latest_values)
    )


def _make_session_combiner(
    gap_micros: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a map-side combiner that merges readings into partial sessions to limit hot-key skew."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            machine_indices = batch["id_machine"].dictionary_encode().indices.to_numpy()
            order = np.lexsort((batch["time"].to_numpy(), machine_indices))
            times = batch["time"].to_numpy()[order]
            boundaries = (
                np.flatnonzero(
                    (np.diff(machine_indices[order]) != 0)
                    | (np.diff(times) > gap_micros)
                )
                + 1
            )
            starts = np.append(0, boundaries)
            ends = np.append(boundaries, len(times))
            session_columns = {
                "started": times[starts],
                "ended": times[ends - 1],
                "readings": ends - starts,
            }
            yield pa.record_batch(
                {"id_machine": batch["id_machine"].take(order[starts])}
                | session_columns
            )

    return combine


def _make_session_tracker(gap_micros: int) -> Update:
    """Build a state update function that merges partial sessions into a machine's open sessions.

    A session closes once the watermark passes its end time plus the gap.
    """
    columns = ["started", "ended", "readings"]

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        partial_sessions = list(state.get[0]) if state.exists else []
        for batch in batches:
            partial_sessions += map(
                list, zip(*(batch[name].tolist() for name in columns), strict=True)
            )
        sessions = []
        for started, ended, reading_count in sorted(partial_sessions):
            if sessions and started - sessions[-1][1] <= gap_micros:
                started, previous_end, previous_count = sessions.pop()
                ended = max(ended, previous_end)
                reading_count = reading_count + previous_count
            sessions.append([started, ended, reading_count])
        expiry_cutoff = state.getCurrentWatermarkMs() * 1000 - gap_micros
        if open_sessions := [
            session for session in sessions if session[1] >= expiry_cutoff
        ]:
            state.update((open_sessions,))
            state.setTimeoutTimestamp((open_sessions[0][1] + gap_micros) // 1000 + 1)
        else:
            state.remove()
        rows = [(key[0], *session, session[1] < expiry_cutoff) for session in sessions]
        yield pd.DataFrame(rows, columns=["id_machine", *columns, "final"])

    return update


def start_sessions(
    documents: DataFrame,
    output: Output,
    lateness: timedelta = TICK,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Write each machine's sessions, in which consecutive readings are at most ``gap`` apart.

    An event-time timeout closes a session and evicts its state once any document is
    ``gap + lateness`` past the session's end.
    """
    partial_sessions = (
        with_machine_id(documents)
        .where(isnotnull("id_machine"))
        .select("id_machine", unix_micros("created_on").alias("time"))
        .mapInArrow(_make_session_combiner(to_micros(gap)), _PARTIAL_SESSIONS_SCHEMA)
    )
    tracker = _make_session_tracker(to_micros(gap))
    watermark = (timestamp_micros("ended"), lateness)
    sessions = with_state(
        partial_sessions,
        ["id_machine"],
        tracker,
        _SESSIONS_SCHEMA,
        _SESSION_STATE_SCHEMA,
        watermark,
    )
    return replace(output, when_idle=True).append_batches(sessions, "sessions")


def reporting_sessions(
    store: Store, gap: timedelta = SESSION_GAP, include_open: bool = True
) -> DataFrame:
    """Return one row per session, or per closed session if ``include_open`` is False.

    A document that arrives after its session has closed is written as a separate session. This
    function merges it with any sessions within ``gap`` of it.
    """
    sessions = findings(
        store, "sessions", _SESSIONS_SCHEMA, ["id_machine"], include_open
    )
    window_micros = (col("ended") - col("started") + to_micros(gap)).cast(
        "decimal(18, 0)"
    )
    window = session_window("started_at", make_interval(secs=window_micros / 1_000_000))
    return (
        sessions.withColumn("started_at", timestamp_micros("started"))
        .groupBy("id_machine", window)
        .agg(
            F.min("started_at").alias("started_at"),
            timestamp_micros(F.max("ended")).alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .drop("session_window")
    )
