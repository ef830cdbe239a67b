"""Streaming query progress metrics, persisted as a table alongside the query's output."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, concat_ws, lit
from pyspark.sql.streaming import StreamingQueryListener

from fleetspark.sources import files
from fleetspark.sources.store import Store, empty_dataframe

PROGRESS = "progress"

_REPORT_SCHEMA = (
    "id string, batchId bigint, timestamp timestamp, numInputRows bigint, "
    "durationMs struct<triggerExecution: bigint>, stateOperators array<struct<"
    "numRowsTotal: bigint, numRowsUpdated: bigint, numRowsDroppedByWatermark: bigint>>"
)


def batch_label(query_id: object, batch_id: int) -> str:
    """Return a micro-batch identifier that is stable across restarts from the same checkpoint."""
    return f"{query_id}.{batch_id}"


def _report_path(store: Store, query_id: object, batch_id: int) -> str:
    return f"{store.root}/{PROGRESS}/{batch_label(query_id, batch_id)}.json"


class ProgressRecorder(StreamingQueryListener):
    """Listener that saves each batch's progress report until the named query terminates."""

    def __init__(self, store: Store, query_name: str):
        self._store = store
        self._query_name = query_name
        self._run_id = None

    def onQueryStarted(self, event) -> None:
        """Record the run ID if the query name matches."""
        if event.name == self._query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        """Save the report under its batch label. Skip idle triggers, which run no batch."""
        if (
            report := event.progress
        ).runId == self._run_id and "addBatch" in report.durationMs:
            spark = self._store.spark
            staging_path = self._store.staging_folder()
            path = _report_path(self._store, report.id, report.batchId)
            if not files.exists(spark, path):
                files.write_text(spark, staging_path, report.json)
                files.put_in_place(spark, staging_path, path)

    def onQueryTerminated(self, event) -> None:
        """Remove this listener when the tracked query terminates."""
        if event.runId == self._run_id:
            self._store.spark.streams.removeListener(self)


def list_committed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """Return the batch IDs retained in the checkpoint's commit log, in ascending order."""
    return sorted(
        map(int, filter(str.isdigit, files.list_names(spark, f"{checkpoint}/commits")))
    )


def read_latest_report(store: Store, checkpoint: str) -> dict:
    """Return the latest saved progress report for the checkpoint's query, or an empty dict."""
    if batch_ids := list_committed_batches(store.spark, checkpoint):
        query_id = json.loads(files.read_text(store.spark, f"{checkpoint}/metadata"))[
            "id"
        ]
        for batch_id in reversed(batch_ids):
            if files.exists(
                store.spark, path := _report_path(store, query_id, batch_id)
            ):
                return json.loads(files.read_text(store.spark, path))
    return {}


def read_progress(store: Store) -> DataFrame:
    """Return one row per reported batch with its timing, input row count and state store metrics.

    Reports arrive just after their batch finishes, so the last one before shutdown may be missing.
    """

    def sum_state_metric(field: str) -> Column:
        values = col("stateOperators")[field]
        return aggregate(
            values, lit(0).cast("bigint"), lambda total, value: total + value
        )

    spark = store.spark
    path = f"{store.root}/{PROGRESS}"
    exists = files.exists(spark, path)
    reports = (
        spark.read.schema(_REPORT_SCHEMA).json(path)
        if exists
        else empty_dataframe(spark, _REPORT_SCHEMA)
    )
    return reports.select(
        concat_ws(".", "id", "batchId").alias("label"),
        col("timestamp").alias("started_at"),
        (col("durationMs.triggerExecution") / 1000).alias("seconds"),
        col("numInputRows").alias("input_rows"),
        sum_state_metric("numRowsTotal").alias("state_rows"),
        sum_state_metric("numRowsUpdated").alias("updated_state_rows"),
        sum_state_metric("numRowsDroppedByWatermark").alias("dropped_rows"),
    )
