"""Jobs for batch ingestion and the loader's throughput log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from fleetspark.operators import throughput
from fleetspark.operators.loader import Loader
from fleetspark.plans.inputs import Inputs
from fleetspark.sources.store import Store
from fleetspark.sources.tables import read_table


def ingest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Ingest the feed's readings as documents and return the collection's readings.

    ``source`` points to Parquet files to load instead of the ``sensor_feed`` table. The load is
    atomic and idempotent, so retries do not create duplicates.
    """
    loader = Loader(Store(spark, target))
    loader.append(Inputs(spark, data_dir).feed(source))
    return loader.readings()


def ingest_statistics_log(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Load the feed tick by tick and log each tick's throughput, resuming from the log's total."""
    loader = Loader(Store(spark, target))
    loader.start_from(log=read_table(spark, data_dir, "load_statistics"))
    loader.append_by_tick(Inputs(spark, data_dir).feed(source))
    new_entries = loader.log().where(col("docs").isNotNull())
    return new_entries.select("logged_at", "origin", "docs", "total")


def statistics_required_fields(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write valid log entries, quarantine invalid ones, and return their missing fields."""
    log = read_table(spark, data_dir, "load_statistics")
    store = Store(spark, target)
    rejected = store.replace("log_quarantine", throughput.filter_invalid_entries(log))
    store.replace("accepted_log", throughput.filter_valid_entries(log))
    return rejected.select("id", inline("missing_fields"))


def latest_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document total that a restarted loader resumes from."""
    return throughput.latest_total(read_table(spark, data_dir, "load_statistics"))


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each tick's batch size, throughput and running total from the stored readings."""
    return throughput.compute_tick_statistics(
        read_table(spark, data_dir, "device_metrics")
    )


def statistics_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loader pauses and faulty restarts in the throughput log."""
    return throughput.audit_log_entries(read_table(spark, data_dir, "load_statistics"))


def throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each loader's logged rates and total by minute."""
    return throughput.summarize_log_by_minute(
        read_table(spark, data_dir, "load_statistics")
    )
