"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetspark.sources.parquet import write_parquet


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetspark-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new location under ``spark.checkpoint.dir``, inside one folder per application."""
    app_dir = f"fleetspark-{spark.sparkContext.applicationId}"
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Use this for results shared by several branches of a plan: unlike a checkpoint, Parquet allows
    column pruning in each branch and gives the join planner the actual data size.
    """
    return write_parquet(df, scratch_folder(df.sparkSession, "rows"))
