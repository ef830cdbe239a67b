"""Output tables with atomic writes.

Spark writes to a staging directory, which a single rename commits as either
``<table>/version=<n>``, superseding earlier versions, or ``<table>/batch=<n>``, appending to
earlier batches. An interrupted job leaves no partial output visible, and readers are isolated from
writers. The output is plain Parquet. As with Spark checkpoints, renames must be atomic.

Nothing is ever deleted: :meth:`Store.dead_folders` lists the directories eligible for cleanup.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetspark.sources import files
from fleetspark.sources.parquet import read_parquet, save_parquet
from fleetspark.sources.scratch import scratch_folder

VERSION, BATCH = "version", "batch"

_METADATA_FILE = "_note.json"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that Catalyst recognises as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(0).where(lit(False)).select(*null_columns)


class Store:
    """Tables stored under one root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "store")).rstrip("/")

    def numbers(self, table: str, kind: str) -> list[int]:
        """Return a table's version or batch numbers in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/{table}")
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith(f"{kind}=")
        )

    def last(self, table: str, kind: str = VERSION) -> int:
        """Return a table's latest version or batch number, or -1 if it has none."""
        return max(self.numbers(table, kind), default=-1)

    def folder(self, table: str, kind: str, number: int) -> str:
        """Return the path of a version or batch."""
        return f"{self.root}/{table}/{kind}={number}"

    def latest_folder(self, table: str) -> str:
        """Return the path of a table's latest version."""
        if (number := self.last(table)) < 0:
            raise LookupError(f"nothing named {table!r} is stored in {self.root}")
        return self.folder(table, VERSION, number)

    def staging_folder(self) -> str:
        """Return a unique path for staging output before it is published."""
        return f"{self.root}/staging/{uuid.uuid4().hex}"

    def publish(
        self, staging_path: str, table: str, kind: str, number: int, **metadata: object
    ) -> str:
        """Commit a staged directory with its metadata. If two writers share a number, one fails."""
        target_path = self.folder(table, kind, number)
        files.write_text(
            self.spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        files.put_in_place(self.spark, staging_path, target_path)
        return target_path

    def note(self, table: str, kind: str, number: int) -> dict:
        """Return the metadata published with a version or batch, or an empty dict for number -1."""
        if number < 0:
            return {}
        metadata_path = f"{self.folder(table, kind, number)}/{_METADATA_FILE}"
        return json.loads(files.read_text(self.spark, metadata_path))

    @contextmanager
    def new_version(self, table: str, **metadata: object) -> Iterator[str]:
        """Yield a staging path and publish it as the next version if the block succeeds."""
        number = self.last(table) + 1
        staging_path = self.staging_folder()
        yield staging_path
        self.publish(staging_path, table, VERSION, number, **metadata)

    def _write(
        self, table: str, kind: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        number = self.last(table, kind) + 1
        staging_path = self.staging_folder()
        save_parquet(df, staging_path, partition_by)
        return read_parquet(
            self.spark, self.publish(staging_path, table, kind, number), df.schema
        )

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` as a new batch and return a DataFrame over the written files."""
        return self._write(table, BATCH, df, partition_by)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new table version and return a DataFrame over the written files."""
        return self._write(table, VERSION, df, partition_by)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table's latest version, or else all its batches. A missing table reads as empty."""
        if self.last(table) >= 0:
            return read_parquet(self.spark, self.latest_folder(table), schema)
        if self.last(table, BATCH) >= 0:
            return read_parquet(self.spark, f"{self.root}/{table}", schema)
        return empty_dataframe(self.spark, schema)

    def dead_folders(self) -> Iterator[str]:
        """Yield superseded version paths, safe to delete once currently running jobs finish."""
        for table in files.list_names(self.spark, self.root):
            for number in self.numbers(table, VERSION)[:-1]:
                yield self.folder(table, VERSION, number)
