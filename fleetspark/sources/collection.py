"""Document collections: catalog tables partitioned by arrival minute and exposed as one view.

Each job type only appends complete folders to its own table, so the loader, a layout job, expiry
and any number of readers can run concurrently:

* ``documents`` holds the batches as ingested. Streaming queries read this folder.
* ``layouts`` holds the same rows after compaction, sorting or cleaning.
* ``archive`` holds the expired minute partitions.

The view unions the current layout with later batches and excludes archived rows. A new layout goes
live by replacing that view.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile
from threading import Lock

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, octet_length

from fleetspark.functions.clock import ONE_MINUTE, epoch_micros, to_micros
from fleetspark.functions.json_fields import TEXT, with_json_fields
from fleetspark.schemas import BODY, COLLECTION_SCHEMA, MINUTE
from fleetspark.sources import catalog, files
from fleetspark.sources.parquet import read_parquet, save_parquet, bloom_filter_options
from fleetspark.sources.store import BATCH, Store

DOCUMENTS = "documents"
LAYOUTS = "layouts"
ARCHIVE = "archive"

# Schema of the data files. Only documents ingested by the loader have a reading number.
STORED_SCHEMA = f"{COLLECTION_SCHEMA}, reading_no bigint, id_machine string"

_PARTITIONED_SCHEMA = f"{STORED_SCHEMA}, {MINUTE} bigint"
_COLUMNS = ("id", "created_on", BODY, "reading_no", "id_machine", MINUTE)
# Rows for other tables are staged in this hidden folder, so one rename commits them with the batch.
_ATTACHED = "_attached"

_view_lock = Lock()


def _add_missing_columns(df: DataFrame) -> DataFrame:
    if "id_machine" not in df.columns:
        df = with_json_fields(df, {"id_machine": TEXT})
    if "reading_no" not in df.columns:
        df = df.withColumn("reading_no", lit(None).cast("bigint"))
    return df


def _save(df: DataFrame, folder: str) -> None:
    save_parquet(df, folder, [MINUTE], bloom_filter_options("id_machine"))


@dataclass(frozen=True)
class StagedBatch:
    """A batch written to ``folder`` but not yet published, with its document count and size."""

    number: int
    root: str
    folder: str
    docs: int
    body_bytes: int

    def attach(self, table: str, df: DataFrame) -> None:
        """Stage rows to append to another store table if and only if this batch is published."""
        save_parquet(df, f"{self.root}/{_ATTACHED}/{table}")


@dataclass(frozen=True)
class _Snapshot:
    """The latest batch number of each table, with the latest layout and expiry metadata.

    In ``laid_out``, the layouts from ``base`` onward cover the batches up to ``through``. In
    ``expired``, minutes earlier than ``before`` were archived from the batches up to ``through``,
    and ``layout`` was the latest layout at that time.
    """

    batch: int
    layout: int
    archive: int
    laid_out: dict
    expired: dict


class Collection:
    """Read, write and maintain the documents in a store."""

    def __init__(self, store: Store):
        self.store, self._spark = store, store.spark

    @property
    def arrivals(self) -> str:
        """The append-only folder where each batch is published atomically and exactly once."""
        return f"{self.store.root}/{DOCUMENTS}"

    def last_batch(self) -> int:
        """Return the latest batch number, or -1 if there are no batches."""
        return self.store.last(DOCUMENTS, BATCH)

    def exists(self) -> bool:
        """Return whether any batch has been published to the collection."""
        return self.last_batch() >= 0

    def note(self) -> dict:
        """Return the accumulated batch metadata, with the latest value for each key."""
        return self.store.note(DOCUMENTS, BATCH, self.last_batch())

    def _batches(self) -> str:
        schema = f"{_PARTITIONED_SCHEMA}, last_reading bigint"
        return catalog.register_batch_table(
            self.store, DOCUMENTS, schema, ["last_reading", MINUTE]
        )

    def _extent(self) -> _Snapshot:
        # List in this order so that metadata never references a folder missing from the snapshot.
        archive, layout, batch = (
            self.store.last(t, BATCH) for t in (ARCHIVE, LAYOUTS, DOCUMENTS)
        )
        metadata = self.store.note(LAYOUTS, BATCH, layout), self.store.note(
            ARCHIVE, BATCH, archive
        )
        return _Snapshot(batch, layout, archive, *metadata)

    def _query(self, snapshot: _Snapshot) -> str:
        """Build the SQL for the live documents, with their source batch as ``loaded_in``."""
        columns = ", ".join(_COLUMNS)
        expiry_metadata = snapshot.expired

        def retention_predicate(column: str, bound_key: str) -> str:
            if not expiry_metadata:
                return "true"
            return f"({MINUTE} >= {expiry_metadata['before']} OR {column} > {expiry_metadata[bound_key]})"

        query = (
            f"SELECT {columns}, batch AS loaded_in FROM {self._batches()} "
            f"WHERE batch > {snapshot.laid_out.get('through', -1)} AND {retention_predicate('batch', 'through')}"
        )
        if not snapshot.laid_out:
            return query
        schema = f"{_PARTITIONED_SCHEMA}, loaded_in bigint"
        return (
            f"{query} UNION ALL SELECT {columns}, loaded_in "
            f"FROM {catalog.register_batch_table(self.store, LAYOUTS, schema, [MINUTE])} "
            f"WHERE batch BETWEEN {snapshot.laid_out['base']} AND {snapshot.layout} "
            f"AND {retention_predicate('batch', 'layout')} AND {retention_predicate('loaded_in', 'through')}"
        )

    def _view_name(self) -> str:
        return catalog.get_internal_table_name(self._spark, f"{self.store.root}/live")

    def view(self) -> str:
        """Sync the catalog with the folders and return the name of the live view."""
        name = self._view_name()
        with _view_lock:
            query = f"SELECT {', '.join(_COLUMNS)} FROM ({self._query(self._extent())})"
            catalog.replace_view(self._spark, name, query)
        return name

    def read(self) -> DataFrame:
        """Return the live documents with ``reading_no``, ``id_machine`` and the arrival minute."""
        return self._spark.table(self.view())

    def register(self, name: str) -> None:
        """Create a named view of the live documents that stays valid across layout changes."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {self.view()}")

    def batches(self) -> DataFrame:
        """Return the documents as ingested, including expired ones, with their ``batch`` number."""
        return self._spark.table(self._batches())

    def reading_numbers(self, low: int, high: int) -> DataFrame:
        """Return stored ``reading_no`` values in a range, pruning batches that end below it."""
        batches_df = self.batches().where(col("last_reading") >= low)
        return batches_df.where(col("reading_no").between(low, high)).select(
            "reading_no"
        )

    def archived(self) -> DataFrame:
        """Return the expired documents."""
        name = catalog.register_batch_table(
            self.store, ARCHIVE, _PARTITIONED_SCHEMA, [MINUTE]
        )
        return self._spark.table(name).where("batch >= 0").select(*_COLUMNS)

    def deliver_attachments(self) -> None:
        """Move the latest batch's attached rows to their tables, including any left by a crash."""
        attachments_folder = (
            f"{self.store.folder(DOCUMENTS, BATCH, self.last_batch())}/{_ATTACHED}"
        )
        for table in files.list_names(self._spark, attachments_folder):
            folder = self.store.folder(table, BATCH, self.store.last(table, BATCH) + 1)
            files.put_in_place(self._spark, f"{attachments_folder}/{table}", folder)

    def stage(self, df: DataFrame) -> StagedBatch:
        """Stage documents as the next batch. ``df`` must include the partition column."""
        self.deliver_attachments()
        batch_number = self.last_batch() + 1
        root = self.store.staging_folder()
        observation = Observation()
        metrics = count("*"), F.sum(octet_length(BODY)), F.max("reading_no")
        observed_df = _add_missing_columns(df).observe(
            observation, array(*metrics).alias("measures")
        )
        _save(observed_df, f"{root}/rows")
        doc_count, body_bytes, last_reading = (
            value or 0 for value in observation.get["measures"]
        )
        folder = f"{root}/last_reading={last_reading}"
        files.put_in_place(self._spark, f"{root}/rows", folder)
        return StagedBatch(batch_number, root, folder, doc_count, body_bytes)

    def _announce(self) -> None:
        """Refresh the live view, if it exists, so that queries against it see the change."""
        if self._spark.catalog.tableExists(self._view_name()):
            self.view()

    def publish(self, batch: StagedBatch, **metadata: object) -> str:
        """Commit a staged batch and return its folder. Fails if another writer committed first."""
        metadata = self.note() | metadata
        folder = self.store.publish(
            batch.root, DOCUMENTS, BATCH, batch.number, **metadata
        )
        self.deliver_attachments()
        self._announce()
        return folder

    def append(self, df: DataFrame) -> DataFrame:
        """Append documents and read them back. ``df`` must include the partition column."""
        return read_parquet(
            self._spark, self.publish(self.stage(df)), _PARTITIONED_SCHEMA
        )

    def _as_of(self, snapshot: _Snapshot) -> DataFrame:
        return self._spark.sql(self._query(snapshot)).where(
            col("loaded_in") <= snapshot.batch
        )

    def loaded_between(self, first_batch: int, last_batch: int) -> DataFrame:
        """Return the live documents loaded in an inclusive range of batches."""
        live_df = self._as_of(self._extent())
        return live_df.where(col("loaded_in").between(first_batch, last_batch)).drop(
            "loaded_in"
        )

    def reorganize(
        self, transform: Callable[[DataFrame], DataFrame], incremental: bool = False
    ) -> DataFrame:
        """Rewrite the live documents into a new layout using ``transform`` and read them back.

        With ``incremental``, only the batches since the last layout are rewritten. Readers see the
        old layout until the new one is complete, and concurrently appended batches are unaffected.
        """
        snapshot = self._extent()
        staging_folder = self.store.staging_folder()
        df = self._as_of(snapshot)
        layout_number = snapshot.layout + 1
        metadata = {"base": layout_number, "through": snapshot.batch}
        if incremental and snapshot.laid_out:
            df = df.where(col("loaded_in") > snapshot.laid_out["through"])
            metadata["base"] = snapshot.laid_out["base"]
        _save(transform(df), staging_folder)
        folder = self.store.publish(
            staging_folder, LAYOUTS, BATCH, layout_number, **metadata
        )
        self._announce()
        return read_parquet(self._spark, folder, _PARTITIONED_SCHEMA)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the live documents with ``df`` and read them back.

        They are written as arrivals, which streams treat as new, only if the collection is empty.
        """
        if not self.exists():
            return self.append(df)
        # Publish an empty batch to reserve a batch number that no earlier expiry covers.
        empty_batch = self.stage(df.limit(0))
        self.publish(empty_batch)
        replacement_df = _add_missing_columns(df).withColumn(
            "loaded_in", lit(empty_batch.number).cast("bigint")
        )
        return self.reorganize(
            lambda live_df: replacement_df.unionByName(
                live_df.where(col("loaded_in") > empty_batch.number)
            )
        )

    def expire(self, cutoff: datetime) -> None:
        """Archive the partitions that end at or before the cutoff.

        A single rename adds them to the archive and removes them from the view, so each row is
        always in exactly one of the two. No other files are modified. Late-arriving rows for an
        expired minute stay live until the next run, and an earlier cutoff does not restore rows.
        """
        snapshot = self._extent()
        staging_folder = self.store.staging_folder()
        cutoff_minute = epoch_micros(cutoff) // to_micros(ONE_MINUTE)
        cutoff_minute = max(
            cutoff_minute, snapshot.expired.get("before", cutoff_minute)
        )
        _save(
            self._as_of(snapshot).where(col(MINUTE) < cutoff_minute).drop("loaded_in"),
            staging_folder,
        )
        metadata = {
            "before": cutoff_minute,
            "through": snapshot.batch,
            "layout": snapshot.layout,
        }
        self.store.publish(
            staging_folder, ARCHIVE, BATCH, snapshot.archive + 1, **metadata
        )
        self._announce()

    def _dead(
        self, table: str, first_live: int, last_expired: int, cutoff_minute: int
    ) -> Iterator[str]:
        root = f"{self.store.root}/{table}"
        depth = 2 if table == DOCUMENTS else 1
        batch_numbers = self.store.numbers(table, BATCH)
        for number in takewhile(
            lambda n: n < first_live or n <= last_expired, batch_numbers
        ):
            paths = files.partitions(self._spark, root, [f"{BATCH}={number}"], depth)
            obsolete_paths = [
                path
                for path in paths
                if number < first_live or int(path.split("=")[-1]) < cutoff_minute
            ]
            # Keep the latest batch folder, as it holds the table's batch number and metadata.
            if obsolete_paths == paths and number < batch_numbers[-1]:
                obsolete_paths = [f"{BATCH}={number}"]
            yield from (f"{root}/{path}" for path in obsolete_paths)

    def dead_folders(self) -> Iterator[str]:
        """Yield the folders the view no longer reads because their rows were rewritten or archived.

        Retain ``documents`` folders until streams have consumed them and redeliveries have stopped.
        """
        snapshot = self._extent()
        layout_metadata, expiry_metadata = (
            defaultdict(lambda: -1, metadata)
            for metadata in (snapshot.laid_out, snapshot.expired)
        )
        cutoff_minute = expiry_metadata["before"]
        yield from self._dead(
            DOCUMENTS,
            layout_metadata["through"] + 1,
            expiry_metadata["through"],
            cutoff_minute,
        )
        yield from self._dead(
            LAYOUTS, layout_metadata["base"], expiry_metadata["layout"], cutoff_minute
        )
