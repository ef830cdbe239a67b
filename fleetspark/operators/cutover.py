"""Incremental migration of a live collection to another store via JSON Lines."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from fleetspark.operators import transfer
from fleetspark.schemas import BODY
from fleetspark.sources.collection import Collection
from fleetspark.sources.json_lines import read_lines
from fleetspark.sources.store import Store

_REJECTED = "rejected"
_DIFFERENCES = "differences"


def _get_observed_count(observation: Observation) -> int:
    """Return the observed row count, or 0 if Spark pruned an empty input and has no metrics."""
    return observation.get["rows"] if observation._jo.getRow().size() else 0


class CollectionMigration:
    """Migrate the collection ``name`` from the old store to the new one via a staging store.

    Each run commits one batch to the new collection, together with the last copied source batch
    number and the run's rejected documents. An interrupted run is therefore safe to retry.
    """

    def __init__(self, name: str, old: Store, staging: Store, new: Store):
        self._dates = transfer.DATE_FIELDS[name]
        self._way = staging
        self.old = Collection(old)
        self.new = Collection(new)

    def catch_up(self) -> None:
        """Copy the live documents from the batches loaded since the last run."""
        self.new.deliver_attachments()
        checkpoint = self.new.note().get("copied_through", -1)
        last_batch = self.old.last_batch()
        if checkpoint >= last_batch:
            return
        pending = self.old.loaded_between(checkpoint + 1, last_batch)
        export_path = transfer.export_collection(
            pending, self._way, self._dates, arrivals=True, gzip=True
        )
        valid, rejected = transfer.validate_lines(
            read_lines(self._way.spark, export_path),
            arrivals=True,
            taken=self.new.read().select("id"),
        )
        batch = self.new.stage(valid)
        rejected = rejected.select("reason", col("line_text").alias(BODY))
        batch.attach(
            _REJECTED,
            rejected.unionByName(transfer.read_export_quarantine(self._way).drop("id")),
        )
        self.new.publish(batch, copied_through=last_batch, last_copy=batch.number)

    def rejected(self) -> DataFrame:
        """Return the ``reason`` and body of every document that could not be copied."""
        return self.new.store.read(_REJECTED, f"reason string, {BODY} string")

    def _last_copy(self) -> int:
        return self.new.note().get("last_copy", -1)

    def copied(self) -> DataFrame:
        """Return the documents in the new collection that were migrated from the old one."""
        return self.new.loaded_between(0, self._last_copy())

    def loaded_since(self) -> DataFrame:
        """Return the documents loaded directly into the new collection after the last copy."""
        return self.new.loaded_between(self._last_copy() + 1, self.new.last_batch())

    def verify(self) -> DataFrame:
        """Reconcile the collections by id and return the new store's ``differences`` table.

        Raises ``RuntimeError`` if the source count differs from the copied plus rejected counts.
        Row counts are collected during the comparison.
        """
        source = self.old.read()
        copied = self.copied()
        rejected_count = self.rejected().count()
        source_obs = Observation()
        target_obs = Observation()
        row_count = count("*").alias("rows")
        differences = transfer.compare_collections(
            source.observe(source_obs, row_count), copied.observe(target_obs, row_count)
        )
        # Task retries can inflate observed metrics, so confirm a mismatch with an exact count.
        has_mismatch = (
            _get_observed_count(source_obs)
            != _get_observed_count(target_obs) + rejected_count
        )
        if has_mismatch and (
            count_diff := source.count() - copied.count() - rejected_count
        ):
            raise RuntimeError(
                f"the copy of {self.old.store.root} is off by {count_diff} documents"
            )
        return self.new.store.replace(_DIFFERENCES, differences)

    def is_verified(self) -> bool:
        """Return whether the copy is verified, after which the loader should use the new store."""
        return self.new.store.last(_DIFFERENCES) >= 0
