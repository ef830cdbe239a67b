"""Reading history lookups for selected machines, without a full scan of the collection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from fleetspark.operators.layout import PARTITION_FLOOR, filter_created_between
from fleetspark.operators.ordering import Blocks
from fleetspark.operators.readings import flatten
from fleetspark.schemas import BODY, FEATURES
from fleetspark.sources.scratch import materialize

# Maximum number of machine ids to push down. More would match nearly every row group anyway.
MAX_PUSHDOWN_MACHINES = 1000


def filter_by_machines(collection: DataFrame, machines: DataFrame) -> DataFrame:
    """Return documents whose stored ``id_machine`` is in ``machines``, which may have duplicates.

    A short list is pushed down to Parquet, where Bloom filters skip row groups with no match.
    A longer list falls back to a semi join.
    """
    distinct_machines = machines.select("id_machine").dropna().distinct()
    machine_ids = [
        row.id_machine for row in distinct_machines.take(MAX_PUSHDOWN_MACHINES + 1)
    ]
    if len(machine_ids) > MAX_PUSHDOWN_MACHINES:
        return collection.join(distinct_machines, "id_machine", "left_semi")
    return collection.where(col("id_machine").isin(machine_ids))


def get_reading_history(
    collection: DataFrame,
    machines: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    floor: str = PARTITION_FLOOR,
) -> DataFrame:
    """Return the given machines' readings created in ``[start, end)`` as typed columns.

    ``recency`` is the 1-based row number within each machine, ordered newest first, then by id.
    """
    documents = filter_by_machines(
        filter_created_between(collection, start, end, floor), machines
    )
    readings = flatten(documents.select("id", "created_on", BODY))
    readings = materialize(readings.withColumn("age", -unix_micros("created_on")))
    ranked = Blocks.of(readings, "id_machine", ["age", "id"]).running_totals(
        readings, {"recency": lit(1)}
    )
    return ranked.select(
        "id", "id_machine", "created_on", "recency", "sampleperiod", *FEATURES
    )
