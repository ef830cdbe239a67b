"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetspark.llm.words import slice_batches
from fleetspark.session import using_settings
from fleetspark.sources.scratch import materialize

ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum number of 64-bit cells in the id Bloom filter, which caps its broadcast size.
_BLOOM_FILTER_CELLS = 2**19


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the texts with their ``ROW_KEY``, which distinguishes texts that share an id."""
    return select_texts(documents).withColumn("text_hash", xxhash64("text"))


def apply_findings(
    documents: DataFrame,
    findings: DataFrame,
    transform_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join findings to the documents as a nullable struct, then apply ``transform_fn``.

    ``findings`` must be unique by ``doc_id``, or by ``ROW_KEY`` if it has both columns.
    """
    temp_name = f"findings_{uuid.uuid4().hex}"
    findings_col = col(temp_name)
    join_condition = col("doc_id").cast("long").eqNullSafe(findings_col["doc_id"])
    if "text_hash" in findings.columns:
        join_condition &= xxhash64(text_or_empty()) == findings_col["text_hash"]
    joined = documents.join(
        findings.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    return transform_fn(joined, findings_col).drop(temp_name)


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches of ``ids`` on ``doc_id``.

    Uses a size-limited Bloom filter, so only the possible matches need a shuffle for an exact
    join. A saturated filter only adds false positives to the possible matches.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    cell = id_hash.bitwiseAND(_BLOOM_FILTER_CELLS - 1)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(id_hash, shift).cast("int")
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    temp_name = f"filter_{uuid.uuid4().hex}"
    bloom_filter = ids.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    bloom_filter = broadcast(bloom_filter.select(struct("*").alias(temp_name)))
    may_match = (col(temp_name)["cell"] == cell) & (
        col(temp_name)["bits"].bitwiseAND(mask) == mask
    )
    return documents.join(bloom_filter, may_match, "left_semi"), documents.join(
        bloom_filter, may_match, "left_anti"
    )


def join_texts_with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join texts with ``labels``, prefiltering to avoid shuffling unlabelled texts."""
    candidates, _ = split_by_ids(select_texts(documents), labels)
    return candidates.join(labels.hint("merge"), "doc_id")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti join the documents against ``rejected`` on ``doc_id`` or ``ROW_KEY``."""
    rejected = stored(rejected.distinct())
    candidates, unmatched = split_by_ids(documents, rejected)
    return unmatched.union(
        apply_findings(
            candidates,
            rejected,
            lambda df, findings_col: df.where(findings_col.isNull()),
        )
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_texts(
    rows: DataFrame, map_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map small batches of rows with a ``text`` column to the columns of ``schema``."""
    output_schema = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(map_fn(batch), output_schema)
            for batch in slice_batches(batches)
        ),
        schema,
    )


def with_prefix_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add exclusive prefix sums of ``amounts`` for each non-null ``within`` group.

    A single window would move an entire group into one task. Instead, rows are range partitioned
    and summed per partition, and only one total per partition and group is combined globally.
    """
    partitioned = stored(
        rows.repartitionByRange(*within, *order).withColumn(
            "range_no", spark_partition_id()
        )
    )
    keys = [*within, "range_no"]
    offset_window = Window.partitionBy(*within).orderBy("range_no")
    row_window = Window.partitionBy(*keys).orderBy(*order)

    def sum_preceding(amount: Column, window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {name: sum_preceding(col(name), offset_window) for name in amounts}
        )
    )
    sums = {
        name: col(name) + sum_preceding(amount, row_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, keys)
        .withColumns(sums)
        .select(*rows.columns, *amounts)
    )
