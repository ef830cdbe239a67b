"""Data profiling, schema validation and duplicate detection for stored documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    map_keys,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetspark.functions.basics import all_of, let, named_struct
from fleetspark.functions.json_fields import (
    TEXT,
    FieldType,
    json_type,
    parse_tagged_members,
    with_json_fields,
)
from fleetspark.functions.json_text import mask_scalar_values
from fleetspark.operators.keyed import lookup_join
from fleetspark.operators.readings import parse_readings
from fleetspark.schemas import BODY, SENSORS
from fleetspark.sources.scratch import materialize


def check_ids(collection_df: DataFrame) -> DataFrame:
    """Return each row's key, its document's ``_id``, and whether they match."""
    return with_json_fields(collection_df, {"_id": TEXT}).select(
        "id",
        col("_id").alias("object_id"),
        col("id").eqNullSafe(col("_id")).alias("consistent"),
    )


def profile_fields(collection_df: DataFrame) -> DataFrame:
    """Return the document count and fraction of all rows for each field and JSON type.

    Documents are grouped by structure first, so each distinct structure is parsed only once.
    """
    row_count = collection_df.agg(count("*")).scalar()
    return (
        collection_df.groupBy(mask_scalar_values(col(BODY)).alias("outline"))
        .count()
        .select(
            "count",
            explode(parse_tagged_members(col("outline"))).alias("field_name", "marked"),
        )
        .groupBy("field_name", json_type(col("marked")).alias("json_type"))
        .agg(F.sum("count").alias("docs"))
        .withColumn("doc_share", col("docs") / row_count)
    )


def with_schema_violations(
    collection_df: DataFrame, declared_fields: Mapping[str, FieldType]
) -> DataFrame:
    """Add a ``problems`` array of each document's schema violations, empty if it is valid.

    As a fast path, a document is valid if all allowed fields parse and it has too few commas to
    contain extra fields. Only the remaining documents are validated field by field.
    """
    allowed_fields = {"_id": TEXT, **declared_fields}

    def build_violation(name: Column, violation_type: str) -> Column:
        return named_struct(field_name=name, problem=lit(violation_type))

    def find_violations(tagged_members: Column) -> Column:
        field_violations = (
            when(
                tagged_members[name].isNull(), build_violation(lit(name), "missing")
            ).when(col(name).isNull(), build_violation(lit(name), "bad_type"))
            for name in declared_fields
        )
        undeclared_violations = transform(
            array_except(map_keys(tagged_members), lit(list(allowed_fields))),
            lambda name: build_violation(name, "undeclared"),
        )
        return when(
            tagged_members.isNull(), array(build_violation(lit(""), "not_object"))
        ).otherwise(
            concat(array_compact(array(*field_violations)), undeclared_violations)
        )

    has_no_extra_fields = size(split(BODY, ",")) == len(allowed_fields)
    is_valid = all_of(map(isnotnull, allowed_fields)) & has_no_extra_fields
    violations = when(is_valid, array()).otherwise(
        let(parse_tagged_members(col(BODY)), find_violations)
    )
    return with_json_fields(collection_df, allowed_fields).select(
        *collection_df.columns, violations.alias("problems")
    )


def find_duplicate_readings(collection_df: DataFrame) -> DataFrame:
    """Return readings that duplicate an earlier one's machine, sample time and sensor values.

    ``kept_id`` identifies the reading that arrived first. A content hash narrows the search to a
    few candidates, so only those are shuffled with all their columns and compared exactly.
    """
    content_columns = ("id_machine", "sampleperiod", *SENSORS)
    readings_df = materialize(
        parse_readings(collection_df)
        .where(col("id_machine").isNotNull() & col("sampleperiod").isNotNull())
        .select(
            "id",
            "created_on",
            xxhash64(*content_columns).alias("digest"),
            struct(*content_columns).alias("content"),
        )
    )
    duplicate_digests_df = readings_df.groupBy("digest").count().where(col("count") > 1)
    candidates_df = materialize(
        readings_df.join(materialize(duplicate_digests_df), "digest", "left_semi")
    )
    originals_df = candidates_df.groupBy("digest", "content").agg(
        F.min(struct("created_on", "id"))["id"].alias("kept_id")
    )
    return (
        lookup_join(candidates_df, originals_df, "digest", "content")
        .where(col("id") != col("kept_id"))
        .select("id", "content.id_machine", "content.sampleperiod", "kept_id")
    )
