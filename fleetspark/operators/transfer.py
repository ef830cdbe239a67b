"""Collection transfer via JSON Lines: export, import, merge and comparison."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    format_string,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    max_by,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_micros,
    transform,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
    xxhash64,
)

from fleetspark.functions.basics import let, evaluate_once, named_struct
from fleetspark.functions.clock import as_of_timestamp
from fleetspark.functions.json_fields import (
    as_text,
    is_object,
    parse_tagged_members,
    parse_object,
)
from fleetspark.functions.json_text import (
    DATE_WRAPPER,
    ID_WRAPPER,
    canonicalize,
    json_object,
    json_equals,
    to_single_line,
    unwrap_fields,
    unwrap_string,
    wrap_fields,
)
from fleetspark.operators.keyed import lookup_join
from fleetspark.operators.layout import arrange_by_minute, with_minute_partition
from fleetspark.schemas import BODY, MINUTE
from fleetspark.session import CONCURRENT_WRITER_SETTINGS, using_settings
from fleetspark.sources import files
from fleetspark.sources.collection import Collection
from fleetspark.sources.json_lines import with_line_numbers
from fleetspark.sources.parquet import write_parquet
from fleetspark.sources.scratch import materialize, scratch_folder
from fleetspark.sources.store import Store

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"

# Date fields of each collection.
DATE_FIELDS = {"devices": ("serviced",), "device_metrics": ("sampleperiod",)}

# Optional metadata fields at the start of a line: the document's arrival time in microseconds, its
# reading number (if any), and its URL-encoded source key.
_ARRIVAL = "$created_on"
_NUMBER = "$reading_no"
_KEY = "$source_key"
_ARRIVAL_PREFIX_PATTERN = (
    rf'^\{{"\{_ARRIVAL}":(-?\d+),(?:"\{_NUMBER}":(-?\d+),)?(?:"\{_KEY}":"([^"]*)",)?'
)

# Gzip files are not splittable, so cap the number of lines per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 200_000,
}

# Broadcast up to this many conflicting ids to avoid shuffling the lines.
_BROADCAST_IDS = 500_000


def export_collection(
    collection: DataFrame,
    store: Store,
    date_fields: Sequence[str] = (),
    arrivals: bool = False,
    gzip: bool = False,
) -> str:
    """Export documents as JSON Lines with wrapped ids and dates, and return the output folder.

    Bodies that are not JSON objects are written with their keys to the sibling partition
    ``outcome=quarantined`` in the same pass. Lines are sorted by key so that an import resolves
    duplicate ``_id`` values deterministically. With ``arrivals``, lines instead include
    ``created_on``, any ``reading_no`` and the source key, and keep their storage order.
    """
    body = col(BODY)
    wrappers = {"_id": ID_WRAPPER} | dict.fromkeys(date_fields, DATE_WRAPPER)
    text = wrap_fields(to_single_line(body), wrappers)
    if arrivals:
        prefix = format_string(rf'{{"\{_ARRIVAL}":%d,', unix_micros("created_on"))
        if "reading_no" in collection.columns:
            reading_no_field = format_string(rf'"\{_NUMBER}":%d,', "reading_no")
            prefix = concat_ws(
                "", prefix, when(isnotnull("reading_no"), reading_no_field)
            )
        key_field = concat(lit(rf'"\{_KEY}":"'), url_encode("id"), lit('",'))
        text = regexp_replace(
            text, lit(r'^\s*\{(?=\s*")'), concat_ws("", prefix, key_field)
        )
    line = when(col("outcome") == "exported", text)
    quarantine_record = json_object(
        id="id", reason=lit("not_object"), json_document=body
    )
    outcome_col = when(is_object(body), "exported").otherwise("quarantined")
    if arrivals:
        classified = collection.withColumn("outcome", evaluate_once(outcome_col))
    else:
        partitioned = collection.repartitionByRange("id")
        classified = partitioned.withColumn(
            "outcome", outcome_col
        ).sortWithinPartitions("outcome", "id")
    lines = classified.select(
        "outcome", line.otherwise(quarantine_record).alias("line_text")
    )
    with store.new_version("export") as staging_dir:
        lines.write.options(**(_GZIP_OPTIONS if gzip else {})).partitionBy(
            "outcome"
        ).text(staging_dir)
        for outcome in ("exported", "quarantined"):
            files.make_folder(store.spark, f"{staging_dir}/outcome={outcome}")
    return f"{store.latest_folder('export')}/outcome=exported"


def read_export_quarantine(store: Store) -> DataFrame:
    """Read the ``id``, ``reason`` and body of documents quarantined by the latest export."""
    reader = store.spark.read.schema(f"id string, reason string, {BODY} string")
    return reader.json(f"{store.latest_folder('export')}/outcome=quarantined")


def _has_content(text: Column) -> Column:
    return text.rlike(r"(?U)\S")


def extract_line_ids(lines: DataFrame) -> DataFrame:
    """Add each line's ``id``, or a ``reason`` (such as ``blank``) if none can be extracted."""
    text = col("line_text")
    parse_result = let(
        parse_object(text, "_id variant"),
        lambda parsed: named_struct(
            id=unwrap_string(parsed["_id"]), is_object=parsed.isNotNull()
        ),
    )
    parse_error = when(_has_content(text), "not_object").otherwise("blank")
    reason = when(~col("is_object"), parse_error).when(
        col("id").isNull(), "no_string_id"
    )
    parsed = lines.select("*", inline(array(parse_result)))
    return parsed.select(*lines.columns, "id", reason.alias("reason"))


def get_rejected_lines(
    validated_lines: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Return non-blank lines that have a ``reason``, numbered using the stored ``parsed_lines``."""
    rejected = validated_lines.where(col("reason") != "blank").select(
        "line_no", "line_text", "id", "reason"
    )
    return with_line_numbers(rejected, parsed_lines)


@dataclass(frozen=True)
class ImportResult:
    """The imported collection, with counts of stored and rejected lines."""

    collection: DataFrame
    stored: int
    rejected: int


def _with_arrival_metadata(
    lines: DataFrame, imported_at: datetime | None, arrivals: bool
) -> DataFrame:
    if not arrivals:
        null_reading_no = lit(None).cast("bigint")
        return lines.withColumns(
            {
                "source_key": lit(""),
                "created_on": as_of_timestamp(imported_at),
                "reading_no": null_reading_no,
            }
        )
    arrival_micros, reading_no = (
        regexp_extract("line_text", _ARRIVAL_PREFIX_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return lines.select(
        "line_no",
        try_url_decode(regexp_extract("line_text", _ARRIVAL_PREFIX_PATTERN, 3)).alias(
            "source_key"
        ),
        coalesce(timestamp_micros(arrival_micros), as_of_timestamp(imported_at)).alias(
            "created_on"
        ),
        reading_no.alias("reading_no"),
        evaluate_once(regexp_replace("line_text", _ARRIVAL_PREFIX_PATTERN, "{")).alias(
            "line_text"
        ),
    )


def _dedup_order() -> Column:
    return struct("source_key", "line_no")


def _write_partitioned_by_reason(parsed_lines: DataFrame) -> tuple[DataFrame, Column]:
    """Write lines partitioned by ``reason``, so reading the few invalid ones needs no full scan.

    Return the lines read back from storage and a predicate for their min-to-max id range.
    """
    spark = parsed_lines.sparkSession
    observation = Observation()
    observed = parsed_lines.observe(
        observation, F.min("id").alias("low"), F.max("id").alias("high")
    )
    with using_settings(spark, CONCURRENT_WRITER_SETTINGS):
        stored = write_parquet(observed, scratch_folder(spark, "lines"), ["reason"])
    return stored, col("id").between(observation.get["low"], observation.get["high"])


def _find_conflicting_ids(valid_lines: DataFrame, taken: DataFrame | None) -> DataFrame:
    """Find incoming ids that are duplicated or already exist in ``taken`` (flagged ``is_taken``)."""
    all_ids = valid_lines.select("id", lit(False).alias("is_taken"))
    if taken is not None:
        all_ids = all_ids.union(taken.select("id", lit(True)))
    return (
        all_ids.groupBy("id")
        .agg(
            count_if(~col("is_taken")).alias("lines"),
            F.max("is_taken").alias("is_taken"),
        )
        .where(col("lines") + col("is_taken").cast("int") > 1)
        .drop("lines")
    )


def _split_duplicates(
    valid_lines: DataFrame, taken: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split lines into the first occurrence of each id not in ``taken``, and the duplicates."""
    observation = Observation()
    conflicting_ids = materialize(
        _find_conflicting_ids(valid_lines, taken).observe(
            observation, count("*").alias("ids")
        )
    )
    if not observation.get["ids"]:
        return valid_lines, valid_lines.limit(0)
    maybe_broadcast = (
        broadcast if observation.get["ids"] <= _BROADCAST_IDS else lambda df: df
    )
    conflicting_lines = materialize(
        lookup_join(valid_lines, maybe_broadcast(conflicting_ids), "id", how="inner")
    )
    first_lines = conflicting_lines.groupBy("id", "is_taken").agg(
        F.min(_dedup_order()).alias("first_line")
    )
    first_lines = maybe_broadcast(materialize(first_lines))
    is_duplicate = (col("is_taken") | (_dedup_order() > col("first_line"))).eqNullSafe(
        True
    )
    accepted = lookup_join(valid_lines, first_lines, "id").where(~is_duplicate)
    duplicates = lookup_join(
        conflicting_lines.drop("is_taken"), first_lines, "id"
    ).where(is_duplicate)
    return accepted.select(*valid_lines.columns), duplicates.select(
        *valid_lines.columns
    )


def validate_lines(
    lines: DataFrame,
    imported_at: datetime | None = None,
    arrivals: bool = False,
    taken: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows of ``line_no`` and ``line_text`` into documents to store and rejected lines.

    The first line for each ``_id`` is accepted unless that ``id`` exists in ``taken``. Other lines
    are rejected with their file, line number and reason; blank lines are skipped. Only ids are
    grouped to detect duplicates. The arrival time is the import time or, with ``arrivals``, the
    time recorded by the export, in which case deduplication keeps the smallest source key.
    """
    parsed_lines, in_id_range = _write_partitioned_by_reason(
        extract_line_ids(_with_arrival_metadata(lines, imported_at, arrivals))
    )
    if taken is not None:
        # Ids have a timestamp prefix, so this filter prunes most of a growing collection.
        taken = taken.where(in_id_range)
    accepted, duplicates = _split_duplicates(
        parsed_lines.where(isnull("reason")), taken
    )
    invalid = parsed_lines.where(isnotnull("reason"))
    rejected = invalid.unionByName(duplicates.withColumn("reason", lit("repeated_id")))
    body = unwrap_fields(col("line_text")).alias(BODY)
    accepted = accepted.select("id", "created_on", body, "reading_no")
    documents = (
        arrange_by_minute(accepted) if arrivals else with_minute_partition(accepted)
    )
    return documents, get_rejected_lines(rejected, parsed_lines)


def import_collection(
    lines: DataFrame,
    store: Store,
    imported_at: datetime | None = None,
    arrivals: bool = False,
) -> ImportResult:
    """Replace the store's collection with the lines that :func:`validate_lines` accepts.

    Rejected lines are written to the store's ``quarantine`` before the documents become visible.
    All other non-blank lines are stored, so both counts are known without rereading the collection.
    """
    input_metrics = Observation()
    rejected_metrics = Observation()
    lines = lines.observe(
        input_metrics, count_if(_has_content(col("line_text"))).alias("lines")
    )
    documents, rejected = validate_lines(lines, imported_at, arrivals)
    store.replace(
        QUARANTINE, rejected.observe(rejected_metrics, count("*").alias("lines"))
    )
    documents = Collection(store).replace(documents).select("id", "created_on", BODY)
    stored_count = input_metrics.get["lines"] - rejected_metrics.get["lines"]
    result = ImportResult(documents, stored_count, rejected_metrics.get["lines"])
    logger.info(
        "%s: stored %d lines, rejected %d", store.root, result.stored, result.rejected
    )
    return result


def get_latest_versions(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``id`` and unwrapped body from the last valid line for each document."""
    return (
        parsed_lines.where(col("id").isNotNull())
        .groupBy("id")
        .agg(max_by("line_text", "line_no").alias("line_text"))
        .select("id", unwrap_fields(col("line_text")).alias(BODY))
    )


def merge_export(
    lines: DataFrame, store: Store, merged_at: datetime | None = None
) -> DataFrame:
    """Upsert the latest version of each exported document into the store's collection.

    The collection is replaced atomically. Return the merged collection with each
    document's ``action``: ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    """
    parsed_lines = materialize(extract_line_ids(lines))
    incoming = get_latest_versions(parsed_lines).withColumnRenamed(BODY, "incoming")
    old, new = col(BODY), col("incoming")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(json_equals(old, new), "unchanged")
        .otherwise("updated")
    )
    merged = (
        Collection(store)
        .read()
        .join(incoming, "id", "full")
        .select(
            "id",
            coalesce("created_on", as_of_timestamp(merged_at)).alias("created_on"),
            coalesce(new, old).alias(BODY),
            action.alias("action"),
        )
    )
    merged = materialize(merged)
    store.replace(QUARANTINE, get_rejected_lines(parsed_lines, parsed_lines))
    Collection(store).replace(
        with_minute_partition(merged.drop("action")).hint("rebalance", MINUTE)
    )
    return merged


def _strip_line_breaks(body: Column) -> Column:
    """Remove line breaks as an export does, provided the JSON value is unchanged."""
    has_breaks = body.contains("\n") | body.contains("\r")
    single_line = to_single_line(body)
    return when(has_breaks & json_equals(body, single_line), single_line).otherwise(
        body
    )


def compare_collections(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``id`` and ``status`` of each ``missing``, ``extra`` or ``changed`` document.

    The full join uses only keys and hashes. Bodies are fetched only on a hash mismatch, to
    distinguish real changes from equivalent JSON. Line breaks removed by an export are ignored,
    so verifying a correct transfer normally scans each collection just once.
    """

    def hash_bodies(collection: DataFrame, body: Column, name: str) -> DataFrame:
        return collection.select("id", xxhash64(body).alias(name))

    old = col("old")
    new = col("new")
    observation = Observation()
    status = (
        when(new.isNull(), "missing").when(old.isNull(), "extra").otherwise("changed")
    )
    in_both = col("status") == "changed"
    mismatches = materialize(
        hash_bodies(source, _strip_line_breaks(col(BODY)), "old")
        .join(hash_bodies(target, col(BODY), "new"), "id", "full")
        .where(~old.eqNullSafe(new))
        .select("id", status.alias("status"))
        .observe(observation, count_if(in_both).alias("in_both"))
    )
    if not observation.get["in_both"]:
        return mismatches
    changed = (
        mismatches.where(in_both)
        .join(source.select("id", col(BODY).alias("old")), "id")
        .join(
            target.select("id", col(BODY).alias("new")).join(
                mismatches, "id", "left_semi"
            ),
            "id",
        )
        .where(~json_equals(old, new))
    )
    return mismatches.where(~in_both).unionByName(changed.select("id", "status"))


def diff_fields(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per ``id`` and ``added``, ``removed`` or ``changed`` top-level field."""
    sides = ("old", "new")
    pairs = (
        old.select("id", col(BODY).alias("old"))
        .join(new.select("id", col(BODY).alias("new")), "id", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "id",
            *(
                coalesce(parse_tagged_members(col(side)), create_map()).alias(side)
                for side in sides
            ),
            *(
                from_json(canonicalize(col(side)), "map<string, string>").alias(
                    f"{side}_value"
                )
                for side in sides
            ),
        )
    )

    def compare_field(name: Column) -> Column:
        difference = (
            when(~map_contains_key("old", name), "added")
            .when(~map_contains_key("new", name), "removed")
            .when(~col("old_value")[name].eqNullSafe(col("new_value")[name]), "changed")
        )
        text_columns = {f"{side}_text": as_text(col(side)[name]) for side in sides}
        return named_struct(field_name=name, difference=difference, **text_columns)

    field_names = array_union(map_keys("old"), map_keys("new"))
    field_diffs = pairs.select("id", inline(transform(field_names, compare_field)))
    return field_diffs.where(col("difference").isNotNull())
