"""Line-level deduplication of boilerplate such as menus, footers and license notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from fleetspark.functions.basics import ascii_lower, let, evaluate_once
from fleetspark.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    stored,
    select_texts,
    text_or_empty,
    apply_findings,
)
from fleetspark.llm.words import WHITESPACE
from fleetspark.operators.keyed import lookup_join


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _find_lines_to_drop(
    documents: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop for each affected ``ROW_KEY``."""
    stripped = btrim("line", lit(WHITESPACE))
    lines = stored(
        select_keyed_texts(documents)
        .select(*ROW_KEY, posexplode(_split_lines()).alias("position", "line"))
        .where(length(stripped) >= min_length)
        .select(
            *ROW_KEY, "position", unhex(md5(ascii_lower(stripped))).alias("line_hash")
        )
    )
    frequent_lines = (
        lines.groupBy("line_hash")
        .agg(count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(col("holders") >= min_documents)
    )
    return (
        lookup_join(lines, frequent_lines, "line_hash", how="inner")
        .where(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("positions"))
    )


def _remove_lines_at(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(positions.isNull(), col("text")).otherwise(
        let(_split_lines(), join_remaining_lines)
    )


def deduplicate_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text`` for each input row.

    Texts are split on line feeds, and lines are compared after trimming whitespace and
    ASCII-lowercasing. A normalized line of at least ``min_length`` code points that occurs in at
    least ``min_documents`` documents is removed from all but the one with the largest ``doc_id``.

    A null or empty text counts as one empty line. Rows that share an id count as one document. Rows
    with a null id do not count toward document frequency, but their frequent lines are removed too.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def build_report(df: DataFrame, findings: Column) -> DataFrame:
        return df.select(
            "doc_id",
            size(_split_lines()).cast("long").alias("n_lines"),
            coalesce(array_size(findings["positions"]), lit(0))
            .cast("long")
            .alias("n_dropped"),
            _remove_lines_at(findings["positions"]).alias("text"),
        )

    lines_to_drop = _find_lines_to_drop(documents, min_length, min_documents)
    return apply_findings(select_texts(documents), lines_to_drop, build_report)


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the documents with repeated lines removed, as in :func:`deduplicate_lines`.

    Documents that become blank are dropped. Those that were already null or blank are unchanged.
    """

    def clean_text(df: DataFrame, findings: Column) -> DataFrame:
        cleaned = df.withColumn(
            "text", evaluate_once(_remove_lines_at(findings["positions"]))
        )
        return cleaned.where(findings.isNull() | (btrim("text", lit(WHITESPACE)) != ""))

    return apply_findings(
        documents, _find_lines_to_drop(documents, min_length, min_documents), clean_text
    )
