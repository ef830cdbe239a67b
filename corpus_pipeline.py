"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the labelled documents and the benchmark. Every stage except the last preserves its input columns,
regardless of their names. Documents with null or empty text are treated as clean and retained.
Rows with a null ID are evaluated by their text, rows with the same ID and text are kept or dropped
together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetspark.llm.decontamination import drop_contaminated
from fleetspark.llm.frames import stored
from fleetspark.llm.jaccard_join import drop_near_duplicates
from fleetspark.llm.line_dedup import drop_repeated_lines
from fleetspark.llm.mixing import mix_sources, with_piece_texts
from fleetspark.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    build_toxicity_model,
)
from fleetspark.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents, and recompute ``n_chars``."""
    cleaned_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the largest ID per near-duplicate group, since it retains the group's shared lines."""
    return drop_near_duplicates(docs, keep="largest")


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix chunks of all documents into a training stream, to be read by ``slot`` and ``offset``."""
    return with_piece_texts(mix_sources(docs), docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
