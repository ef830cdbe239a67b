"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``source`` and other columns),
``labels`` (``doc_id``, ``quality``, ``toxic``) for a subset of the documents, and ``benchmark``
(``item_id``, ``text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from fleetspark.llm.decontamination import detect_contamination
from fleetspark.llm.exact_dedup import find_exact_duplicates
from fleetspark.llm.frames import join_texts_with_labels
from fleetspark.llm.importance import fit_log_ratios, importance_resample
from fleetspark.llm.jaccard_join import find_jaccard_components
from fleetspark.llm.lexical_search import ranked_search
from fleetspark.llm.line_dedup import deduplicate_lines
from fleetspark.llm.manifest import build_manifest
from fleetspark.llm.mixing import mix_sources
from fleetspark.llm.packing import pack_documents
from fleetspark.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from fleetspark.llm.substring_dedup import deduplicate_passages
from fleetspark.llm.token_counts import compute_length_histogram
from fleetspark.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.7

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents)
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equals AS (PARTITION BY content)
"""

REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM lines),
judged AS (
  SELECT *, length(content) >= 20 AND count(DISTINCT doc_id) OVER equals >= 3
            AND doc_id < max(doc_id) OVER equals AS dropped
  FROM keyed WINDOW equals AS (PARTITION BY content))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM judged GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^ \x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
  )) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
reached(doc_id, goal) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reached JOIN links ON one = goal)
SELECT doc_id, n AS n_shingles, min(goal) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
  SELECT is_item, id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM texts),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
norms AS (SELECT doc_id, 10 + 90 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS w
  FROM counts GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
  JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def _is_held_out() -> Column:
    """Return a predicate for the held-out test split: one third of the ids, plus null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table_name).where(~_is_held_out())
        for table_name in ("documents", "labels")
    )
    return train_toxicity(documents, labels)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def token_counts(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Compute the token count histogram, with totals, quantiles and truncated totals."""
    return compute_length_histogram(read_corpus_table(spark, data_dir), vocabulary)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents into one stream, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    return deduplicate_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return deduplicate_passages(read_corpus_table(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at a Jaccard threshold of 0.75."""
    return find_jaccard_components(read_corpus_table(spark, data_dir))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards the documents labelled as high quality.

    The sampling fraction equals the fraction of quality labels that are positive.
    """
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(
        col("quality").isin(0, 1)
    )
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    high_quality_ids = labels.where(col("quality") == 1).select("doc_id").distinct()
    target = join_texts_with_labels(documents, high_quality_ids)
    return importance_resample(
        documents, fit_log_ratios(target, documents), sample_fraction
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and offending sentences. Training excludes ``held_out`` rows."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        "offending",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_join(col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items that contaminate it."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(read_corpus_table(spark, data_dir), benchmark)


def packing(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's position."""
    pieces = pack_documents(read_corpus_table(spark, data_dir), vocabulary=vocabulary)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def membership_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's membership proof along with the corpus root hash."""
    manifest = build_manifest(read_corpus_table(spark, data_dir))
    return manifest.proofs().withColumn("root", lit(manifest.root()).cast("string"))


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return ranked_search(read_corpus_table(spark, data_dir), benchmark)


JOBS = (
    exact_dedup,
    token_counts,
    source_mixing,
    line_dedup,
    substring_dedup,
    jaccard_join,
    quality_resampling,
    toxicity,
    personal_data,
    decontamination,
    packing,
    membership_proofs,
    lexical_search,
)
