"""Read JSON Lines files, which contain one JSON document per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from fleetspark.functions.basics import named_struct


def read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read text files or folders into ``line_no`` and ``line_text`` columns.

    ``line_no`` is a unique struct that sorts by file, then by position within the file; see
    :func:`with_line_numbers`. Shorter paths sort first, so that ``part-100000`` follows
    ``part-99999``.
    """
    position = named_struct(
        name_length=length("_metadata.file_path"),
        file="_metadata.file_path",
        split_start="_metadata.file_block_start",
        sequence=monotonically_increasing_id(),
    )
    lines_df = spark.read.schema("line_text string").text(
        location, recursiveFileLookup=True
    )
    return lines_df.select(position.alias("line_no"), "line_text")


def with_line_numbers(subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add the source ``file`` and 1-based line number to a subset of ``lines_df``.

    Line numbers are derived from the cumulative line counts of each file's splits.
    Lines read from a table are already numbered and get a null ``file``.
    """
    if not isinstance(lines_df.schema["line_no"].dataType, StructType):
        return subset_df.withColumn("file", lit(None).cast("string"))
    split_columns = {name: col("line_no")[name] for name in ("file", "split_start")}
    cumulative_window = Window.partitionBy("file").orderBy("split_start")
    offsets_df = (
        lines_df.withColumns(split_columns)
        .groupBy(*split_columns)
        .agg(count("*").alias("lines"), F.max("line_no.sequence").alias("last"))
        .select(
            *split_columns,
            (F.sum("lines").over(cumulative_window) - col("last")).alias("offset")
        )
    )
    # Every line matches a split. A left join lets Spark eliminate it if line numbers are unused.
    return (
        subset_df.withColumns(split_columns)
        .join(offsets_df, list(split_columns), "left")
        .withColumn("line_no", col("line_no.sequence") + col("offset"))
        .select(*subset_df.columns, "file")
    )
