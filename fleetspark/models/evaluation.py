"""Model evaluation against inspections, model comparison, input coverage and feature drift."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from fleetspark.functions.basics import nested_literal, finite, named_struct
from fleetspark.functions.markers import (
    ALERT_THRESHOLD,
    is_alert,
    marker_style,
    predicted_class,
)
from fleetspark.models.base import Model
from fleetspark.operators.ordering import Blocks
from fleetspark.schemas import FEATURES
from fleetspark.sources.scratch import materialize
from fleetspark.sources.tables import create_literal_table

_BANDS = 4096


def get_labelled_cases(cases: DataFrame) -> DataFrame:
    """Return inspections labelled 0 (healthy) or 1 (failed), with non-finite features as null."""
    cleaned = cases.withColumns({name: finite(col(name)) for name in FEATURES})
    return cleaned.where(col("failure").isin(0, 1))


def _sum_where(value: Column | str, condition: Column) -> Column:
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def _count_outcomes(cases: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Count ``failed`` and ``sound`` cases per ``model`` index and failure ``probability``."""
    scores = array(*(model.probability() for model in models)).cast("array<double>")
    exploded_scores = posexplode(scores).alias("model", "probability")
    return (
        cases.select("failure", exploded_scores)
        .groupBy("model", "probability")
        .agg(F.sum("failure").alias("failed"), F.sum(1 - col("failure")).alias("sound"))
    )


def evaluate(cases: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute the confusion matrix, Brier score and exact ROC AUC of each model."""
    probability = col("probability")
    failed = col("failed")
    healthy = col("sound")
    predicted_positive = predicted_class(probability) == 1
    squared_error = failed * (1 - probability) ** 2 + healthy * probability**2
    confusion_counts = {
        "true_positives": _sum_where(failed, predicted_positive),
        "false_positives": _sum_where(healthy, predicted_positive),
        "false_negatives": _sum_where(failed, ~predicted_positive),
        "true_negatives": _sum_where(healthy, ~predicted_positive),
    }
    # For AUC, count the healthy cases each failure outranks in its own and lower probability bands.
    band_window = Window.partitionBy("model", "band").orderBy(probability)
    healthy_in_band = F.sum(healthy).over(band_window) - healthy / 2
    healthy_below_band = (
        F.sum(healthy).over(Window.partitionBy("model").orderBy("band")) - healthy
    )
    band_stats = (
        _count_outcomes(cases, models)
        .withColumn("band", floor(probability * _BANDS))
        .withColumn("wins", failed * healthy_in_band)
        .groupBy("model", "band")
        .agg(
            *(count.alias(name) for name, count in confusion_counts.items()),
            *(F.sum(name).alias(name) for name in ("failed", "sound", "wins")),
            F.sum(squared_error).alias("squared_error"),
        )
        .withColumn("wins", col("wins") + failed.cast("double") * healthy_below_band)
    )
    model_names = [(index, model.name) for index, model in enumerate(models)]
    return (
        create_literal_table(
            cases.sparkSession, model_names, "model int, model_name string"
        )
        .join(band_stats, "model", "left")
        .groupBy("model_name")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in confusion_counts),
            try_divide(F.sum("squared_error"), F.sum(failed + healthy)).alias("brier"),
            try_divide(
                F.sum("wins"), F.sum(failed).cast("double") * F.sum(healthy)
            ).alias("auc"),
        )
    )


def compute_threshold_curve(
    cases: DataFrame, model: Model, threshold_pcts: Iterable[int] = range(50, 101, 5)
) -> DataFrame:
    """Compute alerts, caught and missed failures, precision and recall per confidence threshold."""

    def count_at_threshold(percent: int) -> Column:
        alert = is_alert(col("probability"), percent / 100)
        return named_struct(
            threshold_pct=lit(percent),
            alerts=_sum_where(col("failed") + col("sound"), alert),
            caught=_sum_where("failed", alert),
            missed=_sum_where("failed", ~alert),
        )

    return (
        _count_outcomes(cases, [model])
        .agg(array(*map(count_at_threshold, threshold_pcts)).alias("curve"))
        .select(inline("curve"))
        .withColumn("alert_precision", try_divide("caught", "alerts"))
        .withColumn("alert_recall", try_divide("caught", col("caught") + col("missed")))
    )


def compare_models(
    readings: DataFrame,
    old_model: Model,
    new_model: Model,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return reading and machine counts and score shifts for each (old, new) marker style pair."""
    scores = named_struct(old=old_model.probability(), new=new_model.probability())
    scored = readings.dropna(subset="id_machine").select(
        "id_machine", inline(array(scores))
    )
    shift = F.abs(col("new") - col("old"))
    old_style = marker_style(col("old"), threshold).alias("old_style")
    new_style = marker_style(col("new"), threshold).alias("new_style")
    return scored.groupBy(old_style, new_style).agg(
        F.count("*").alias("readings"),
        count_distinct("id_machine").alias("machines"),
        avg(shift).alias("mean_shift"),
        F.max(shift).alias("max_shift"),
    )


def compute_input_coverage(readings: DataFrame, models: Sequence[Model]) -> DataFrame:
    """For each feature a model uses, count the readings where it is null and needs imputation."""
    inputs = [
        {"model_name": model.name, "feature": feature, "splits": splits}
        for model in models
        for feature, splits in model.splits().items()
    ]
    non_null_counts = map_from_arrays(
        lit(list(FEATURES)), array(*map(F.count, FEATURES))
    )
    inputs_array = nested_literal(
        inputs, "array<struct<model_name: string, feature: string, splits: bigint>>"
    )
    return (
        readings.agg(F.count("*").alias("readings"), non_null_counts.alias("present"))
        .select(inline(inputs_array), "readings", "present")
        .withColumn("null_readings", col("readings") - col("present")[col("feature")])
        .drop("present")
    )


def compute_feature_drift(cases: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between cases and live readings per sensor.

    Both empirical CDFs are running counts over the distinct values, computed in balanced blocks.
    """
    datasets = {"case": cases, "live": readings}
    unpivoted = [
        df.select(lit(side).alias("side"), posexplode(array(*FEATURES)))
        for side, df in datasets.items()
    ]
    histogram = materialize(
        unpivoted[0]
        .union(unpivoted[1])
        .toDF("side", "slot", "value")
        .dropna()
        .groupBy("slot", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in datasets))
    )
    summary = histogram.groupBy("slot").agg(
        *(F.sum(side).alias(f"{side}_values") for side in datasets),
        *(
            try_divide(F.sum(col(side) * col("value")), F.sum(side)).alias(
                f"{side}_mean"
            )
            for side in datasets
        ),
    )
    blocks = Blocks.of(histogram, "slot", ["value"])
    count_columns = {f"{side}_up_to": col(side) for side in datasets}
    case_cdf, live_cdf = (
        try_divide(f"{side}_up_to", f"{side}_values") for side in datasets
    )
    ks_distances = (
        blocks.running_totals(histogram, count_columns)
        # Broadcast the summary, which has only one row per sensor.
        .join(broadcast(summary), "slot")
        .groupBy(*summary.columns)
        .agg(F.max(F.abs(case_cdf - live_cdf)).alias("largest_gap"))
    )
    return (
        create_literal_table(
            cases.sparkSession, enumerate(FEATURES), "slot int, feature string"
        )
        .join(ks_distances, "slot", "left")
        .fillna(0, ["case_values", "live_values"])
        .drop("slot")
    )
