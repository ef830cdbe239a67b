"""Training examples for predicting which healthy (green) machines are about to alert (turn red)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, struct

from fleetspark.functions.basics import finite
from fleetspark.functions.clock import TICK, interval_index, interval_start
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert
from fleetspark.models.training import Candidate
from fleetspark.operators.feed import deduplicate_deliveries
from fleetspark.schemas import FEATURES, SENSORS, VIEW_NAMES

# Prediction horizon of a warning, in ticks.
HORIZON = 6

# Lags for the trend features, counted in end-of-tick readings.
_LAGS = (1, 3)
_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 9,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "0.3",
}


def get_last_readings_per_tick(feed: DataFrame) -> DataFrame:
    """Return the last deduplicated reading per machine and arrival tick, using sensor view names.

    Partial aggregation reduces a high-volume machine to one row per tick before the shuffle.
    """
    return (
        deduplicate_deliveries(feed)
        .where(isnotnull("id_machine"))
        .groupBy("id_machine", interval_start("received_at", TICK).alias("tick_start"))
        .agg(F.max(struct("received_at", "reading_no", *SENSORS)).alias("closing"))
        .select("id_machine", "tick_start", "closing.*")
        .withColumnsRenamed(VIEW_NAMES)
    )


def _trend_features(trend_sensors: Sequence[str]) -> dict[str, tuple[str, int]]:
    names = ("failure_probability", *trend_sensors)
    return {f"{name}_change_{lag}": (name, lag) for name in names for lag in _LAGS}


def warning_examples(
    scored: DataFrame,
    trend_sensors: Sequence[str],
    horizon: int = HORIZON,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Label the scored, non-alerting end-of-tick readings that have a follow-up within the horizon.

    ``turns_red`` is 1 if any of those follow-up readings is an alert. Features use no future data:
    the reading, its score, trends in the score and in ``trend_sensors``, and the recent scores.
    """
    probability = col("failure_probability")
    alert = is_alert(probability, threshold)
    machine_window = Window.partitionBy("id_machine").orderBy("tick")
    lookback_window = machine_window.rangeBetween(-horizon, 0)
    trend_columns = {
        trend: finite(col(name) - F.lag(name, lag).over(machine_window))
        for trend, (name, lag) in _trend_features(trend_sensors).items()
    }
    examples = scored.withColumn(
        "tick", interval_index("tick_start", TICK)
    ).withColumns(
        {
            **trend_columns,
            "recent_mean": avg(probability).over(lookback_window),
            "recent_peak": F.max(probability).over(lookback_window),
            "turns_red": F.max(alert.cast("int")).over(
                machine_window.rangeBetween(1, horizon)
            ),
        }
    )
    return examples.where(~alert & isnotnull("turns_red")).drop("tick")


def build_warning_candidate(trend_sensors: Sequence[str]) -> Candidate:
    """Return the random forest candidate to train on the early-warning examples."""
    features = (
        *FEATURES,
        "failure_probability",
        *_trend_features(trend_sensors),
        "recent_mean",
        "recent_peak",
    )
    return Candidate(settings=_FOREST_PARAMS, features=features)


def as_cases(examples: DataFrame) -> DataFrame:
    """Add the key and label columns that training and evaluation expect."""
    return examples.withColumns(
        {"case_id": col("reading_no"), "failure": col("turns_red")}
    )
