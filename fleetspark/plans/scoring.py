"""Jobs that batch score the full history and evaluate supplied or trained models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetspark.functions.clock import ONE_MINUTE, TICK
from fleetspark.functions.markers import ALERT_THRESHOLD
from fleetspark.models import evaluation
from fleetspark.operators import alerts, reliability
from fleetspark.operators.feed import deduplicate_deliveries
from fleetspark.operators.layers import with_prediction
from fleetspark.operators.ranges import get_drifting_sensors
from fleetspark.operators.readings import flatten, with_machine_id
from fleetspark.plans.inputs import NEXT_MODEL, PRODUCTION_MODEL, REPORT_TIME, Inputs
from fleetspark.schemas import MINUTE, VIEW_NAMES
from fleetspark.sources.store import Store


def score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Score every stored reading and overwrite the ``scores`` table, partitioned by minute."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.model(model_name).score(flatten(inputs.history_by_minute()))
    predictions_df = with_prediction(
        scored_df.select(
            "id", "created_on", "id_machine", "failure_probability", MINUTE
        ),
        threshold,
    )
    return Store(spark, target).replace("scores", predictions_df, [MINUTE]).drop(MINUTE)


def failure_map_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Count the markers and alerts that the map would have shown at each historical tick."""
    return alerts.replay_map(
        Inputs(spark, data_dir).scored_history(model_name), threshold
    )


def failure_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Return each machine's alert episodes with their start time, duration and clear time."""
    return alerts.find_alert_episodes(
        Inputs(spark, data_dir).scored_history(model_name), threshold
    )


def sensor_change_before_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_time: timedelta = ONE_MINUTE,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Compute the change in each drifting sensor over the ``lead_time`` before each alert."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_history(model_name)
    return alerts.compute_changes_before_alerts(
        scored_df, get_drifting_sensors(inputs.ranges()), lead_time, threshold
    )


def cutoff_alert_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Backtest whether and when each machine alerted before its voltage reached the cut-off."""
    inputs = Inputs(spark, data_dir)
    readings_df = deduplicate_deliveries(
        inputs.table("sensor_feed")
    ).withColumnsRenamed(VIEW_NAMES)
    return reliability.backtest_alerts(
        inputs.model(model_name).score(readings_df), threshold
    )


def model_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the readings for each input feature of each stored model."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_input_coverage(
        flatten(inputs.history()), inputs.models().load_all()
    )


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model against the inspection labels."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate(inputs.labelled_cases(), inputs.models().load_all())


def alert_threshold_curve(
    spark: SparkSession, data_dir: str, *, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Compute the false positives and false negatives at each alert threshold."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_threshold_curve(
        inputs.labelled_cases(), inputs.model(model_name)
    )


def compare_stored_models(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = PRODUCTION_MODEL,
    new: str = NEXT_MODEL,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Count the markers whose alert status differs between the ``old`` and ``new`` models."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_models(
        flatten(inputs.history()), *map(inputs.model, (old, new)), threshold
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift per sensor between the labelled cases and the stored readings."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_feature_drift(
        inputs.labelled_cases(), flatten(inputs.history())
    )


def machine_reliability_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_TIME - timedelta(minutes=10),
    end: datetime = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Report each machine's time healthy, alerting or not reporting from ``start`` to ``end``."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_history(model_name)
    devices_df = with_machine_id(inputs.devices())
    return reliability.compute_time_by_status(
        scored_df, devices_df, start, end, lookback, threshold
    )
