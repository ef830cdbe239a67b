"""Alert analysis on scored history: map replay, alert episodes and pre-alert sensor changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from fleetspark.functions.clock import ONE_MINUTE, TICK, add_interval, interval_start
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert
from fleetspark.operators.ordering import Blocks, collapse_runs, previous_non_null
from fleetspark.operators.reshape import unpivot_sensors
from fleetspark.schemas import VIEW_NAMES
from fleetspark.sources.scratch import materialize


def _with_alert_flag(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    alert_flag = is_alert(col("failure_probability"), threshold).alias("red")
    valid_df = scored_df.where(col("id_machine").isNotNull())
    return valid_df.select("id_machine", "created_on", "id", alert_flag, *extra_cols)


def replay_map(scored_df: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Count the markers that the map would have shown at the start of every tick.

    A reading is visible at the end of its tick, and also at the start if it arrived exactly then.
    Timestamp ties are counted first, so selecting the latest per machine is a simple aggregation.
    """
    tick = interval_start("created_on", TICK)
    next_tick = add_interval(tick, TICK)
    visible_at = when(tick == col("created_on"), array(tick, next_tick)).otherwise(
        array(next_tick)
    )
    return (
        _with_alert_flag(scored_df, threshold)
        .groupBy("id_machine", "created_on")
        .agg(count("*").alias("tied"), count_if("red").alias("red"))
        .withColumn("as_of", explode(visible_at))
        .groupBy("as_of", "id_machine")
        .agg(*(max_by(name, "created_on").alias(name) for name in ("tied", "red")))
        .groupBy("as_of")
        .agg(
            count("*").alias("machines"),
            F.sum("tied").alias("markers"),
            F.sum("red").alias("red_markers"),
            count_if(col("red") > 0).alias("red_machines"),
        )
    )


def find_alert_episodes(
    scored_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per run of a machine's consecutive alert readings, with the time it cleared."""
    readings_df = materialize(
        _with_alert_flag(scored_df, threshold, "failure_probability")
    )
    blocks = Blocks.of(readings_df, "id_machine", ["created_on", "id"])
    alert_flag = col("red")
    created_on = col("created_on")
    is_onset = alert_flag & ~col("was_red").eqNullSafe(True)
    # Keep the non-alert reading that clears an alert as the last row of its run.
    runs_df = (
        blocks.look_back(readings_df, {"was_red": previous_non_null("red")})
        .where(alert_flag | col("was_red"))
        .withColumns(
            {
                "first_id": when(is_onset, col("id")),
                "started_at": created_on,
                "ended_at": when(alert_flag, created_on),
                "readings": alert_flag.cast("bigint"),
                "peak_probability": col("failure_probability"),
                "cleared_at": when(~alert_flag, created_on),
            }
        )
    )
    aggs = {
        "started_at": F.min,
        "ended_at": F.max,
        "readings": F.sum,
        "peak_probability": F.max,
        "cleared_at": F.max,
    }
    episodes_df = collapse_runs(
        runs_df, blocks.keys, blocks.order, is_onset, aggs | {"first_id": F.max}
    )
    return episodes_df.select("first_id", "id_machine", *aggs)


def compute_changes_before_alerts(
    scored_df: DataFrame,
    sensors: Sequence[str],
    lead_time: timedelta = ONE_MINUTE,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compare each alert onset with the machine's latest reading as of ``lead_time`` earlier.

    This is an as-of join implemented as a union, which avoids generating row pairs. Each alert
    reading gets a probe row, shifted back in time and sorted with the readings. A single lookup of
    the previous reading then finds each probe's baseline and identifies which alerts are onsets.
    """
    features = [VIEW_NAMES[sensor] for sensor in sensors]
    readings_df = materialize(_with_alert_flag(scored_df, threshold, *features)).select(
        "id_machine",
        "created_on",
        lit(False).alias("is_probe"),
        "id",
        struct("id", "red", *features).alias("reading"),
    )
    probes_df = readings_df.where("reading.red").withColumns(
        {
            "created_on": add_interval("created_on", -lead_time),
            "is_probe": lit(True),
            "reading": lit(None),
        }
    )
    timeline_df = readings_df.union(probes_df)
    is_probe = col("is_probe")
    onsets_df = (
        Blocks.of(timeline_df, "id_machine", ["created_on", "is_probe", "id"])
        .look_back(
            timeline_df, {"before": previous_non_null("reading")}, sparse=["reading"]
        )
        .where(is_probe | (col("reading.red") & ~col("before.red")))
        .groupBy("id", "id_machine")
        .agg(
            F.max("reading").alias("onset"),
            F.max(when(is_probe, col("before"))).alias("baseline"),
        )
        .dropna(subset="onset")
    )
    changes_df = unpivot_sensors(
        onsets_df,
        sensors,
        keep=["id", "id_machine", "baseline"],
        value_before=lambda sensor: f"baseline.{VIEW_NAMES[sensor]}",
        value_at=lambda sensor: f"onset.{VIEW_NAMES[sensor]}",
    )
    return changes_df.select(
        "id",
        "sensor",
        "id_machine",
        col("baseline.id").alias("baseline_id"),
        "value_before",
        "value_at",
        (col("value_at") - col("value_before")).alias("value_change"),
    )
