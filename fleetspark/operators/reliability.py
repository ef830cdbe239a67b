"""Historical reliability metrics: survival analysis, alert backtesting and availability."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    product,
    struct,
    try_divide,
    unix_micros,
    when,
)

from fleetspark.functions.clock import (
    ONE_DAY,
    TICK,
    epoch_micros,
    to_micros,
    micros_between,
)
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert
from fleetspark.operators.keyed import lookup_join
from fleetspark.operators.ordering import Blocks, collapse_runs, previous_non_null
from fleetspark.schemas import VOLTAGE, VOLTAGE_CUTOFF
from fleetspark.sources.scratch import materialize


def find_survival_intervals(cases_df: DataFrame) -> DataFrame:
    """Return each machine's runs of passed inspections, and whether the next one ``failed``.

    An interval lasts from ``started_at`` to that failure, or is censored at its last inspection.
    Labelled cases with the same machine and timestamp count as one inspection, which failed if
    any of them did.
    """
    inspections_df = materialize(
        cases_df.dropna(subset=["id_machine", "observed_at"])
        .groupBy("id_machine", "observed_at")
        .agg((F.max("failure") == 1).alias("failed"))
    )
    is_healthy = ~col("failed")
    was_healthy = col("had_failed").eqNullSafe(False)
    interval_rows_df = (
        Blocks.of(inspections_df, "id_machine", ["observed_at"])
        .look_back(inspections_df, {"had_failed": previous_non_null("failed")})
        .where(is_healthy | was_healthy)
        .withColumns(dict.fromkeys(("started_at", "ended_at"), col("observed_at")))
    )
    measures = {"started_at": F.min, "ended_at": F.max, "failed": F.max}
    return collapse_runs(
        interval_rows_df,
        ["id_machine"],
        ["observed_at"],
        is_healthy & ~was_healthy,
        measures,
    )


def estimate_survival_curve(intervals_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate by whole days. The windows process one row per day."""
    duration_days = call_function(
        "div", micros_between("started_at", "ended_at"), lit(to_micros(ONE_DAY))
    )
    failures = col("failures")
    at_risk = col("at_risk")
    at_risk_window = Window.orderBy(desc("spell_days"))
    survival = product(1 - failures / at_risk).over(Window.orderBy("spell_days"))
    return (
        intervals_df.groupBy(duration_days.alias("spell_days"))
        .agg(
            count_if("failed").alias("failures"),
            count_if(~col("failed")).alias("censored"),
        )
        .withColumn("at_risk", F.sum(failures + col("censored")).over(at_risk_window))
        .select("spell_days", at_risk, failures, "censored", survival.alias("survival"))
    )


def backtest_alerts(
    scored_df: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    cutoff_voltage: float = VOLTAGE_CUTOFF,
) -> DataFrame:
    """Count each machine's alerts before it first reached ``cutoff_voltage`` and label the outcome.

    A machine that reached the cutoff is ``warned`` if its previous reading was red, with
    ``lead_us`` measured from the start of that alert; ``missed`` if it was green; and
    ``unobserved`` if there was none. Any other machine is ``unconfirmed`` if it had alerts, and
    ``quiet`` otherwise.
    """
    order = ["received_at", "reading_no"]
    readings_df = materialize(
        scored_df.where(col("id_machine").isNotNull()).select(
            "id_machine",
            *order,
            is_alert(col("failure_probability"), threshold).alias("red"),
            (col(VOLTAGE) >= cutoff_voltage).alias("at_cutoff"),
        )
    )
    position = struct(*order)
    cutoff = col("cutoff")
    cutoffs_df = readings_df.groupBy("id_machine").agg(
        F.min(when(col("at_cutoff"), position)).alias("cutoff")
    )
    pre_cutoff_df = lookup_join(readings_df, cutoffs_df, "id_machine").where(
        cutoff.isNull() | (position < cutoff)
    )
    is_alert_start = col("red") & ~col("was_red").eqNullSafe(True)
    alerts_df = (
        Blocks.of(readings_df, "id_machine", order)
        .look_back(
            pre_cutoff_df.select("id_machine", *order, "red"),
            {"was_red": previous_non_null("red")},
        )
        .groupBy("id_machine")
        .agg(
            count_if(is_alert_start).alias("alerts"),
            F.max(when(is_alert_start, col("received_at"))).alias("last_alert_at"),
            max_by("red", position).alias("ends_red"),
        )
    )
    outcome = (
        when(cutoff.isNull(), when(col("alerts") > 0, "unconfirmed").otherwise("quiet"))
        .when(col("ends_red"), "warned")
        .when(~col("ends_red"), "missed")
        .otherwise("unobserved")
    )
    lead_time_us = micros_between("last_alert_at", cutoff["received_at"])
    return cutoffs_df.join(alerts_df, "id_machine", "left").select(
        "id_machine",
        coalesce("alerts", lit(0)).alias("alerts"),
        cutoff["received_at"].alias("cutoff_at"),
        outcome.alias("outcome"),
        when(outcome == "warned", lead_time_us).alias("lead_us"),
    )


def compute_time_by_status(
    scored_df: DataFrame,
    machines_df: DataFrame,
    start: datetime,
    end: datetime,
    status_ttl: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute each machine's green, red and silent time in a period, and its transitions to red.

    Readings with the same machine and timestamp form one report, which is red if any of them is.
    A report is valid for ``status_ttl`` or until the next report. Each report therefore adds a
    full TTL to its own status and subtracts the previous report's remaining TTL from that
    report's status. ``machines_df`` supplies the machines that never reported.
    """
    if (period_us := to_micros(end - start)) <= 0:
        raise ValueError(f"the period from {start} to {end} is empty")
    time = col("time")
    is_red = col("red")
    was_red = col("was_red")
    start_us = lit(epoch_micros(start))
    end_us = lit(epoch_micros(end))
    reports_df = materialize(
        scored_df.where(isnotnull("id_machine"))
        .groupBy("id_machine", unix_micros("created_on").alias("time"))
        .agg(bool_or(is_alert(col("failure_probability"), threshold)).alias("red"))
    )

    def get_remaining_ttl(reported_at: Column, condition: Column) -> Column:
        """Return a report's remaining TTL as of the current row, clipped to the period."""
        overlap = least(reported_at + to_micros(status_ttl), end_us) - greatest(
            time, start_us
        )
        return when(condition & (overlap > 0), overlap).otherwise(0)

    totals_df = (
        Blocks.of(reports_df, "id_machine", ["time"])
        .look_back(
            reports_df,
            {"earlier": previous_non_null("time"), "was_red": previous_non_null("red")},
        )
        .groupBy("id_machine")
        .agg(
            F.sum(
                get_remaining_ttl(time, ~is_red)
                - get_remaining_ttl(col("earlier"), ~was_red)
            ).alias("green_us"),
            F.sum(
                get_remaining_ttl(time, is_red)
                - get_remaining_ttl(col("earlier"), was_red)
            ).alias("red_us"),
            count_if(is_red & ~was_red & (time >= start_us) & (time < end_us)).alias(
                "onsets"
            ),
        )
    )
    registered_df = machines_df.select("id_machine").dropna().distinct()
    green_us = col("green_us")
    return (
        totals_df.join(registered_df, "id_machine", "full")
        .fillna(0)
        .select(
            "id_machine",
            green_us,
            "red_us",
            (period_us - green_us - col("red_us")).alias("silent_us"),
            "onsets",
            (green_us / period_us).alias("availability"),
            try_divide(green_us / 1e6, "onsets").alias("green_seconds_per_onset"),
        )
    )
