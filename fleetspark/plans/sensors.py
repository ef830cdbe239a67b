"""Sensor analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import drift, ranges, sensors
from fleetspark.operators.readings import parse_readings
from fleetspark.operators.spikes import find_spikes
from fleetspark.plans.inputs import Inputs
from fleetspark.sources.store import Store


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored sensor value outside its normal range, flagging voltage at the cut-off."""
    inputs = Inputs(spark, data_dir)
    return ranges.find_out_of_range(parse_readings(inputs.history()), inputs.ranges())


def range_breaches_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values by state and sensor."""
    inputs = Inputs(spark, data_dir)
    readings_df = parse_readings(inputs.history())
    return ranges.count_breaches_by_state(
        readings_df, inputs.valid_devices(), inputs.ranges()
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's observed operating range per country using approximate quantiles."""
    inputs = Inputs(spark, data_dir)
    return sensors.estimate_quantiles_by_country(
        parse_readings(inputs.history()), inputs.valid_devices()
    )


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every episode in which a machine's drifting sensor rises or falls monotonically."""
    inputs = Inputs(spark, data_dir)
    return drift.episodes(
        inputs.table("sensor_feed"), ranges.get_drifting_sensors(inputs.ranges())
    )


def drift_profile(
    spark: SparkSession, data_dir: str, *, min_steps: int = drift.SUSTAINED_STEPS
) -> DataFrame:
    """Summarize each sensor's typical drift, to inform alert thresholds and service intervals."""
    return drift.profile(drift_episodes(spark, data_dir), min_steps)


def concurrent_drifts(
    spark: SparkSession, data_dir: str, *, min_steps: int = drift.SUSTAINED_STEPS
) -> DataFrame:
    """Find overlapping drift episodes between two sensors on the same machine."""
    inputs = Inputs(spark, data_dir)
    drifting_sensors = ranges.get_drifting_sensors(inputs.ranges())
    return drift.find_overlapping_episodes(
        drift.episodes(inputs.table("sensor_feed"), drifting_sensors),
        drifting_sensors,
        min_steps,
    )


def sensor_spikes(
    spark: SparkSession, data_dir: str, *, range_share: float = 0.5
) -> DataFrame:
    """Detect sensor spikes relative to each machine's recent values."""
    inputs = Inputs(spark, data_dir)
    return find_spikes(inputs.table("sensor_feed"), inputs.ranges(), range_share)


def sensor_minute_rollup(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write aggregates per machine, minute and sensor, for trend charts."""
    rollup_df = sensors.aggregate_by_minute(
        Inputs(spark, data_dir).table("sensor_feed")
    )
    return Store(spark, target).replace("minute_rollup", rollup_df)


def voltage_cutoff_forecast(
    spark: SparkSession, data_dir: str, *, min_slope: float = 0.1
) -> DataFrame:
    """Forecast the time to voltage cut-off from each machine's trend."""
    return sensors.forecast_voltage_cutoff(
        Inputs(spark, data_dir).table("sensor_feed"), min_slope
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations across the fleet."""
    return sensors.compute_correlations(Inputs(spark, data_dir).table("sensor_feed"))


def readings_on_tick_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    carry_ticks: int = 5,
    target: str | None = None
) -> DataFrame:
    """Write readings resampled to one row per machine and tick, forward-filling short gaps."""
    resampled_df = sensors.resample_to_ticks(
        Inputs(spark, data_dir).table("sensor_feed"), carry_ticks
    )
    return Store(spark, target).replace("tick_grid", resampled_df)
