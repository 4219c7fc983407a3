"""Queries for battery health, wear, temperatures and anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltrail.models import pack_life
from voltrail.models.battery_life import fit_degradation_curve, forecast
from voltrail.operators import (
    anomalies,
    health,
    packs,
    sketches,
    temperature,
    trimming,
    wear,
)
from voltrail.plans.health import add_batch, add_uploads, refresh_health
from voltrail.plans.summaries import refresh_temperature_sketches
from voltrail.queries.workspace import empty_warehouse, populated_lake, read_fact
from voltrail.session import truncate_lineage
from voltrail.sources.inputs import Inputs


def battery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics and a health score per vehicle from the full lake."""
    health_table = empty_warehouse(spark).health
    refresh_health(populated_lake(spark, data_dir), health_table)
    return health_table.read()


def battery_health_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the health table by adding each day's late uploads to the historical totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = empty_warehouse(spark)
    add_batch(inputs.readings(), "history", warehouse)
    add_uploads(inputs.late_readings(), warehouse)
    return warehouse.health.read()


def health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's trailing-week health score and its day-over-day change."""
    return health.health_trend(read_fact(spark, data_dir))


def battery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equivalent full cycles and deep discharges per battery."""
    return wear.battery_cycles(read_fact(spark, data_dir))


def battery_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each battery's usable capacity, measured while charging, with its rated capacity."""
    return wear.capacity_estimates(
        read_fact(spark, data_dir), Inputs(spark, data_dir).registry()
    )


def standstill_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's charge loss per day while idling and while switched off."""
    return wear.standstill_drain(read_fact(spark, data_dir))


def voltage_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of voltage against state of charge for each vehicle."""
    return wear.voltage_curves(Inputs(spark, data_dir).readings())


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the years and cycles until each pack degrades to 80 percent of rated capacity."""
    registry_df = Inputs(spark, data_dir).registry()
    profiles = truncate_lineage(
        wear.wear_profiles(read_fact(spark, data_dir), registry_df)
    )
    return forecast(profiles, fit_degradation_curve(profiles))


def pack_life_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 6, 5)
) -> DataFrame:
    """Forecast end of life for each in-service pack from its own and fleet-wide capacity tests."""
    inputs = Inputs(spark, data_dir)
    return pack_life.forecast(inputs.pack_tests(), inputs.packs(), as_of)


def battery_degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity fade by model and pack age, with spread, cycles and imbalance."""
    inputs = Inputs(spark, data_dir)
    return packs.degradation_curves(
        inputs.pack_tests(), inputs.packs(), inputs.registry()
    )


def pack_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 6, 5)
) -> DataFrame:
    """Estimate pack survival curves per model, treating in-service packs as right-censored."""
    inputs = Inputs(spark, data_dir)
    return packs.survival_curves(inputs.packs(), inputs.registry(), as_of)


def temperature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide minimum, maximum, mean and 95th percentile battery temperature."""
    return temperature.temperature_distribution(read_fact(spark, data_dir))


def abnormal_temperature_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five vehicles with the most readings above the fleet's 95th percentile."""
    return temperature.abnormal_temperature_vehicles(read_fact(spark, data_dir))


def temperature_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each battery temperature threshold from 30 to 45 degrees would flag."""
    return temperature.threshold_sweep(read_fact(spark, data_dir))


def hot_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days on which a vehicle's battery was among the fleet's hottest."""
    return temperature.hot_day_streaks(read_fact(spark, data_dir))


def robust_temperature_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's normal battery temperature range after trimming outliers."""
    return trimming.robust_temperature_limits(read_fact(spark, data_dir))


def running_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative battery temperature percentiles from stored sketches."""
    warehouse = empty_warehouse(spark)
    refresh_temperature_sketches(read_fact(spark, data_dir), warehouse)
    return sketches.running_percentiles(warehouse.temperature_sketches.read())


def anomaly_reason_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anomaly rule's trigger rate by day and vehicle model."""
    return anomalies.reason_rates(read_fact(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive readings that trigger the same rule into episodes."""
    return anomalies.episodes(read_fact(spark, data_dir))
