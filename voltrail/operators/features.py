"""Model features: one row per vehicle and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from voltrail import schemas
from voltrail.functions.battery import MAX_HEALTH_SCORE, scale_by_interval_hours
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import round_half_away_from_zero
from voltrail.operators.distribution import percentile, value_counts
from voltrail.operators.totals import energy_kwh_or_null, mean, summarise

LABEL = "is_anomaly"
LABEL_PERCENTILE = 95
HOLDOUT_PERCENT = 20


def daily_measures(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Aggregate measures per vehicle-day, including rows with a null vehicle id."""
    totals = summarise(fact, schemas.VEHICLE_DAY)
    return with_daily_measures(totals, interval_seconds).select(schemas.DAILY.names)


def with_daily_measures(
    totals: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Add the rounded daily measures to vehicle-day aggregates."""
    variance = try_divide("voltage_squares", col("battery_voltage_count") - 1)
    return totals.withColumns(
        {
            "avg_soc": round_half_away_from_zero(mean("battery_soc"), 2),
            "min_soc": round_half_away_from_zero(col("lowest_soc"), 2),
            "avg_batt_temp": round_half_away_from_zero(mean("battery_temperature"), 2),
            "max_batt_temp": round_half_away_from_zero(col("highest_batt_temp"), 2),
            "avg_voltage": round_half_away_from_zero(mean("battery_voltage"), 2),
            "voltage_stddev": round_half_away_from_zero(sqrt(variance), 4),
            "avg_motor_temp": round_half_away_from_zero(mean("motor_temperature"), 2),
            "avg_speed": round_half_away_from_zero(mean("speed"), 2),
            "avg_power": round_half_away_from_zero(mean("power_consumption"), 3),
            "daily_energy_kwh": round_half_away_from_zero(
                energy_kwh_or_null(interval_seconds), 2
            ),
            "charging_intervals": col("charging_readings"),
        }
    )


def with_lifetime_health(
    daily: DataFrame,
    health: DataFrame,
    fill_missing: bool = True,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Join three lifetime metrics from the health table, which lags behind the readings.

    With ``fill_missing``, a vehicle missing from that table is treated as new: it gets the maximum
    health score and the day's totals as its lifetime totals. Otherwise it gets nulls.
    """
    lifetime = health.select(
        "vehicle_id",
        "health_score",
        col("total_energy_kwh").alias("lifetime_energy_kwh"),
        col("charging_hours").alias("lifetime_charging_hours"),
    )
    joined = daily.join(lifetime, "vehicle_id", "left")
    if not fill_missing:
        return joined
    fallbacks = {
        "health_score": lit(MAX_HEALTH_SCORE),
        "lifetime_energy_kwh": col("daily_energy_kwh"),
        "lifetime_charging_hours": scale_by_interval_hours(
            col("charging_intervals"), interval_seconds
        ),
    }
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in fallbacks.items()}
    )


def with_label(daily: DataFrame, percent: float = LABEL_PERCENTILE) -> DataFrame:
    """Label days whose peak battery temperature exceeds ``threshold``, a percentile of all peaks.

    A fixed threshold might never be reached, leaving no positive examples. ``daily`` is read three
    times, so it should be materialized.
    """
    threshold = percentile(value_counts(daily, "max_batt_temp"), percent)
    with_threshold = daily.withColumn("threshold", threshold)
    return with_threshold.withColumn(LABEL, col("max_batt_temp") > col("threshold"))


def label_balance(labelled: DataFrame) -> DataFrame:
    """Count vehicle-days per label and compute balanced class weights."""
    class_counts = labelled.groupBy(LABEL).agg(
        count("*").alias("vehicle_days"), F.max("threshold").alias("threshold")
    )
    labelled_count = when(col(LABEL).isNotNull(), col("vehicle_days"))
    # There are at most three rows, all with the same threshold, so the window covers them all.
    weight = F.sum(labelled_count).over(Window.partitionBy("threshold")) / (
        2 * labelled_count
    )
    return class_counts.select(
        LABEL, "vehicle_days", weight.alias("class_weight"), "threshold"
    )


def is_held_out(percent: int = HOLDOUT_PERCENT) -> Column:
    """Return whether a vehicle-day is in the holdout set, based only on a hash of its key."""
    return pmod(xxhash64(*schemas.VEHICLE_DAY), lit(100)) < percent


def train_holdout_split(fact: DataFrame) -> DataFrame:
    split = when(is_held_out(), "holdout").otherwise("train")
    return fact.select(schemas.VEHICLE_DAY).distinct().withColumn("split", split)
