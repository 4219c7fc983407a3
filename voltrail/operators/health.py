"""Battery health per vehicle: lifetime metrics and a rolling seven-day trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, try_divide, unix_date, zeroifnull

from voltrail import schemas
from voltrail.functions.battery import health_score, scale_by_interval_hours
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import round_half_away_from_zero
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.totals import mean, summarise


def battery_health(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute lifetime metrics and a health score for every vehicle id, including null."""
    return health_from_totals(summarise(fact, ["vehicle_id"]), interval_seconds)


def health_from_totals(
    totals: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Build the health table from per-vehicle aggregates. A pack without temperatures scores 0."""

    def scale_and_round(column_name: str) -> Column:
        return round_half_away_from_zero(
            scale_by_interval_hours(col(column_name), interval_seconds), 2
        )

    avg_temperature = round_half_away_from_zero(mean("battery_temperature"), 2)
    return totals.select(
        "vehicle_id",
        round_half_away_from_zero(mean("battery_soc"), 2).alias("avg_soc_pct"),
        avg_temperature.alias("avg_batt_temp_c"),
        round_half_away_from_zero(col("highest_batt_temp"), 2).alias("max_batt_temp_c"),
        round_half_away_from_zero(mean("battery_voltage"), 2).alias("avg_voltage"),
        round_half_away_from_zero(mean("motor_temperature"), 2).alias(
            "avg_motor_temp_c"
        ),
        round_half_away_from_zero(mean("speed"), 2).alias("avg_speed_kmh"),
        round_half_away_from_zero(mean("power_consumption"), 3).alias("avg_power_kw"),
        scale_and_round("drawn_kw").alias("total_energy_kwh"),
        scale_and_round("charged_kw").alias("total_charged_kwh"),
        scale_and_round("charging_readings").alias("charging_hours"),
        col("readings").alias("total_readings"),
        zeroifnull(health_score(avg_temperature)).alias("health_score"),
    )


def health_trend(fact: DataFrame) -> DataFrame:
    """Compute the trailing seven-day health score and its change for each vehicle-day."""
    # These windows process one row per vehicle-day, regardless of reporting frequency.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day_number")
    window_7d = vehicle_window.rangeBetween(-6, Window.currentRow)
    reading_count = F.sum("battery_temperature_count").over(window_7d)
    avg_temperature = try_divide(
        F.sum("battery_temperature_sum").over(window_7d), reading_count
    )
    score = col("health_score_7d")
    return (
        summarise(drop_null_vehicle_ids(fact), schemas.VEHICLE_DAY)
        .withColumn("day_number", unix_date("event_date"))
        .withColumns({"readings_7d": reading_count, "mean": avg_temperature})
        .withColumn("avg_batt_temp_7d", round_half_away_from_zero(col("mean"), 2))
        .withColumn("health_score_7d", health_score(col("avg_batt_temp_7d")))
        .select(
            *schemas.VEHICLE_DAY,
            "readings_7d",
            "avg_batt_temp_7d",
            score,
            round_half_away_from_zero(score - lag(score).over(vehicle_window), 1).alias(
                "score_change"
            ),
        )
    )
