"""Battery temperature distributions, outlier vehicles and alert thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
)

from voltrail import schemas
from voltrail.functions.numbers import round_half_away_from_zero, sum_or_zero
from voltrail.operators.distribution import (
    nearest_rank_percentile,
    percentile,
    rank_values,
    value_counts,
)
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.session import truncate_lineage

TEMPERATURE = "battery_temperature"


def temperature_distribution(fact: DataFrame) -> DataFrame:
    """Return one row with the count, min, mean, 95th percentile and max of battery temperature."""
    return rank_values(_temperature_counts(fact)).agg(
        sum_or_zero("count").alias("readings"),
        F.min("value").alias("min_temp"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("avg_temp"),
        nearest_rank_percentile(95).alias("p95_temp"),
        F.max("value").alias("max_temp"),
    )


def abnormal_temperature_vehicles(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the vehicles with the most readings above the fleet's 95th percentile."""
    return (
        fact.withColumn("p95", percentile(_temperature_counts(fact), 95))
        .groupBy("vehicle_id")
        .agg(
            count_if(col(TEMPERATURE) > col("p95")).alias("readings_above_p95"),
            round_half_away_from_zero(F.max(TEMPERATURE), 2).alias("max_batt_temp"),
            F.max("p95").alias("p95"),
        )
        .filter(col("readings_above_p95") > 0)
        .orderBy(desc("readings_above_p95"), "vehicle_id")
        .limit(limit)
    )


def threshold_sweep(
    fact: DataFrame, thresholds: Sequence[int] = range(30, 46)
) -> DataFrame:
    """Count the readings, vehicle-days and vehicles each threshold would flag, in one scan."""
    thresholds_by_column = {
        f"above_{i}": threshold for i, threshold in enumerate(thresholds)
    }
    daily_counts = (
        drop_null_vehicle_ids(fact)
        .groupBy(schemas.VEHICLE_DAY)
        .agg(
            count(TEMPERATURE).alias("readings"),
            *[
                count_if(col(TEMPERATURE) > threshold).alias(name)
                for name, threshold in thresholds_by_column.items()
            ],
        )
    )
    vehicle_counts = daily_counts.groupBy("vehicle_id").agg(
        *[F.sum(name).alias(name) for name in ("readings", *thresholds_by_column)],
        *[
            count_if(col(name) > 0).alias(f"days_{name}")
            for name in thresholds_by_column
        ],
    )

    def build_metrics(name: str, threshold: int) -> Column:
        return struct(
            lit(threshold).alias("threshold"),
            sum_or_zero(name).alias("flagged_readings"),
            sum_or_zero(f"days_{name}").alias("flagged_vehicle_days"),
            count_if(col(name) > 0).alias("flagged_vehicles"),
            try_divide(F.sum(name), F.sum("readings")).alias("flagged_share"),
        )

    metrics = array(
        *[
            build_metrics(name, threshold)
            for name, threshold in thresholds_by_column.items()
        ]
    )
    return vehicle_counts.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def hot_day_streaks(
    fact: DataFrame, percent: float = 95, min_days: int = 2
) -> DataFrame:
    """Find consecutive days on which a vehicle's peak exceeded a percentile of all daily peaks."""
    vehicle_days = drop_null_vehicle_ids(fact).groupBy(schemas.VEHICLE_DAY)
    peaks = truncate_lineage(vehicle_days.agg(F.max(TEMPERATURE).alias("peak")))
    threshold = percentile(value_counts(peaks, "peak"), percent)
    hot_days = peaks.withColumn("threshold", threshold).filter(
        col("peak") > col("threshold")
    )
    # Gaps and islands: with one row per vehicle-day, date minus row number is constant in a streak.
    row_number = F.row_number().over(
        Window.partitionBy("vehicle_id").orderBy("event_date")
    )
    return (
        hot_days.withColumn("streak", unix_date("event_date") - row_number)
        .groupBy("vehicle_id", "streak")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            count("*").alias("hot_days"),
            F.max("peak").alias("max_batt_temp"),
            F.max("threshold").alias("threshold"),
        )
        .filter(col("hot_days") >= min_days)
        .drop("streak")
    )


def _temperature_counts(fact: DataFrame) -> DataFrame:
    return truncate_lineage(value_counts(fact, TEMPERATURE))
