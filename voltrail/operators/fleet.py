"""Fleet usage: aggregates by day and model, trip detection and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    max_by,
    sequence,
    timestamp_seconds,
    when,
)

from voltrail import schemas
from voltrail.functions import clock
from voltrail.functions.battery import discharge_power_kw, scale_by_interval_hours
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import round_half_away_from_zero, sum_or_zero
from voltrail.functions.rules import is_driving, operating_state
from voltrail.operators import totals
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.timeline import (
    Total,
    earliest_known,
    latest_known,
    deduplicate_readings,
    find_runs,
)
from voltrail.operators.vehicles import with_attributes


def model_averages(fact: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Average state of charge, battery temperature and voltage over each model's readings."""
    vehicle_totals = totals.summarise(drop_null_vehicle_ids(fact), ["vehicle_id"])
    return (
        with_attributes(vehicle_totals, ["model"], dimension)
        .groupBy("model")
        .agg(
            round_half_away_from_zero(totals.pooled_mean("battery_soc"), 2).alias(
                "avg_soc"
            ),
            round_half_away_from_zero(
                totals.pooled_mean("battery_temperature"), 2
            ).alias("avg_batt_temp"),
            round_half_away_from_zero(totals.pooled_mean("battery_voltage"), 2).alias(
                "avg_voltage"
            ),
        )
        .orderBy("model")
    )


def state_mix(fact: DataFrame) -> DataFrame:
    """Compute each day's share of charging, driving and idle readings."""
    state_counts = fact.groupBy("event_date", operating_state().alias("state")).agg(
        count("*").alias("readings"), count_distinct("vehicle_id").alias("vehicles")
    )
    daily_total = F.sum("readings").over(Window.partitionBy("event_date"))
    return state_counts.withColumn("share", col("readings") / daily_total)


def fleet_rollup(
    fact: DataFrame,
    dimension: DataFrame | None = None,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Roll up usage by day, model and manufacture year, with subtotals.

    ``level`` is the number of grouping columns and distinguishes a subtotal from a null attribute.
    """
    attributes = ["model", "manufacture_year"]
    keys = ["event_date", *attributes]
    daily = totals.summarise(drop_null_vehicle_ids(fact), schemas.VEHICLE_DAY)
    daily = with_attributes(daily, attributes, dimension)
    # A rollup of empty input has no grand total. An all-null row forces one and affects no metric.
    padded = daily.unionByName(
        fact.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return (
        padded.rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("level"),
            sum_or_zero("readings").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            scale_by_interval_hours(sum_or_zero("drawn_kw"), interval_seconds).alias(
                "energy_kwh"
            ),
            scale_by_interval_hours(
                sum_or_zero("charging_readings"), interval_seconds
            ).alias("hours"),
            totals.pooled_mean("battery_temperature").alias("avg_batt_temp"),
        )
        .filter((col("readings") > 0) | (col("level") == 0))
        .select(
            "level",
            *keys,
            "readings",
            "vehicles",
            "energy_kwh",
            "hours",
            "avg_batt_temp",
        )
        .withColumnRenamed("hours", "charging_hours")
    )


def usage_profiles(fact: DataFrame) -> DataFrame:
    """Compute each vehicle's mean speed, mean battery temperature and share of time charging.

    Vehicles for which either mean is null are dropped.
    """
    return (
        totals.summarise(drop_null_vehicle_ids(fact), ["vehicle_id"])
        .select(
            "vehicle_id",
            totals.mean("speed").alias("avg_speed"),
            totals.mean("battery_temperature").alias("avg_batt_temp"),
            (col("charging_readings") / col("readings")).alias("charging_share"),
        )
        .dropna()
    )


def driving_trips(
    fact: DataFrame,
    max_gap_seconds: int = 900,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Sessionize readings into trips, ended by a stop or a gap longer than ``max_gap_seconds``."""
    aggregates = {
        "first_km": Total(earliest_known, col("odometer")),
        "last_km": Total(latest_known, col("odometer")),
        "max_speed": Total(F.max, col("speed")),
        "drawn_kw": Total(F.sum, discharge_power_kw()),
    }
    trips = find_runs(
        deduplicate_readings(fact), {"trip": is_driving()}, aggregates, max_gap_seconds
    )
    return trips.select(
        "vehicle_id",
        "start_time",
        "end_time",
        "readings",
        (col("last_km") - col("first_km")).alias("distance_km"),
        "max_speed",
        scale_by_interval_hours(col("drawn_kw"), interval_seconds).alias("energy_kwh"),
    )


def resample(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS, bridged_slots: int = 2
) -> DataFrame:
    """Return each vehicle's latest reading per time bucket.

    Readings are forward-filled into up to ``bridged_slots`` empty buckets.
    """
    clock.time_buckets_per_day(interval_seconds)
    fill_columns = [
        "battery_soc",
        "battery_temperature",
        "power_consumption",
        "charging_status",
    ]
    bucket = clock.time_bucket_index("timestamp", interval_seconds).alias("slot")
    latest_values = [
        max_by(name, "timestamp").alias(name) for name in ("timestamp", *fill_columns)
    ]
    partial_aggregates = (
        deduplicate_readings(fact)
        .groupBy("vehicle_id", "slice", bucket)
        .agg(count("*").alias("readings"), *latest_values)
    )
    # Explode each partial aggregate into the buckets it may fill, then keep the latest per bucket.
    age = col("age")
    bucket_start = timestamp_seconds((col("slot") + age) * interval_seconds).alias(
        "slot_start"
    )
    return (
        partial_aggregates.withColumn(
            "age", explode(sequence(lit(0), lit(bridged_slots)))
        )
        .groupBy("vehicle_id", bucket_start)
        .agg(
            F.sum(when(age == 0, col("readings")).otherwise(0)).alias("readings"),
            *latest_values,
        )
        .withColumnRenamed("timestamp", "source_time")
    )
