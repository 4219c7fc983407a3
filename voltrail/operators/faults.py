"""Detect telemetry device faults that require field repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    row_number,
    when,
)

from voltrail import schemas
from voltrail.functions import clock, geo
from voltrail.functions.vehicles import ID_PATTERN, intended_id
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.timeline import deduplicate_timeline, with_neighbour

_POSITION_COLUMNS = ["latitude", "longitude"]


def dead_sensors(fact: DataFrame) -> DataFrame:
    """Find runs of consecutive reporting days on which a vehicle's sensor returned only nulls.

    Days without readings do not end a run. A run is ``ongoing`` if it includes the vehicle's latest
    reporting day. All runs are returned, so those with few ``readings`` may be false positives.
    """
    sensor_cols = schemas.READING_VALUES
    null_sensors = array_compact(
        array(*[when(count(name) == 0, name) for name in sensor_cols])
    )
    daily_df = (
        drop_null_vehicle_ids(fact)
        .groupBy(schemas.VEHICLE_DAY)
        .agg(count("*").alias("readings"), null_sensors.alias("silent"))
    )
    # Gaps and islands over one row per day: the row number difference is constant within a run.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(desc("event_date"))
    sensor_window = vehicle_window.partitionBy("vehicle_id", "sensor")
    return (
        daily_df.withColumn("days_back", row_number().over(vehicle_window))
        .withColumn("sensor", explode("silent"))
        .withColumn("run", col("days_back") - row_number().over(sensor_window))
        .groupBy("vehicle_id", "sensor", "run")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.sum("readings").alias("readings"),
            (F.min("days_back") == 1).alias("ongoing"),
        )
        .drop("run")
    )


def position_jumps(
    fact: DataFrame, max_kmh: float = 300.0, noise_km: float = 1.0
) -> DataFrame:
    """Find GPS fixes too far from the previous fix to be explained by driving and GPS noise."""
    valid_gps_df = drop_null_vehicle_ids(fact).filter(
        geo.has_valid_coordinates() & ~geo.has_no_gps_fix()
    )
    positions_df = valid_gps_df.select(*schemas.READING_KEY, *_POSITION_COLUMNS)
    distance_km = geo.great_circle_metres(col("previous.point"), col("point")) / 1_000
    elapsed_seconds = clock.seconds_between("previous.timestamp", "timestamp")
    is_jump = (
        distance_km > noise_km + max_kmh * elapsed_seconds / clock.SECONDS_PER_HOUR
    )
    points_df = deduplicate_timeline(positions_df, _POSITION_COLUMNS).withColumn(
        "point", geo.cartesian_position()
    )
    return with_neighbour(
        points_df, "previous", ["timestamp", "point"], is_jump
    ).select(
        *positions_df.columns,
        elapsed_seconds.alias("seconds"),
        distance_km.alias("jump_km"),
    )


def malformed_ids(readings: DataFrame) -> DataFrame:
    """Return each malformed vehicle ID with its likely intended ID.

    All other jobs match IDs exactly, so they treat each malformed ID as a separate vehicle.
    """
    return (
        readings.filter(~col("vehicle_id").rlike(ID_PATTERN))
        .groupBy("vehicle_id")
        .agg(
            intended_id("vehicle_id").alias("intended_id"),
            count("*").alias("readings"),
            F.max("timestamp").alias("last_reading"),
        )
        .filter(~col("intended_id").eqNullSafe(col("vehicle_id")))
    )
