"""Sessionization of readings into the periods in which a vehicle was reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from voltrail import schemas
from voltrail.functions.clock import seconds_between, time_bucket_index
from voltrail.functions.numbers import is_true

MAX_GAP_SECONDS = 1_800


def build_partial_sessions(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one partial session per vehicle and half-hour bucket.

    No gap within a bucket can exceed ``MAX_GAP_SECONDS``.
    """
    bucket = time_bucket_index("timestamp", MAX_GAP_SECONDS).alias("slot")
    periods = readings.groupBy(*schemas.VEHICLE_DAY, bucket).agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        count("*").alias("messages"),
        F.min("battery_soc").alias("min_soc"),
    )
    return periods.drop("slot")


def join_periods(
    periods: DataFrame, keys: Sequence[str] = ("vehicle_id",)
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``MAX_GAP_SECONDS`` apart.

    The number of periods per day is bounded, so the window stays small even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = is_true(
        seconds_between(max_previous_end, "start_time") <= MAX_GAP_SECONDS
    )
    return (
        periods.withColumn("opening", when(~continues_session, col("start_time")))
        .withColumn("start_time", F.max("opening").over(window))
        .groupBy(*keys, "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("messages").alias("messages"),
            F.min("min_soc").alias("min_soc"),
        )
    )
