"""Hourly message delivery metrics for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from voltrail.functions import clock
from voltrail.operators.messages import decode

_HOUR_KEY = ["publish_date", "hour_start"]
_COUNT_COLUMNS = ["deliveries", "messages", "invalid", "late", "early"]


def hourly_counts(messages_df: DataFrame) -> DataFrame:
    """Aggregate delivery metrics by publish hour, given one row per message.

    Messages where ``is_new`` is false contribute only to ``deliveries``. A message is late if it
    was published more than one reporting interval after its reading's timestamp.
    """
    is_new = col("is_new")
    lag_seconds = when(
        is_new & isnull("fault"), clock.seconds_between("timestamp", "publish_time")
    )
    return (
        decode(messages_df, values=())
        .withColumn(
            "hour_start",
            clock.time_bucket_start("publish_time", clock.SECONDS_PER_HOUR),
        )
        .groupBy(_HOUR_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count_if(is_new).alias("messages"),
            count_if(is_new & lag_seconds.isNull()).alias("invalid"),
            count_if(lag_seconds > clock.INTERVAL_SECONDS).alias("late"),
            count_if(lag_seconds < 0).alias("early"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )


def sum_hours(counts: DataFrame) -> DataFrame:
    """Merge the ``hourly_counts`` results of multiple batches."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    max_lag = F.max("max_lag_seconds").alias("max_lag_seconds")
    return counts.groupBy(_HOUR_KEY).agg(*sums, max_lag)


def consumer_counts(landed_df: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Count the rows stored by each of the topic's two main consumers, per event date."""
    combined_df = landed_df.select("event_date", lit(True).alias("landed")).unionByName(
        enriched_df.select("event_date", lit(False).alias("landed"), "is_anomaly"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("event_date").agg(
        count_if("landed").alias("landed_rows"),
        count_if(~col("landed")).alias("enriched_rows"),
        count_if("is_anomaly").alias("anomalous_rows"),
    )
