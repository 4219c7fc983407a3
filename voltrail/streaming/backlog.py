"""Drain the message backlog that built up while enrichment was stopped, and log each drain."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from voltrail import schemas
from voltrail.functions.clock import SECONDS_PER_DAY, seconds_between, utc_date
from voltrail.functions.numbers import is_true, sum_or_zero
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.operators.anomalies import with_anomaly_flags
from voltrail.operators.messages import decode
from voltrail.session import cached
from voltrail.sources.tables import Table
from voltrail.streaming.subscription import Subscription

HIGH_BACKLOG = 10_000
RETENTION_SECONDS = SECONDS_PER_DAY


def drain_backlog(
    subscription: Subscription,
    enriched: Table,
    log: Table,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> None:
    """Enrich all pending messages regardless of age, append a summary row to ``log``, and stop.

    The drain ID only advances once that row is written, so rerunning resumes an interrupted drain.
    """
    enriched.require()
    log.recover()
    drain_id = log.read_or_empty().count() + 1
    batch_stats = subscription.state(
        f"drains/{drain_id}", schemas.BACKLOG, day_column=None
    )
    is_valid = isnull("fault")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            readings_df = batch_df.filter(is_valid).withColumn(
                "event_date", utc_date("timestamp")
            )
            enriched.append(
                with_anomaly_flags(readings_df, limits), load_id, regroup=False
            )
            stats_df = batch_df.agg(
                count("*").alias("deliveries"),
                count_if(is_valid).alias("enriched_rows"),
                count_if(~is_valid).alias("dropped_rows"),
                F.min("publish_time").alias("oldest_published"),
                F.max("publish_time").alias("newest_published"),
            )
            batch_stats.append(stats_df, load_id)

    value_cols = [
        name for name in schemas.ENRICHED_INPUT.names if name in schemas.READING_VALUES
    ]
    messages_df = decode(subscription.topic.stream(), value_cols).drop("payload")
    dataclasses.replace(subscription, every=None).start(
        messages_df, process_batch
    ).awaitTermination()
    log.append(
        _summarize_drain(batch_stats.read_or_empty(), drain_id), f"drain-{drain_id}"
    )


def _summarize_drain(batch_stats_df: DataFrame, drain_id: int) -> DataFrame:
    oldest = F.min("oldest_published")
    newest = F.max("newest_published")
    count_cols = "deliveries", "enriched_rows", "dropped_rows"
    return batch_stats_df.agg(
        lit(drain_id).alias("drain"),
        *[sum_or_zero(name).alias(name) for name in count_cols],
        oldest.alias("oldest_published"),
        newest.alias("newest_published"),
        (sum_or_zero("deliveries") > HIGH_BACKLOG).alias("backlog_high"),
        is_true(seconds_between(oldest, newest) > RETENTION_SECONDS).alias(
            "beyond_retention"
        ),
    )
