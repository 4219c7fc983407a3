"""Publish readings to a topic and quarantine malformed messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, count

from voltrail.operators.messages import get_rejected_messages, with_payload
from voltrail.operators.readings import to_fact
from voltrail.operators.skew import ordered_limit
from voltrail.sources.tables import Table
from voltrail.sources.topic import Topic

log = logging.getLogger(__name__)


def publish(readings: DataFrame, topic: Topic, limit: int | None = None) -> int:
    """Publish one message per reading with a timestamp, and return the message count.

    If ``limit`` is set, e.g. for a trial run, only the first ``limit`` readings by vehicle and
    timestamp are sent, in that order.
    """
    df = to_fact(readings)
    if limit is not None:
        df = ordered_limit(df, [asc_nulls_last("vehicle_id"), "timestamp"], limit)
    metrics = Observation()
    topic.send(with_payload(df).observe(metrics, count("*").alias("messages")))
    log.info("Published %d messages to %s", metrics.get["messages"], topic.location)
    return metrics.get["messages"]


def quarantine_rejects(messages: DataFrame, quarantine_table: Table) -> None:
    """Upsert malformed messages with their original payloads for inspection and replay."""
    quarantine_table.upsert(get_rejected_messages(messages), ["message_id"])
