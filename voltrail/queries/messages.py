"""Batch queries that decode, profile and publish topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from voltrail import schemas
from voltrail.operators.distribution import with_running_totals
from voltrail.operators.messages import decode, profile_fields, parse_valid_readings
from voltrail.plans.messages import publish, quarantine_rejects
from voltrail.queries.workspace import empty_warehouse
from voltrail.session import scratch_path
from voltrail.sources.inputs import Inputs
from voltrail.sources.topic import Topic


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed message that has a vehicle ID and timestamp into a typed reading."""
    return parse_valid_readings(Inputs(spark, data_dir).topic().read()).select(
        schemas.READING.names
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    quarantine = empty_warehouse(spark).rejected_messages
    quarantine_rejects(Inputs(spark, data_dir).topic().read(), quarantine)
    size = octet_length("payload").cast("long").alias("payload_bytes")
    return quarantine.read().select(
        "message_id", "publish_time", "reason", "deliveries", size
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in message payloads."""
    return profile_fields(Inputs(spark, data_dir).topic().read())


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings and return each payload with its decoded fields."""
    fields = ["vehicle_id", "timestamp_text", *schemas.READING_VALUES]
    decoded = decode(_publish_and_read(spark, data_dir, limit=None))
    return decoded.select(col("payload").cast("string"), *fields)


def publish_capped(
    spark: SparkSession, data_dir: str, limit: int | None = 500
) -> DataFrame:
    """Test-publish the first ``limit`` readings by vehicle and time, numbered in publish order."""
    messages = _publish_and_read(spark, data_dir, limit).withColumn("sent", lit(1))
    numbered = with_running_totals(messages, "message_id", ["sent"])
    return decode(numbered, values=()).select(
        (col("sent_below") + 1).cast("int").alias("position"),
        *schemas.READING_KEY,
        col("payload").cast("string"),
    )


def _publish_and_read(
    spark: SparkSession, data_dir: str, limit: int | None
) -> DataFrame:
    topic = Topic(spark, f"{scratch_path(spark, 'topic')}/messages")
    publish(Inputs(spark, data_dir).readings(), topic, limit)
    return topic.read()
