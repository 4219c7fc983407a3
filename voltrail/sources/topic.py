"""The live message topic, backed by either a directory of message files or Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from posixpath import join, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    zeroifnull,
)

from voltrail import schemas
from voltrail.sources.tables import Table

KAFKA = "kafka"
_OFFSET_BITS = 48

# By default, a file stream skips files over a week older than the newest, such as restored files.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Topic:
    """A message topic exposed as rows of ``message_id``, ``publish_time`` and ``payload``.

    Delivery is at-least-once: rows with the same ``message_id`` are duplicates. ``options`` are
    passed to Spark's source, e.g. the ``maxBytesPerTrigger`` or ``maxOffsetsPerTrigger`` limits.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def files(self) -> Table:
        if self.format == KAFKA:
            raise ValueError(f"Kafka topic {self.location} has no files")
        return Table(self.spark, self.location, schemas.MESSAGE, format=self.format)

    def read(self) -> DataFrame:
        """Read all messages delivered so far as a batch."""
        if self.format == KAFKA:
            reader = self.spark.read.options(**self.options, subscribe=self.location)
            return from_kafka(reader.format(KAFKA).load())
        return self.files.read()

    def stream_options(self) -> dict[str, str]:
        """Return the streaming source options. By default, new consumers read the full backlog."""
        if self.format == KAFKA:
            return {
                "startingOffsets": "earliest",
                **self.options,
                "subscribe": self.location,
            }
        return {"maxFileAge": UNLIMITED_FILE_AGE, **self.options}

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.format).options(
            **self.stream_options()
        )
        if self.format == KAFKA:
            return from_kafka(reader.load())
        # Use a glob pattern because the file source rejects a plain path to a single file.
        parent, name = split(self.location.rstrip("/"))
        pattern = join(parent, f"{{{name}}}")
        return reader.load(pattern, schema=schemas.MESSAGE)

    def send(self, df: DataFrame) -> None:
        """Publish each row's ``payload`` as a new message."""
        payload = col("payload").cast("binary")
        if self.format == KAFKA:
            writer = df.select(payload.alias("value")).write.format(KAFKA)
            writer.options(**self.options, topic=self.location).save()
            return
        max_id = (
            self.files.read_or_empty().agg(zeroifnull(F.max("message_id"))).scalar()
        )
        messages_df = df.select(
            (max_id + 1 + monotonically_increasing_id()).alias("message_id"),
            current_timestamp().alias("publish_time"),
            payload.alias("payload"),
        )
        self.files.append(messages_df)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``message_id`` from partition and offset."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records_df.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("publish_time"),
        coalesce("value", lit(b"")).alias("payload"),
    )
