"""Independently checkpointed topic subscriptions and the micro-batch loop shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from voltrail import schemas
from voltrail.functions.clock import utc_date, utc_hour
from voltrail.operators.messages import parse_valid_readings
from voltrail.sources.tables import Table
from voltrail.sources.topic import Topic

BatchHandler = Callable[[DataFrame, str], object]


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, every: str | None = None
) -> StreamingQuery:
    """Call ``handler(batch, load_id)`` for each micro-batch, checkpointing under ``folder``.

    ``load_id`` identifies the batch and is stable when Spark replays it after a restart; tables use
    it for idempotent writes. If ``every`` is a trigger interval, such as ``"1 minute"``, the query
    runs until stopped. If omitted, the query processes all available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{folder}/checkpoint")


@dataclass(frozen=True)
class Subscription:
    """A topic consumer. Subscriptions with different folders read every delivery independently."""

    topic: Topic
    folder: str
    every: str | None = None

    def readings(self, *columns: str) -> DataFrame:
        """Return the stream of valid readings, one per delivery, projected to ``columns``."""
        value_columns = [name for name in columns if name in schemas.READING_VALUES]
        readings = parse_valid_readings(self.topic.stream(), value_columns)
        return readings.withColumn(schemas.HOUR, utc_hour("timestamp")).select(*columns)

    def state(
        self,
        name: str,
        schema: StructType,
        day_column: str | None = "event_date",
        **table_options: Any,
    ) -> Table:
        """Return a state table private to this subscription."""
        return Table(
            self.topic.spark,
            f"{self.folder}/{name}",
            schema,
            day_column,
            **table_options,
        )

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        return start_foreach_batch(stream, handler, self.folder, self.every)

    def start_per_message(self, handler: BatchHandler) -> StreamingQuery:
        """Pass each batch to ``handler`` with one row per ``message_id`` and its ``publish_date``.

        ``deliveries`` counts the message's occurrences in the batch, and ``is_new`` is false if it
        appeared in any earlier batch. The deduplication state never expires.
        """
        seen_messages = self.state(
            "seen_messages", schemas.SEEN_MESSAGE, "publish_date"
        )

        def process_batch(batch: DataFrame, load_id: str) -> None:
            if not seen_messages.has_load(load_id):
                handler(_deduplicate_messages(batch, seen_messages), load_id)
                # Mark messages as seen last, so a replayed batch gets the same is_new flags.
                seen_messages.append(batch, load_id, regroup=False)

        stream = self.topic.stream().withColumn(
            "publish_date", utc_date("publish_time")
        )
        return self.start(stream, process_batch)

    def start_on_new_readings(
        self, value_columns: Sequence[str], handler: BatchHandler
    ) -> StreamingQuery:
        """Pass each valid message's key and ``value_columns`` to ``handler``, skipping redeliveries."""
        return self.start_per_message(
            lambda messages, load_id: handler(
                parse_valid_readings(messages.filter("is_new"), value_columns), load_id
            )
        )


def _deduplicate_messages(batch: DataFrame, seen_messages: Table) -> DataFrame:
    messages = batch.groupBy(batch.columns).agg(count("*").alias("deliveries"))
    if seen_messages.is_empty():
        return messages.withColumn("is_new", lit(True))
    # Duplicates share a publish date, and filtering on the id range lets the scan skip most files.
    publish_dates, min_id, max_id = batch.agg(
        collect_set(col("publish_date").cast("string")),
        F.min("message_id"),
        F.max("message_id"),
    ).first()
    seen_in_range = seen_messages.read_days(publish_dates).filter(
        col("message_id").between(min_id, max_id)
    )
    seen_ids = (
        seen_in_range.select("message_id").distinct().withColumn("is_new", lit(False))
    )
    return messages.join(seen_ids, "message_id", "left").fillna(True, "is_new")
