"""Streaming jobs that load raw, anomaly-flagged or deduplicated readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.streaming import StreamingQuery

from voltrail import schemas
from voltrail.functions.clock import utc_date
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.operators.anomalies import with_anomaly_flags
from voltrail.operators.messages import decode_for_raw_table
from voltrail.operators.readings import least_per_key
from voltrail.session import cached, run_concurrently, written
from voltrail.sources.lake import COMPACTED_PREFIX, Lake
from voltrail.sources.tables import Table
from voltrail.sources.topic import UNLIMITED_FILE_AGE
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.subscription import Subscription, start_foreach_batch

_PUBLISH_ORDER_COLUMNS = ["publish_time", "message_id"]


def start_enrichment(
    subscription: Subscription,
    enriched_table: Table,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Append every valid delivery, with its anomaly flags, to a table that must already exist."""
    enriched_table.require()
    flagged = with_anomaly_flags(
        subscription.readings(*schemas.ENRICHED_INPUT.names, "event_date"), limits
    )
    return subscription.start(flagged, partial(enriched_table.append, regroup=False))


def start_landing(subscription: Subscription, warehouse: Warehouse) -> StreamingQuery:
    """Append deliveries that match the raw table's schema and dead-letter the other payloads."""
    is_valid = col("reason").isNull()
    stream = (
        decode_for_raw_table(subscription.topic.stream())
        .withColumnRenamed("fault", "reason")
        .withColumn("payload", when(~is_valid, col("payload")))
        .withColumn("ingest_time", current_timestamp())
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch) as decoded:
            valid = decoded.filter(is_valid).withColumn(
                "event_date", utc_date("timestamp")
            )
            rejected = decoded.filter(~is_valid).withColumn(
                "publish_date", utc_date("publish_time")
            )
            run_concurrently(
                batch.sparkSession,
                lambda: warehouse.landed.append(valid, load_id, regroup=False),
                lambda: warehouse.unlanded_messages.append(rejected, load_id),
            )

    return subscription.start(stream, process_batch)


def start_deduplication(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Deduplicate readings by vehicle and timestamp, keeping the earliest published.

    New keys are appended. A partition is rewritten only in the rare case that a message arrives
    out of order, after a later-published message with the same key.
    """
    table = warehouse.unique_readings
    key = schemas.READING_KEY
    publish_order = struct(*_PUBLISH_ORDER_COLUMNS)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        deduplicated = least_per_key(batch, key, _PUBLISH_ORDER_COLUMNS)
        table.recover()
        if table.is_empty():
            table.append(deduplicated, load_id)
            return
        with written(deduplicated) as updates:
            existing = table.read_matching(
                updates.select(*key, "event_date", schemas.HOUR)
            )
            existing_order = existing.select(*key, publish_order.alias("rival"))
            with cached(updates.join(existing_order, key, "left")) as joined:
                table.append(joined.filter(col("rival").isNull()), load_id)
                published_earlier = joined.filter(publish_order < col("rival")).drop(
                    "rival"
                )
                if not published_earlier.isEmpty():
                    table.upsert(published_earlier, key)

    return subscription.start(subscription.readings(*table.schema.names), process_batch)


def start_lake_load(
    lake: Lake, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each new lake file to the fact table exactly once, regardless of its date partition.

    Compacted files may contain readings that were already loaded. They arrive a whole day at a
    time, and only the rows missing from the fact table are inserted.
    """
    is_compacted = col("_metadata.file_name").startswith(COMPACTED_PREFIX)
    # Files deleted by compaction are safe to ignore: their rows reappear in the compacted file.
    reader = lake.spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, ignoreMissingFiles=True
    )
    file_stream = reader.schema(schemas.LAKE).parquet(lake.readings.path)
    readings = file_stream.withColumn("compacted", is_compacted).withColumnRenamed(
        "date", "event_date"
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if not batch.filter("compacted").isEmpty():
            warehouse.fact.insert_surplus(batch.filter("compacted"))
        warehouse.fact.append(batch.filter("NOT compacted"), load_id, regroup=False)

    return start_foreach_batch(
        readings, process_batch, warehouse.progress_folder("lake-load"), every
    )
