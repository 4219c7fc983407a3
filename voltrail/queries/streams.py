"""Queries that drain a stream into an empty warehouse and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from voltrail import schemas
from voltrail.functions.clock import timestamp_literal
from voltrail.operators.delivery import consumer_counts
from voltrail.operators.presence import join_periods
from voltrail.plans.enrichment import replace_day
from voltrail.plans.lake import append_upload
from voltrail.plans.warehouse import load_registry
from voltrail.queries import workspace
from voltrail.queries.workspace import RUN_DATE
from voltrail.sources.inputs import Inputs
from voltrail.sources.topic import Topic
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming import charging, loading, monitoring, risk
from voltrail.streaming.backlog import drain_backlog
from voltrail.streaming.subscription import Subscription


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid message delivery, enriched with anomaly flags."""
    return (
        _drain_to_warehouse(spark, data_dir, _start_enrichment)
        .enriched.read()
        .drop("event_date")
    )


def replace_streamed_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the enriched table after overwriting one streamed day with nightly batch output."""
    enriched = _drain_to_warehouse(spark, data_dir, _start_enrichment).enriched
    replace_day(workspace.read_fact(spark, data_dir), enriched, run_date)
    return enriched.read().drop("event_date")


def stream_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw landing table: every delivery matching its schema, with the ingest time."""
    landed = _drain_to_warehouse(spark, data_dir, loading.start_landing).landed
    return landed.read_or_empty().drop("event_date")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts for two consumers of a topic, one of which restarts and catches up."""
    warehouse = workspace.empty_warehouse(spark)
    topic = Topic(spark, f"{warehouse.root}/topic")
    enrichment_sub = Subscription(topic, warehouse.progress_folder("enrich"))
    landing_sub = Subscription(
        topic, warehouse.progress_folder("land"), every="0 seconds"
    )
    first_batch, second_batch = workspace.split_into_batches(
        Inputs(spark, data_dir).topic().read(), "message_id"
    )

    topic.files.append(first_batch)
    landing_query = loading.start_landing(landing_sub, warehouse)
    try:
        _start_enrichment(enrichment_sub, warehouse).awaitTermination()
        topic.files.append(second_batch)
        landing_query.processAllAvailable()
        _start_enrichment(enrichment_sub, warehouse).awaitTermination()
    finally:
        landing_query.stop()
    return consumer_counts(warehouse.landed.read_or_empty(), warehouse.enriched.read())


def stream_backlog_drain(
    spark: SparkSession, data_dir: str, first_start: datetime = datetime(2025, 6, 4, 6)
) -> DataFrame:
    """Return the log of three drains: initial backlog, remaining messages and empty backlog."""
    warehouse = workspace.empty_warehouse(spark)
    deliveries = Inputs(spark, data_dir).topic().read()
    topic = Topic(spark, f"{warehouse.root}/topic")
    subscription = Subscription(topic, warehouse.progress_folder("enrich"))
    warehouse.enriched.create()
    in_initial_backlog = col("publish_time") < timestamp_literal(first_start)
    for predicate in (in_initial_backlog, ~in_initial_backlog):
        topic.files.append(deliveries.filter(predicate))
        drain_backlog(subscription, warehouse.enriched, warehouse.drains)
    drain_backlog(subscription, warehouse.enriched, warehouse.drains)
    return warehouse.drains.read()


def stream_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake's files into the fact table, then restart to load late uploads."""
    lake = workspace.populated_lake(spark, data_dir)
    warehouse = workspace.empty_warehouse(spark)
    loading.start_lake_load(lake, warehouse).awaitTermination()
    append_upload(Inputs(spark, data_dir).late_readings(), lake, "late")
    loading.start_lake_load(lake, warehouse).awaitTermination()
    return warehouse.fact.read_or_empty()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by vehicle and timestamp, keeping the first one published."""
    table = _drain_to_warehouse(
        spark, data_dir, loading.start_deduplication
    ).unique_readings
    return table.read_or_empty().drop("event_date", "hour")


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position, state of charge and operating state."""
    return _drain_to_warehouse(
        spark, data_dir, monitoring.start_vehicle_state
    ).vehicle_state.read_or_empty()


def stream_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a vehicle sent anomalous readings."""
    windows = _drain_to_warehouse(
        spark, data_dir, monitoring.start_anomaly_windows
    ).anomaly_windows
    return windows.read_or_empty().filter(col("anomalies") > 0).drop("event_date")


def stream_online_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's messages into online periods with a 30-minute inactivity gap."""
    periods = _drain_to_warehouse(
        spark, data_dir, monitoring.start_online_periods
    ).online_periods
    return join_periods(periods.read_or_empty())


def stream_fleet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per anomalous message, with the fleet and region from the registry."""
    warehouse = workspace.empty_warehouse(spark)
    load_registry(Inputs(spark, data_dir).registry(), warehouse)
    alerts = _drain_to_warehouse(
        spark, data_dir, monitoring.start_fleet_alerts, warehouse
    ).alerts
    return alerts.read_or_empty().drop("event_date")


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, invalid, late and early messages per hour."""
    metrics = _drain_to_warehouse(
        spark, data_dir, monitoring.start_delivery_health
    ).delivery_health
    return metrics.read_or_empty().drop("publish_date")


def stream_charge_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start of each charging session in the message stream."""
    starts = _drain_to_warehouse(
        spark, data_dir, charging.start_charge_starts
    ).charge_starts
    return starts.read_or_empty().drop("event_date", "hour")


def stream_low_charge_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-charge warning and when, if at all, the vehicle charged in the next hour."""
    followups = _drain_to_warehouse(
        spark, data_dir, charging.start_low_charge_followup
    ).followups
    return followups.read_or_empty().drop("event_date", "hour")


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle-day's features from the message stream."""
    daily = _drain_to_warehouse(spark, data_dir, risk.start_daily_features).live_daily
    return daily.read_or_empty().select(schemas.DAILY.names)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed vehicle-day with the model trained on the stored readings."""
    warehouse = workspace.warehouse_with_model(spark, data_dir)
    scores = _drain_to_warehouse(
        spark, data_dir, risk.start_risk_scores, warehouse
    ).live_scores
    return scores.read_or_empty().select(schemas.RISK_SCORE.names)


def _start_enrichment(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    warehouse.enriched.create()
    return loading.start_enrichment(subscription, warehouse.enriched)


def _drain_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Subscription, Warehouse], StreamingQuery],
    warehouse: Warehouse | None = None,
) -> Warehouse:
    warehouse = warehouse or workspace.empty_warehouse(spark)
    subscription = Subscription(
        Inputs(spark, data_dir).topic(), warehouse.progress_folder("query")
    )
    start(subscription, warehouse).awaitTermination()
    return warehouse
