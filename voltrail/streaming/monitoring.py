"""Streaming jobs that monitor vehicle state, alerts, presence and topic delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from voltrail import schemas
from voltrail.functions.rules import (
    DEFAULT_THRESHOLDS,
    RULE_INPUT_COLUMNS,
    Limits,
    operating_state,
)
from voltrail.operators import anomalies, delivery, presence
from voltrail.operators.readings import greatest_per_key
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.subscription import Subscription


def start_vehicle_state(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert each vehicle's latest reading. A late-arriving older reading never replaces it."""
    table = warehouse.vehicle_state

    def get_latest(states: DataFrame) -> DataFrame:
        return greatest_per_key(states, ["vehicle_id"], ["timestamp", "message_id"])

    def process_batch(batch: DataFrame, load_id: str) -> None:
        table.merge(
            get_latest(batch),
            lambda existing, updates: get_latest(existing.unionByName(updates)),
            load_id,
        )

    reading_columns = [name for name in table.schema.names if name != "state"]
    readings = subscription.readings(*reading_columns, "speed", "charging_status")
    states = readings.withColumn("state", operating_state()).select(table.schema.names)
    return subscription.start(states, process_batch)


def start_fleet_alerts(
    subscription: Subscription,
    warehouse: Warehouse,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Append one alert per anomalous message, enriched from the registry at processing time."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        registry = warehouse.registry.read_or_empty().select(
            "vehicle_id", "fleet", "region", lit(True).alias("registered")
        )
        alerts = (
            batch.distinct()
            .join(registry, "vehicle_id", "left")
            .fillna(False, "registered")
        )
        warehouse.alerts.insert_missing(alerts, ["message_id", *schemas.VEHICLE_DAY])

    key_columns = ["message_id", *schemas.READING_KEY, "event_date"]
    flagged = anomalies.with_anomaly_flags(
        subscription.readings(*key_columns, *RULE_INPUT_COLUMNS), limits
    )
    return subscription.start(
        flagged.filter("is_anomaly").select(*key_columns, "anomaly_reason"),
        process_batch,
    )


def start_anomaly_windows(
    subscription: Subscription,
    warehouse: Warehouse,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Count each vehicle's messages and anomalies over one-hour sliding event-time windows.

    Windows without anomalies are stored too, because a late-arriving anomaly needs their counts.
    """

    def process_batch(readings: DataFrame, load_id: str) -> None:
        warehouse.anomaly_windows.append(
            anomalies.window_counts(readings, limits), load_id
        )

    return subscription.start_on_new_readings(RULE_INPUT_COLUMNS, process_batch)


def start_online_periods(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Track each vehicle's online periods. Use ``presence.join_periods`` to merge them on read.

    Stored periods are split at midnight, so a late message only affects its own day.
    """

    def process_batch(readings: DataFrame, load_id: str) -> None:
        periods = presence.join_periods(
            presence.build_partial_sessions(readings), schemas.VEHICLE_DAY
        )
        warehouse.online_periods.append(periods, load_id)

    return subscription.start_on_new_readings(["battery_soc"], process_batch)


def start_delivery_health(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Count redelivered, invalid, late and early messages per publish hour."""

    def process_batch(messages: DataFrame, load_id: str) -> None:
        warehouse.delivery_health.append(delivery.hourly_counts(messages), load_id)

    return subscription.start_per_message(process_batch)
