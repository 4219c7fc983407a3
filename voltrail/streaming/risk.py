"""Streaming jobs that update the daily features and risk scores between nightly runs.

Both tables store running totals per vehicle-day alongside the results. Each micro-batch is merged
into those totals incrementally, so earlier messages are never reread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from voltrail import schemas
from voltrail.models import anomaly
from voltrail.models.logistic import LogisticModel
from voltrail.operators import features, totals
from voltrail.sources.tables import Table
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.subscription import Subscription


def start_daily_features(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert each vehicle-day's measures."""
    return _start_daily_aggregation(
        subscription, warehouse.live_daily, lambda daily: daily
    )


def start_risk_scores(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert each vehicle-day's risk score using the saved model, loaded once at startup."""
    model = LogisticModel.load(warehouse.anomaly_model)

    def compute_risk_scores(daily: DataFrame) -> DataFrame:
        model_inputs = features.with_lifetime_health(
            daily, warehouse.health.read_or_empty()
        )
        is_high_risk = col("anomaly_probability") > anomaly.HIGH_RISK_THRESHOLD
        scored = anomaly.score(model_inputs, model)
        return scored.withColumns(
            {"messages": col("readings"), "high_risk": is_high_risk}
        )

    return _start_daily_aggregation(
        subscription, warehouse.live_scores, compute_risk_scores
    )


def _start_daily_aggregation(
    subscription: Subscription,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    key = schemas.VEHICLE_DAY

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return transform(
            features.with_daily_measures(totals.combine(existing, updates, key))
        )

    def process_batch(readings: DataFrame, load_id: str) -> None:
        table.merge(totals.summarise(readings, key), merge_totals, load_id)

    value_columns = [*schemas.AVERAGED_MEASURES, "charging_status"]
    return subscription.start_on_new_readings(value_columns, process_batch)
