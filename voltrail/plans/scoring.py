"""Risk scoring jobs: build the feature table, train the models and write predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.models import anomaly, next_day
from voltrail.models.logistic import LogisticModel
from voltrail.operators import features, totals
from voltrail.schemas import VEHICLE_DAY
from voltrail.session import truncate_lineage
from voltrail.sources.warehouse import Warehouse


def summarise_days(fact_df: DataFrame) -> DataFrame:
    """Aggregate totals per vehicle-day, materialised so the readings are scanned only once."""
    return truncate_lineage(totals.summarise(fact_df, VEHICLE_DAY))


def refresh_features(
    day_totals: DataFrame,
    warehouse: Warehouse,
    fill_missing: bool = True,
    interval_seconds: int = INTERVAL_SECONDS,
) -> None:
    """Rebuild the feature table from ``summarise_days`` output and the health table, if present."""
    labelled = features.with_label(
        features.with_daily_measures(day_totals, interval_seconds)
    )
    health = warehouse.health.read_or_empty()
    warehouse.features.replace(
        features.with_lifetime_health(labelled, health, fill_missing, interval_seconds)
    )


def train_anomaly_model(warehouse: Warehouse) -> None:
    """Train and save the anomaly model. If training fails, the previous model is kept."""
    anomaly.train(warehouse.features.read()).save(warehouse.anomaly_model)


def scored_features(warehouse: Warehouse) -> DataFrame:
    """Score the feature table with the saved anomaly model."""
    return anomaly.score(
        warehouse.features.read(), LogisticModel.load(warehouse.anomaly_model)
    )


def refresh_predictions(warehouse: Warehouse) -> None:
    warehouse.predictions.replace(anomaly.predictions(scored_features(warehouse)))


def count_high_risk(warehouse: Warehouse, run_date: date) -> DataFrame:
    return anomaly.high_risk_count(
        warehouse.predictions.read_days([run_date]), run_date
    )


def backtest_next_day_model(
    daily_df: DataFrame, warehouse: Warehouse, test_from: date
) -> DataFrame:
    """Train and save the next-day model on the days before ``test_from``; score all examples."""
    examples = truncate_lineage(next_day.build_examples(daily_df, test_from))
    next_day.train(examples).save(warehouse.next_day_model)
    return next_day.score(examples, LogisticModel.load(warehouse.next_day_model))
