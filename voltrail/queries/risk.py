"""Queries for the feature table and the models trained on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltrail.models import anomaly, evaluation
from voltrail.operators import features
from voltrail.plans import backtest, scoring
from voltrail.queries.workspace import (
    RUN_DATE,
    empty_warehouse,
    read_fact,
    warehouse_with_features,
    warehouse_with_model,
)
from voltrail.session import truncate_lineage


def ml_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the feature table, with fallback values for vehicles first seen on the run date."""
    return warehouse_with_features(spark, data_dir, run_date).features.read()


def ml_features_nullable(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the feature table, with null lifetime health for vehicles new on the run date."""
    return warehouse_with_features(
        spark, data_dir, run_date, fill_missing=False
    ).features.read()


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle-days per label, with the class weights and the labelling threshold."""
    max_temps = truncate_lineage(
        _build_daily_measures(spark, data_dir).select("max_batt_temp")
    )
    return features.label_balance(features.with_label(max_temps))


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle-day to the training or holdout set."""
    return features.train_holdout_split(read_fact(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure feature drift between the run date and earlier days."""
    return evaluation.feature_drift(_build_daily_measures(spark, data_dir), run_date)


def anomaly_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the anomaly model and return its saved terms."""
    return warehouse_with_model(spark, data_dir).anomaly_model.read()


def anomaly_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the anomaly model on all labelled rows and on the holdout set."""
    return evaluation.evaluate(_build_scored_features(spark, data_dir))


def anomaly_model_backtest(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 6, 1),
    last: date = RUN_DATE,
) -> DataFrame:
    """Run a walk-forward backtest, scoring each day with a model trained only on earlier days."""
    warehouse = empty_warehouse(spark)
    scoring.refresh_features(
        scoring.summarise_days(read_fact(spark, data_dir)), warehouse
    )
    scores = warehouse.backtest_scores
    backtest.replay(warehouse.features, first, last, warehouse.backtest_models, scores)
    return scores.read_or_empty()


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negatives and false positives at thresholds from 5 to 95 percent."""
    return evaluation.threshold_curve(_build_scored_features(spark, data_dir))


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities for each vehicle-day."""
    return anomaly.class_probabilities(_build_scored_features(spark, data_dir))


def top_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 vehicle-days with the highest anomaly probability."""
    return anomaly.top_risk_days(
        anomaly.predictions(_build_scored_features(spark, data_dir))
    )


def predictions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vehicle-day with the saved model and return the predictions table."""
    warehouse = warehouse_with_model(spark, data_dir)
    scoring.refresh_predictions(warehouse)
    return warehouse.predictions.read()


def high_risk_count(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the scored vehicles and the high-risk vehicles on the run date."""
    warehouse = warehouse_with_model(spark, data_dir, run_date)
    scoring.refresh_predictions(warehouse)
    return scoring.count_high_risk(warehouse, run_date)


def next_day_risk(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict next-day battery overheating risk, training on data before ``test_from``."""
    warehouse = empty_warehouse(spark)
    return scoring.backtest_next_day_model(
        _build_daily_measures(spark, data_dir), warehouse, test_from
    )


def _build_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.daily_measures(read_fact(spark, data_dir))


def _build_scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scored_features(warehouse_with_model(spark, data_dir))
