"""Anomaly model for detecting battery overheating days, and reports based on its scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    current_timestamp,
    desc,
    explode,
    lit,
    row_number,
)

from voltrail import schemas
from voltrail.functions.numbers import round_half_away_from_zero
from voltrail.models.logistic import LogisticModel
from voltrail.operators.features import LABEL, is_held_out
from voltrail.operators.readings import drop_null_vehicle_ids

FEATURES = [*schemas.DAILY_MEASURES.names, *schemas.LIFETIME_MEASURES.names]
HIGH_RISK_THRESHOLD = 0.6


def train(features: DataFrame) -> LogisticModel:
    """Fit the model on labelled vehicle-days, excluding the holdout set."""
    train_df = features.filter(col(LABEL).isNotNull() & ~is_held_out())
    return LogisticModel.fit(train_df, FEATURES, LABEL)


def score(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``probability``, the rounded ``anomaly_probability`` and the predicted class."""
    probability = col("probability")
    return features.withColumn("probability", model.probability()).withColumns(
        {
            "predicted_is_anomaly": probability > 0.5,
            "anomaly_probability": round_half_away_from_zero(probability, 4),
        }
    )


def predictions(scored: DataFrame) -> DataFrame:
    """Build the predictions table from scored rows."""
    timestamped = drop_null_vehicle_ids(scored).withColumn(
        "refreshed_at", current_timestamp()
    )
    return timestamped.select(schemas.PREDICTION.names)


def class_probabilities(scored: DataFrame) -> DataFrame:
    """Explode each vehicle-day into two rows, one per class, with the class probability."""
    probability_map = create_map(
        lit(True), "probability", lit(False), 1 - col("probability")
    )
    per_class = explode(probability_map).alias("label", "prob")
    return scored.select(*schemas.VEHICLE_DAY, per_class, "predicted_is_anomaly")


def top_risk_days(predictions_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the vehicle-days with the highest anomaly probability, ranked from 1."""
    order = [desc("anomaly_probability"), *schemas.VEHICLE_DAY]
    top_days = predictions_df.drop("refreshed_at").orderBy(order).limit(limit)
    # The unpartitioned window is safe because it processes at most ``limit`` rows.
    return top_days.select(
        row_number().over(Window.orderBy(order)).alias("risk_rank"), "*"
    )


def high_risk_count(
    predictions_df: DataFrame, run_date: date, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return a single row with the counts of scored and high-risk vehicles on ``run_date``."""
    return predictions_df.filter(col("event_date") == run_date).agg(
        lit(run_date).alias("run_date"),
        count("*").alias("scored_vehicles"),
        count_if(col("anomaly_probability") > threshold).alias("high_risk_count"),
        F.max("anomaly_probability").alias("max_probability"),
    )
