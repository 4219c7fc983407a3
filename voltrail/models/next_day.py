"""Predict next-day battery overheating from daily metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, when

from voltrail import schemas
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.models.logistic import LogisticModel, SingleClassError

LABEL = "hot_next_day"


def build_examples(
    daily_df: DataFrame, test_start_date: date, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build labelled examples from vehicle-days with a known next-day peak temperature.

    The train/test split is chronological, so every test day is later than all training days.
    """
    labels_df = daily_df.dropna(subset="max_batt_temp").select(
        "vehicle_id",
        date_sub("event_date", 1).alias("event_date"),
        (col("max_batt_temp") > limits.battery_temperature).alias(LABEL),
    )
    split = when(col("event_date") < test_start_date, "train").otherwise("test")
    return daily_df.join(labels_df, schemas.VEHICLE_DAY).withColumn("split", split)


def train(labelled_df: DataFrame) -> LogisticModel:
    """Fit on the training split, falling back to a constant model if a class is missing."""
    training_df = labelled_df.filter(col("split") == "train")
    try:
        return LogisticModel.fit(training_df, schemas.DAILY_MEASURES.names, LABEL)
    except SingleClassError as error:
        return LogisticModel.certain(error.positives > 0)


def score(labelled_df: DataFrame, model: LogisticModel) -> DataFrame:
    probability = model.probability().alias("probability")
    return labelled_df.select(*schemas.VEHICLE_DAY, "split", LABEL, probability)
