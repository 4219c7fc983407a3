"""Separate training and scoring jobs for backtesting over date ranges of a feature table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from voltrail import schemas
from voltrail.models import anomaly
from voltrail.models.logistic import LogisticModel
from voltrail.operators.features import LABEL, with_label
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.session import written
from voltrail.sources.tables import Table


def train_on_days(
    features: Table, start_date: date | None, end_date: date | None, model_table: Table
) -> None:
    """Train a model on all vehicle-days in the inclusive date range and overwrite ``model_table``.

    Labels are recomputed from the training set's own threshold, since the stored labels would leak
    data from other days. The threshold and row count are saved alongside the model.
    """
    training_data = _read_date_range(features, start_date, end_date).dropna(
        subset="max_batt_temp"
    )
    with written(with_label(training_data)) as labelled:
        model = LogisticModel.fit(labelled, anomaly.FEATURES, LABEL)
        metadata_aggs = count("*").alias("history_rows"), F.max("threshold").alias(
            "threshold"
        )
        _model_history_table(model_table).replace(labelled.agg(*metadata_aggs))
    model.save(model_table)


def predict_days(
    model_table: Table,
    features: Table,
    start_date: date | None,
    end_date: date | None,
    scores: Table,
) -> None:
    """Overwrite the given days of ``scores`` using a saved model, labelling by its threshold."""
    metadata = _model_history_table(model_table).read().first().asDict()
    df = drop_null_vehicle_ids(_read_date_range(features, start_date, end_date))
    df = df.withColumns({name: lit(value) for name, value in metadata.items()})
    df = df.withColumn("history_rows", col("history_rows").cast("long"))
    labelled = df.withColumn(LABEL, col("max_batt_temp") > col("threshold"))
    scores.replace_days(anomaly.score(labelled, LogisticModel.load(model_table)))


def replay(
    features: Table, start_date: date, end_date: date, models: Table, scores: Table
) -> None:
    """Score each day with a model trained on all earlier days, saving each model under ``models``."""
    for offset in range((end_date - start_date).days + 1):
        day = start_date + timedelta(days=offset)
        model_table = models.at(f"{models.path}/{day}")
        train_on_days(features, None, day - timedelta(days=1), model_table)
        predict_days(model_table, features, day, day, scores)


def _read_date_range(
    features: Table, start_date: date | None, end_date: date | None
) -> DataFrame:
    in_range = col("event_date").between(
        str(start_date or date.min), str(end_date or date.max)
    )
    return features.read().filter(in_range)


def _model_history_table(model_table: Table) -> Table:
    return Table(
        model_table.spark, f"{model_table.folder.path}_history", schemas.MODEL_HISTORY
    )
