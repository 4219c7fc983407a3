"""Evaluation metrics, alert threshold tuning and feature drift detection for the anomaly model."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from voltrail import schemas
from voltrail.functions.numbers import sum_or_zero
from voltrail.operators.distribution import with_running_totals
from voltrail.operators.features import LABEL, is_held_out
from voltrail.session import truncate_lineage, create_small_dataframe

_MIN_PROBABILITY = 1e-15
_BANDS_PER_LOGIT = 256
_CONFUSION_MATRIX_COLUMNS = [
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
]


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix and metrics for all labelled rows and for the holdout set.

    ROC AUC is exact: for each positive it counts the negatives that score lower, and half the ties.
    """
    label = col(LABEL)
    probability = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    scopes = when(is_held_out(), lit(["all", "holdout"])).otherwise(lit(["all"]))
    label_counts = (
        scored.filter(label.isNotNull())
        .withColumn("scope", explode(scopes))
        .groupBy("scope", "probability")
        .agg(count_if(label).alias("positives"), count_if(~label).alias("negatives"))
    )
    band = probability_band(probability)
    ranked = with_running_totals(
        truncate_lineage(label_counts), "probability", ["negatives"], ["scope"], band
    )

    predicted_positive = probability > 0.5
    cells = product((predicted_positive, ~predicted_positive), (positives, negatives))
    loss = positives * _negative_log_likelihood(
        probability
    ) + negatives * _negative_log_likelihood(1 - probability)
    concordant_pairs = positives * (col("negatives_below") + negatives / 2)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = ranked.groupBy("scope").agg(
        F.sum(positives + negatives).alias("row_count"),
        *[
            F.sum(when(*cell)).alias(name)
            for name, cell in zip(_CONFUSION_MATRIX_COLUMNS, cells)
        ],
        (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
        try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
    )

    tp, fp, fn, tn = map(col, _CONFUSION_MATRIX_COLUMNS)
    return (
        _fill_missing_keys(metrics, "scope", ["all", "holdout"])
        .fillna(0, ["row_count", *_CONFUSION_MATRIX_COLUMNS])
        .select(
            "scope",
            "row_count",
            *_CONFUSION_MATRIX_COLUMNS,
            *_precision_and_recall(),
            try_divide(tp + tn, "row_count").alias("accuracy"),
            try_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
            "log_loss",
            "roc_auc",
        )
    )


def probability_band(probability: Column) -> Column:
    """Bucket probabilities into equal-width logit bands, as a good model scores near 0 and 1."""
    epsilon = lit(sys.float_info.min)
    p_positive = greatest(probability, epsilon)
    p_negative = greatest(1 - probability, epsilon)
    return floor((log(p_positive) - log(p_negative)) * _BANDS_PER_LOGIT)


def threshold_curve(
    scored: DataFrame, cutoffs_pct: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute TP, FP, FN, precision and recall at each rounded-probability cutoff, in one pass."""
    label = col(LABEL)

    def count_outcomes(cutoff_pct: int) -> Column:
        predicted_positive = col("anomaly_probability") > cutoff_pct / 100
        tp = count_if(predicted_positive & label)
        return struct(
            lit(cutoff_pct).alias("cutoff_pct"),
            count(label).alias("labelled"),
            tp.alias("true_positives"),
            count_if(predicted_positive & ~label).alias("false_positives"),
            (count_if(label) - tp).alias("false_negatives"),
        )

    outcomes = scored.agg(array(*map(count_outcomes, cutoffs_pct)).alias("outcomes"))
    return outcomes.select(inline("outcomes")).select("*", *_precision_and_recall())


def feature_drift(daily_features: DataFrame, run_date: date) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between ``run_date`` and earlier days."""
    features = schemas.DAILY_MEASURES.names
    event_date = col("event_date")
    value = col("value")
    value_counts = (
        daily_features.filter(event_date <= run_date)
        .unpivot("event_date", features, "feature", "value")
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(
            count_if(event_date < run_date).alias("baseline"),
            count_if(event_date == run_date).alias("current"),
        )
    )
    periods = ["baseline", "current"]
    baseline_cdf, current_cdf = (
        try_divide(col(f"{period}_below") + col(period), f"{period}_total")
        for period in periods
    )
    drift = (
        with_running_totals(
            truncate_lineage(value_counts), "value", periods, ["feature"]
        )
        .groupBy("feature")
        .agg(
            *[sum_or_zero(period).alias(f"{period}_rows") for period in periods],
            *[
                try_divide(F.sum(value * col(p)), F.sum(p)).alias(f"{p}_mean")
                for p in periods
            ],
            F.max(F.abs(baseline_cdf - current_cdf)).alias("ks_distance"),
        )
    )
    return _fill_missing_keys(drift, "feature", features).fillna(
        0, ["baseline_rows", "current_rows"]
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -log(greatest(probability, lit(_MIN_PROBABILITY)))


def _precision_and_recall() -> list[Column]:
    tp = col("true_positives")
    return [
        try_divide(tp, tp + col("false_positives")).alias("precision"),
        try_divide(tp, tp + col("false_negatives")).alias("recall"),
    ]


def _fill_missing_keys(
    results: DataFrame, key_col: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each of ``expected_keys`` that is missing from ``results``."""
    keys_df = create_small_dataframe(
        results.sparkSession, [(key,) for key in expected_keys], f"{key_col} string"
    )
    return keys_df.join(results, key_col, "left")
