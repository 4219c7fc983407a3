"""Class-balanced logistic regression, fitted with ``pyspark.ml`` and stored as a coefficient table.

A fitted model has only a few coefficients. Stored as rows, it can be read by any SQL engine, and
scoring is a single arithmetic expression that runs in generated code for both batch and streaming.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count_if, exp, lit, when

from voltrail.session import create_small_dataframe
from voltrail.sources.tables import Table

INTERCEPT = "intercept"
MAX_ITERATIONS = 50

# Minimal L2 regularisation keeps the weights finite when the classes are linearly separable.
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""

    def __init__(self, positives: int, negatives: int):
        super().__init__(
            f"Training needs both classes; got {positives} true, {negatives} false"
        )
        self.positives = positives


@dataclass(frozen=True)
class LogisticModel:
    """Model weights on the original feature scale, with imputation values for null features."""

    weights: Mapping[str, float]
    fill_values: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model to ``df`` with balanced class weights and mean imputation of nulls."""
        is_positive = col(label_col)
        positives, negatives, *means = df.agg(
            count_if(is_positive),
            count_if(~is_positive),
            *[avg(name) for name in feature_cols],
        ).first()
        if not positives or not negatives:
            raise SingleClassError(positives, negatives)

        fill_values = {name: mean or 0.0 for name, mean in zip(feature_cols, means)}
        half_count = (positives + negatives) / 2
        training_df = df.select(
            array_to_vector(array(*_impute_features(fill_values).values())).alias(
                "features"
            ),
            is_positive.cast("double").alias("label"),
            when(is_positive, half_count / positives)
            .otherwise(half_count / negatives)
            .alias("weight"),
        )
        spark_model = LogisticRegression(
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            regParam=_L2_PENALTY,
            tol=_TOLERANCE,
        ).fit(training_df)
        weights = dict(zip(feature_cols, spark_model.coefficients.toArray().tolist()))
        return cls(weights, fill_values, spark_model.intercept)

    @classmethod
    def certain(cls, outcome: bool) -> LogisticModel:
        """Return a constant model that always predicts ``outcome``."""
        return cls({}, {}, math.inf if outcome else -math.inf)

    @classmethod
    def load(cls, table: Table) -> LogisticModel:
        terms = sorted(table.read().collect())
        weights = {term: weight for term, weight, _ in terms}
        intercept = weights.pop(INTERCEPT)
        return cls(
            weights,
            {term: fill for term, _, fill in terms if term in weights},
            intercept,
        )

    def save(self, table: Table) -> None:
        terms = [
            (name, weight, self.fill_values[name])
            for name, weight in self.weights.items()
        ]
        terms_df = create_small_dataframe(
            table.spark, [*terms, (INTERCEPT, self.intercept, None)], table.schema
        )
        table.replace(terms_df.coalesce(1))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, which is never null."""
        features = _impute_features(self.fill_values)
        terms = [
            weight * features[name] for name, weight in sorted(self.weights.items())
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def _impute_features(fill_values: Mapping[str, float]) -> dict[str, Column]:
    return {name: coalesce(name, lit(fill)) for name, fill in fill_values.items()}
