"""Ridge regression on a few features, fitted from Spark aggregates over any number of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, count, covar_pop, lit, zeroifnull

# Regularization strength, in units of rows. Shrinks slopes that are supported by only a few rows.
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an ``intercept``, per-feature slopes and ``typical`` means to impute nulls.

    ``rows`` is the number of training examples. If it is zero, the intercept is ``None``.
    """

    intercept: float | None
    slopes: Mapping[str, float]
    typical: Mapping[str, float]
    rows: int

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], target: Column
    ) -> LinearModel:
        """Fit on examples with a non-null ``target``, using the same method for any sample size."""
        train_df = examples.select(*feature_cols, target.alias("target")).dropna(
            subset="target"
        )
        row_count, *means, mean_target = train_df.agg(
            count("*"), *map(avg, train_df.columns)
        ).first()
        feature_means = {name: mean or 0.0 for name, mean in zip(feature_cols, means)}

        covariances = [
            zeroifnull(covar_pop(a, b)) for a in feature_cols for b in train_df.columns
        ]
        moments = np.reshape(
            train_df.fillna(feature_means).agg(*covariances).first(),
            (len(feature_cols), -1),
        )
        cov_xx, cov_xy = moments[:, :-1], moments[:, -1]
        ridge = np.diag(np.diag(cov_xx)) * _L2_PENALTY / max(row_count, 1)
        slopes = np.linalg.lstsq(cov_xx + ridge, cov_xy, rcond=None)[0]
        intercept = (
            float(mean_target - slopes @ list(feature_means.values()))
            if row_count
            else None
        )
        return cls(
            intercept,
            dict(zip(feature_cols, slopes.tolist())),
            feature_means,
            row_count,
        )

    def filled(self, name: str) -> Column:
        """Return the feature column with nulls imputed by its training mean."""
        return coalesce(name, lit(self.typical[name]))

    def estimate(self) -> Column:
        terms = (slope * self.filled(name) for name, slope in self.slopes.items())
        return sum(terms, lit(self.intercept).cast("double"))
