"""Estimate each vehicle model's normal battery temperature by iterative sigma clipping."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.vehicles import with_attributes
from voltrail.session import truncate_lineage, create_small_dataframe

_RESULT_SCHEMA = (
    "model string, readings long, kept long, rounds int, "
    "mean_temp double, stddev_temp double, upper_limit double"
)
# Prevents floating-point error from excluding a value that lies exactly on a bound.
_TOLERANCE_DEGREES = 1e-9


class _SummaryStats(NamedTuple):
    size: int
    mean: float
    deviation: float
    lowest: float
    highest: float

    def trimmed_range(self, deviations: float) -> tuple[float, float] | None:
        """Return the bounds that exclude outliers, or None if there are no outliers."""
        if self.lowest == self.highest:
            return None
        margin = deviations * self.deviation + _TOLERANCE_DEGREES
        bounds = max(self.lowest, self.mean - margin), min(
            self.highest, self.mean + margin
        )
        return None if bounds == (self.lowest, self.highest) else bounds


def robust_temperature_limits(
    fact: DataFrame, deviations: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute each model's mean, standard deviation and alert limit, excluding sensor outliers.

    The readings are scanned once to build counts per model and value. Each pass aggregates only
    those counts and collects one row per model that hasn't converged: at most five, including null.
    """
    value_counts = truncate_lineage(
        with_attributes(
            drop_null_vehicle_ids(fact).dropna(subset="battery_temperature"), ["model"]
        )
        .groupBy("model", col("battery_temperature").alias("value"))
        .agg(count("*").alias("weight"))
    )
    initial_stats = _collect_model_stats(value_counts)
    stats = dict(initial_stats)
    pass_counts = Counter()
    for _ in range(max_passes):
        ranges = {
            model: bounds
            for model in stats
            if (bounds := stats[model].trimmed_range(deviations))
        }
        if not ranges:
            break
        pass_counts.update(list(ranges))
        stats.update(_collect_model_stats(value_counts.filter(_in_model_range(ranges))))

    rows = [
        (
            model,
            initial_stats[model].size,
            size,
            pass_counts[model],
            mean,
            sigma,
            mean + deviations * sigma,
        )
        for model, (size, mean, sigma, _, _) in stats.items()
    ]
    return create_small_dataframe(fact.sparkSession, rows, _RESULT_SCHEMA)


def _in_model_range(ranges: Mapping[str | None, tuple[float, float]]) -> Column:
    model, value = col("model"), col("value")
    return reduce(
        or_,
        [
            model.eqNullSafe(name) & value.between(*bounds)
            for name, bounds in ranges.items()
        ],
    )


def _collect_model_stats(value_counts: DataFrame) -> dict[str | None, _SummaryStats]:
    value, weight = col("value"), col("weight")
    # Summarizer is numerically stable; sums of squares lose precision when the variance is small.
    summarizer = Summarizer.metrics("mean", "variance")
    moments = summarizer.summary(array_to_vector(array(value)), weight)
    sample_to_population = 1 - F.sum(weight**2) / F.sum(weight) ** 2
    summary = value_counts.groupBy("model").agg(
        F.sum(weight), moments, sample_to_population, F.min(value), F.max(value)
    )
    return {
        model: _SummaryStats(
            size,
            float(mean[0]),
            math.sqrt(variance[0] * correction),
            min_value,
            max_value,
        )
        for model, size, (
            mean,
            variance,
        ), correction, min_value, max_value in summary.collect()
    }
