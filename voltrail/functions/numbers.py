"""Arithmetic on sensor values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, signum, when

HALF_TOLERANCE = 1e-9

# Doubles at or above this magnitude have no fractional part to round.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def round_half_away_from_zero(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties rounded away from zero.

    Values within ``HALF_TOLERANCE`` of a midpoint count as ties, so the result doesn't depend on
    floating-point summation order across the cluster.
    """
    scale = 10.0**digits
    scaled = (F.abs(value) + HALF_TOLERANCE) * scale
    # Adding zero turns -0.0 into 0.0.
    rounded = signum(value) * floor(scaled + 0.5) / scale + 0.0
    return when(scaled < _INTEGRAL_DOUBLE_THRESHOLD, rounded).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning a zero of the sum's type when there are no non-null inputs."""
    return coalesce(F.sum(value), lit(0))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)
