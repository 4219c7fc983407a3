"""Forecast when each battery pack's capacity will reach the replacement threshold.

A few weeks of readings can't reveal a single pack's capacity fade, but a fleet has packs of every
age. Regressing their measured capacities on age, lifetime cycles and voltage scatter gives the
fleet's degradation curve. Each pack is then extrapolated along the curve's slope from its current
capacity, at its own cycle rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    date_diff,
    greatest,
    lit,
    try_divide,
    when,
)

from voltrail.models.linear import LinearModel
from voltrail.operators.wear import DAYS_PER_YEAR

STRESS_FEATURES = ("age_years", "lifetime_cycles", "voltage_scatter")
END_OF_LIFE_RATIO = 0.8

# A ratio outside this range indicates a wrong rated capacity in the registry, not degradation.
_PLAUSIBLE_RATIO_RANGE = (0.5, 1.1)


def fit_degradation_curve(profiles: DataFrame) -> LinearModel:
    """Regress capacity ratio on the stress features, using packs with plausible measurements."""
    return LinearModel.fit(profiles, STRESS_FEATURES, _plausible_capacity_ratio())


def forecast(
    profiles: DataFrame,
    curve: LinearModel,
    end_of_life_ratio: float = END_OF_LIFE_RATIO,
) -> DataFrame:
    """Forecast each pack's state of health, annual fade and remaining life (null if no fade).

    ``basis`` indicates whether the state of health was measured or estimated from the curve, and
    ``curve_packs`` is the number of packs used to fit it. ``end_of_life`` is null after year 9999.
    """
    health = col("state_of_health")
    fade_rate = col("fade_per_year")
    remaining_years = col("remaining_years")
    cycles_per_year = curve.filled("lifetime_cycles") / greatest(
        curve.filled("age_years"), lit(1.0)
    )
    margin = health - end_of_life_ratio
    remaining_life = when(margin <= 0, 0.0).otherwise(try_divide(margin, fade_rate))
    # Clamp at zero: capacity doesn't recover, even if a noisy fit has a positive slope.
    fade_coefficients = {name: max(0.0, -slope) for name, slope in curve.slopes.items()}
    return (
        profiles.withColumns(
            {
                "basis": when(
                    _plausible_capacity_ratio().isNull(), "fleet_curve"
                ).otherwise("measured"),
                "state_of_health": coalesce(
                    _plausible_capacity_ratio(), curve.estimate()
                ),
                "fade_per_year": fade_coefficients["age_years"]
                + fade_coefficients["lifetime_cycles"] * cycles_per_year,
            }
        )
        .withColumn("remaining_years", remaining_life)
        .withColumn("remaining_cycles", remaining_years * cycles_per_year)
        .withColumn("end_of_life", add_years(col("as_of"), remaining_years))
        .withColumn("curve_packs", lit(curve.rows).cast("long"))
        .drop("capacity_ratio")
    )


def add_years(start_date: Column, years: Column) -> Column:
    """Add ``years`` to ``start_date``, returning null if the result is after the year 9999."""
    days = ceil(years * DAYS_PER_YEAR)
    return date_add(
        start_date,
        when(days <= date_diff(lit(str(date.max)), start_date), days).cast("int"),
    )


def _plausible_capacity_ratio() -> Column:
    ratio = col("capacity_ratio")
    return when(ratio.between(*_PLAUSIBLE_RATIO_RANGE), ratio)
