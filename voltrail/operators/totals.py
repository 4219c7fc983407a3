"""Mergeable summaries of readings, used to derive health and daily metrics.

Summaries hold unrounded sums and counts, so building them incrementally gives the same metrics as
a single pass. Spark prunes the aggregates that a query doesn't use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, var_pop, when

from voltrail import schemas
from voltrail.functions import battery


def summarise(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate readings to one row per key with the columns of ``schemas.DAILY_TOTALS``."""
    return fact.groupBy(*keys).agg(
        F.count("*").alias("readings"),
        count_if("charging_status").alias("charging_readings"),
        F.sum(battery.discharge_power_kw()).alias("drawn_kw"),
        F.sum(battery.charge_power_kw()).alias("charged_kw"),
        *[F.sum(name).alias(f"{name}_sum") for name in schemas.AVERAGED_MEASURES],
        *[F.count(name).alias(f"{name}_count") for name in schemas.AVERAGED_MEASURES],
        F.min("battery_soc").alias("lowest_soc"),
        F.max("battery_temperature").alias("highest_batt_temp"),
        (var_pop("battery_voltage") * F.count("battery_voltage")).alias(
            "voltage_squares"
        ),
    )


def roll_up(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of summaries per key into the columns of ``schemas.TOTALS``."""
    return summaries.groupBy(*keys).agg(*_merge_expressions())


def combine(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two tables that each have one summary per key, preserving the voltage variance."""
    # Parallel variance (Chan et al.): add a correction term for the difference between the means.
    count = col("battery_voltage_count").cast("double")
    mean_voltage = mean("battery_voltage")
    weight = try_divide(F.min(count) * F.max(count), F.sum(count))
    squared_deviations = (
        F.sum("voltage_squares")
        + (F.max(mean_voltage) - F.min(mean_voltage)) ** 2 * weight
    )
    columns = [*keys, *schemas.DAILY_TOTALS.names]
    summaries = left.select(columns).union(right.select(columns))
    return summaries.groupBy(*keys).agg(
        *_merge_expressions(), squared_deviations.alias("voltage_squares")
    )


def _merge_expressions() -> list[Column]:
    agg_overrides = {"lowest_soc": F.min, "highest_batt_temp": F.max}
    return [
        agg_overrides.get(name, F.sum)(name).alias(name)
        for name in schemas.TOTALS.names
    ]


def mean(measure: str) -> Column:
    """Return the mean of ``measure`` in a summary, or null if it has no values."""
    return try_divide(f"{measure}_sum", f"{measure}_count")


def pooled_mean(measure: str) -> Column:
    """Aggregate several summaries into the count-weighted mean of ``measure``."""
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def energy_kwh_or_null(interval_seconds: int) -> Column:
    """Return a summary's discharged energy, or null rather than zero if no power was reported."""
    energy = battery.scale_by_interval_hours(col("drawn_kw"), interval_seconds)
    return when(col("power_consumption_count") > 0, energy)
