"""Battery pack degradation and survival per vehicle model, from capacity tests and replacements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    col,
    count_if,
    desc,
    least,
    lit,
    median,
    product,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from voltrail.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
)
from voltrail.functions.numbers import finite, is_true
from voltrail.operators.distribution import interpolated_percentile, with_running_totals
from voltrail.operators.registry import get_current_records
from voltrail.operators.skew import salted_join
from voltrail.session import truncate_lineage

# A measured-to-rated capacity ratio outside this range means an aborted test or a different unit.
VALID_HEALTH_RANGE = (0.5, 1.1)
FAILURE_REASONS = ("worn", "fault")


def filter_valid_tests(tests: DataFrame, packs: DataFrame) -> DataFrame:
    """Return tests of known, installed packs, with the pack's columns and a valid ``health``."""
    rated_packs = packs.filter(finite(col("rated_kwh")) > 0)
    joined = salted_join(tests, rated_packs, ["pack_id"], ["test_id"])
    with_health = joined.withColumn("health", try_divide("capacity_kwh", "rated_kwh"))
    is_installed = col("tested_at") >= col("installed_at")
    return with_health.filter(is_installed & col("health").between(*VALID_HEALTH_RANGE))


def module_variance() -> Column:
    """Return the sample variance of a test's module voltages; null if fewer than two are finite."""
    voltages = array_compact(transform("module_voltages", finite))
    initial = struct(*[lit(0.0).alias(name) for name in ("n", "mean", "squares")])

    def welford_update(acc: Column, value: Column) -> Column:
        delta, count = value - acc.mean, acc.n + 1
        squares = acc.squares + delta * delta * acc.n / count
        mean = acc.mean + delta / count
        return struct(count.alias("n"), mean.alias("mean"), squares.alias("squares"))

    return aggregate(
        voltages,
        initial,
        welford_update,
        lambda acc: when(acc.n > 1, acc.squares / (acc.n - 1)),
    )


def with_model(df: DataFrame, records: DataFrame) -> DataFrame:
    """Join each pack row to the ``model`` in its vehicle's latest registry record."""
    models = get_current_records(records, ["model"]).select("vehicle_id", "model")
    return salted_join(df, models, ["vehicle_id"], ["pack_id"], "left")


def degradation_curves(
    tests: DataFrame, packs: DataFrame, records: DataFrame, period_days: int = 90
) -> DataFrame:
    """Compute exact pack health percentiles and test averages per model and age period.

    Each pack contributes one value to the percentiles: the median of its tests in the period.
    """
    age_period = _count_full_periods("installed_at", "tested_at", period_days).alias(
        "age_period"
    )
    cycles = col("cycle_count").cast("double")
    metrics = {"cycles": cycles, "voltage_variance": module_variance()}
    per_pack = (
        filter_valid_tests(tests, packs)
        .withColumns(metrics)
        .groupBy("pack_id", "vehicle_id", age_period)
        .agg(
            median("health").alias("value"),
            F.count("*").alias("tests"),
            *[F.sum(name).alias(f"{name}_sum") for name in metrics],
            *[F.count(name).alias(f"{name}_count") for name in metrics],
        )
    )
    group_keys = ["model", "age_period"]
    sum_columns = [
        "tests",
        *[f"{name}_{suffix}" for name in metrics for suffix in ("sum", "count")],
    ]
    health_counts = (
        with_model(truncate_lineage(per_pack), records)
        .groupBy(*group_keys, "value")
        .agg(
            F.count("*").alias("count"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )
    ranked = with_running_totals(
        truncate_lineage(health_counts), "value", ["count"], group_keys
    )
    return ranked.groupBy(group_keys).agg(
        F.sum("tests").alias("tests"),
        F.sum("count").alias("packs"),
        *[
            interpolated_percentile(percent).alias(f"p{percent}_health")
            for percent in (10, 50, 90)
        ],
        *[
            try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_count")).alias(f"avg_{n}")
            for n in metrics
        ],
    )


def survival_curves(packs: DataFrame, records: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each model's Kaplan-Meier curve: the share of packs surviving past each age in days.

    A pack that is still in service, or was removed for a reason other than wear or a fault, is
    right-censored: it counts as at risk only up to its last observed age.
    """
    cutoff = timestamp_literal(as_of)
    installed_at = col("installed_at")
    removed_at = col("removed_at")
    failed = is_true(
        (removed_at < cutoff) & col("removal_reason").isin(*FAILURE_REASONS)
    )
    observed = with_model(
        packs.filter((installed_at < cutoff) & ~is_true(removed_at < installed_at)),
        records,
    )
    age = _count_full_periods(installed_at, least(removed_at, cutoff), 1).alias(
        "age_days"
    )
    counts_by_age = observed.groupBy("model", age).agg(
        count_if(failed).alias("failures"), count_if(~failed).alias("censored")
    )
    # These windows process one row per day of age, regardless of how many packs a model has.
    window = Window.partitionBy("model")
    at_risk = F.sum(col("failures") + col("censored")).over(
        window.orderBy(desc("age_days"))
    )
    survival = product(1 - col("failures") / col("at_risk")).over(
        window.orderBy("age_days")
    )
    curve = counts_by_age.select(
        "model", "age_days", at_risk.alias("at_risk"), "failures", "censored"
    )
    return curve.withColumn("survival", survival)


def _count_full_periods(start: Column | str, end: Column | str, days: int) -> Column:
    period_micros = lit(days * SECONDS_PER_DAY * MICROS_PER_SECOND)
    return call_function(
        "div", unix_micros(end) - unix_micros(start), period_micros
    ).cast("int")
