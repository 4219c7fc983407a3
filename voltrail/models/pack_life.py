"""Forecast each battery pack's remaining useful life from its capacity tests.

Each training example pairs a historical pack state with its subsequent capacity fade rate. A
fleet-wide regression predicts future fade from past fade, cycling rate and module voltage
imbalance, which is a leading indicator of accelerated degradation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    last,
    lit,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from voltrail.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from voltrail.functions.numbers import is_true
from voltrail.models.battery_life import END_OF_LIFE_RATIO, add_years
from voltrail.models.linear import LinearModel
from voltrail.operators.packs import filter_valid_tests, module_variance
from voltrail.operators.wear import DAYS_PER_YEAR
from voltrail.session import truncate_lineage

DEGRADATION_FEATURES = (
    "lifetime_fade",
    "recent_fade",
    "cycles_per_year",
    "imbalance_volts",
)

_YEAR_SECONDS = DAYS_PER_YEAR * SECONDS_PER_DAY
_QUARTERS_PER_YEAR = 4

# Fade rates over shorter spans are dominated by measurement noise.
_MIN_SPAN_YEARS = 0.5

# A cycle count at either bound indicates a faulty counter.
_CYCLE_COUNT_RANGE = (0, 65_535)


def forecast(
    tests_df: DataFrame,
    packs_df: DataFrame,
    as_of: datetime,
    end_of_life_ratio: float = END_OF_LIFE_RATIO,
) -> DataFrame:
    """Forecast state of health, fade rate and remaining life for packs in service at ``as_of``.

    Only tests before ``as_of`` are used. A pack with no valid tests is assumed to fade at the
    typical rate from installation. Remaining life is null if no fade is predicted, or if no pack
    has enough test history to fit the model.
    """
    as_of_ts = timestamp_literal(as_of)
    features_df = truncate_lineage(
        _build_quarterly_features(
            filter_valid_tests(tests_df.filter(col("tested_at") < as_of_ts), packs_df)
        )
    )
    model = LinearModel.fit(features_df, DEGRADATION_FEATURES, col("coming_fade"))

    fade_rate = greatest(model.estimate(), when(model.estimate().isNotNull(), 0.0))
    age = seconds_between("installed_at", as_of_ts) / _YEAR_SECONDS
    health = coalesce("health", lit(1.0)) - fade_rate * (age - zeroifnull("age"))
    remaining_years = when(health <= end_of_life_ratio, 0.0).otherwise(
        try_divide(health - end_of_life_ratio, fade_rate)
    )
    in_service_df = packs_df.filter(
        (col("installed_at") < as_of_ts) & ~is_true(col("removed_at") < as_of_ts)
    )
    return in_service_df.join(
        features_df.filter("is_latest"), "pack_id", "left"
    ).select(
        "pack_id",
        "vehicle_id",
        zeroifnull("tests").alias("tests"),
        age.alias("age_years"),
        "imbalance_volts",
        health.alias("state_of_health"),
        fade_rate.alias("fade_per_year"),
        remaining_years.alias("remaining_years"),
        (remaining_years * model.filled("cycles_per_year")).alias("remaining_cycles"),
        add_years(utc_date(as_of_ts), remaining_years).alias("end_of_life"),
    )


def _build_quarterly_features(tests_df: DataFrame) -> DataFrame:
    """Compute ``DEGRADATION_FEATURES`` and annual ``coming_fade`` per pack and quarter of age."""
    cycle_count, (min_cycles, max_cycles) = col("cycle_count"), _CYCLE_COUNT_RANGE
    age_at_test = seconds_between("installed_at", "tested_at") / _YEAR_SECONDS
    quarterly_df = (
        tests_df.withColumn(
            "module_voltages", F.filter("module_voltages", lambda voltage: voltage > 0)
        )
        .groupBy("pack_id", floor(age_at_test * _QUARTERS_PER_YEAR).alias("quarter"))
        .agg(
            count("*").alias("tests"),
            # Interrupted tests underestimate capacity, so use the quarterly maximum.
            F.max(struct("health", age_at_test.alias("age"))).alias("best"),
            F.max(
                when(
                    (cycle_count > min_cycles) & (cycle_count < max_cycles), cycle_count
                )
            ).alias("cycles"),
            avg(module_variance()).alias("variance"),
        )
        .select("*", "best.*")
    )
    # These windows process one row per quarter, regardless of test frequency.
    pack_window = Window.partitionBy("pack_id").orderBy("quarter")
    forward_window = pack_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    trailing_year_window = pack_window.rangeBetween(
        -_QUARTERS_PER_YEAR, Window.currentRow
    )
    age, health = col("age"), col("health")
    horizon_years = last(age).over(forward_window) - age
    future_fade = (health - last(health).over(forward_window)) / horizon_years
    recent_fade = -regr_slope(health, age).over(trailing_year_window)
    # Capacity does not recover, so force health to be non-increasing over time.
    return quarterly_df.withColumn("health", F.max(health).over(forward_window)).select(
        "pack_id",
        age,
        health,
        F.sum("tests").over(pack_window).alias("tests"),
        (horizon_years == 0).alias("is_latest"),
        when(age >= _MIN_SPAN_YEARS, (1 - health) / age).alias("lifetime_fade"),
        when(
            age - F.min(age).over(trailing_year_window) >= _MIN_SPAN_YEARS, recent_fade
        ).alias("recent_fade"),
        when(age >= _MIN_SPAN_YEARS, col("cycles") / age).alias("cycles_per_year"),
        sqrt(avg("variance").over(trailing_year_window)).alias("imbalance_volts"),
        when(horizon_years >= 2 * _MIN_SPAN_YEARS, future_fade).alias("coming_fade"),
    )
