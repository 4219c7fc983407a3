"""Exact ranks, percentiles and running totals that avoid a full single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    struct,
    when,
    zeroifnull,
)

# At this log-scale resolution, values within a band differ by less than 0.1 percent.
_BANDS_PER_LOG_UNIT = 1024


def with_running_totals(
    df: DataFrame,
    order: str,
    counts: Sequence[str],
    groups: Sequence[str] = (),
    band: Column | None = None,
) -> DataFrame:
    """Add ``<count>_below``, the sum over preceding rows by ``order``, and ``<count>_total``.

    ``order`` must be unique within a group. Its range is partitioned into bands that are summed
    independently, so the group-wide window processes only one row per band. ``band`` must be
    non-decreasing in ``order``. The default works for any finite number.
    """
    if band is None:
        band = floor(signum(order) * log1p(F.abs(order)) * _BANDS_PER_LOG_UNIT)
    banded_df = df.withColumn("band", band)
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*groups)
    prior_bands_window = group_window.orderBy("band").rowsBetween(*preceding_frame)
    prior_rows_window = (
        Window.partitionBy("group_band").orderBy(order).rowsBetween(*preceding_frame)
    )
    # A struct join key makes the join null-safe for null group values.
    group_band = struct(*groups, "band").alias("group_band")

    band_totals_df = banded_df.groupBy(*groups, "band").agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    offsets_df = band_totals_df.select(
        group_band,
        *[
            zeroifnull(F.sum(name).over(prior_bands_window)).alias(f"{name}_below")
            for name in counts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in counts],
    )
    running_totals = {
        f"{name}_below": col(f"{name}_below")
        + zeroifnull(F.sum(name).over(prior_rows_window))
        for name in counts
    }
    joined_df = banded_df.select("*", group_band).join(offsets_df, "group_band")
    return joined_df.withColumns(running_totals).drop("band", "group_band")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null ``value`` of a column with its ``count``.

    Sensor values have low cardinality, so pre-aggregating them leaves very little to shuffle.
    """
    return df.groupBy(col(column).alias("value")).count().filter(isnotnull("value"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add running totals to the output of ``value_counts``.

    ``counts`` is read twice, so materialise it first if it is expensive to compute.
    """
    return with_running_totals(counts, "value", ["count"])


def nearest_rank_percentile(percent: float) -> Column:
    """Aggregate the output of ``rank_values`` to an exact nearest-rank percentile."""
    rank = col("count_below") + col("count")
    reaches_percentile = rank * 100 >= col("count_total") * lit(Decimal(str(percent)))
    return F.min(when(reaches_percentile, col("value")))


def interpolated_percentile(percent: float) -> Column:
    """Aggregate the output of ``rank_values`` to an exact, linearly interpolated percentile."""
    position = (col("count_total") - 1) * (percent / 100)
    lower, upper = (
        F.max(when(col("count_below") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def percentile(counts: DataFrame, percent: float) -> Column:
    """Return the nearest-rank percentile of ``value_counts`` output as a scalar subquery.

    Unlike an approximate sketch, the result is deterministic, which derived labels rely on.
    """
    return rank_values(counts).agg(nearest_rank_percentile(percent)).scalar()
