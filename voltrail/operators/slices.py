"""Partition vehicle histories into time slices small enough for a single task."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    percentile_approx,
    pmod,
    size,
    unix_micros,
    when,
    xxhash64,
)

from voltrail.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from voltrail.functions.numbers import is_true
from voltrail.operators.skew import rows_per_task
from voltrail.session import cached, truncate_lineage

INSTANT_KEY = ["vehicle_id", "slice", "timestamp"]

_DAY_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND

# Each boundary is accurate to within 1 / _BOUNDARY_ACCURACY of a slice.
_BOUNDARY_ACCURACY = 20


def with_time_slice(
    df: DataFrame, pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``slice`` column holding the start of each row's time slice.

    A slice is normally one UTC day. A vehicle-day with more than ``rows_per_task`` rows is split at
    timestamp quantiles, so bursts are divided evenly too. Rows sharing a timestamp cannot be split,
    so days with a stuck clock also pass through ``pre_aggregate``. It must reduce each
    ``INSTANT_KEY`` to one or a few rows without changing the caller's result. Rows are counted
    eagerly, and scanned for boundaries only if a day needs splitting.
    """
    micros = unix_micros("timestamp")
    max_rows = rows_per_task(df.sparkSession)
    by_day = df.withColumn("slice", micros - pmod(micros, lit(_DAY_MICROS)))
    # Hash collisions are harmless: the affected vehicles just share slice boundaries.
    keyed = by_day.withColumn("vehicle_key", xxhash64("vehicle_id"))
    day_keys = ["vehicle_key", "slice"]
    with cached(
        keyed.groupBy(day_keys).count().filter(col("count") > max_rows)
    ) as skewed_days:
        (max_day_rows,) = skewed_days.agg(F.max("count")).first()
        if max_day_rows is None:
            return by_day
        num_slices = math.ceil(max_day_rows / max_rows)
        timestamps = keyed.select(*day_keys, "timestamp").join(skewed_days, day_keys)
        boundaries = truncate_lineage(
            _compute_slice_boundaries(
                timestamps.groupBy(*day_keys, "count"), num_slices, max_day_rows
            )
        )

    # Unrolled binary search for the number of boundaries at or before the row's timestamp.
    indexed = keyed.join(boundaries, day_keys, "left").withColumn("passed", lit(0))
    for bit in reversed(range(num_slices.bit_length())):
        candidate = col("passed") + (1 << bit)
        slice_index = when(get("cuts", candidate - 1) <= micros, candidate).otherwise(
            col("passed")
        )
        indexed = indexed.withColumn("passed", slice_index)
    slice_start = coalesce(get("cuts", col("passed") - 1), "slice")
    columns = [*df.columns, slice_start.alias("slice")]
    splittable = indexed.filter(~is_true(col("stuck"))).select(columns)
    return splittable.unionByName(
        pre_aggregate(indexed.filter("stuck").select(columns))
    )


def _compute_slice_boundaries(
    day_groups: GroupedData, num_slices: int, max_day_rows: int
) -> DataFrame:
    """Return each day's sorted boundaries as ``cuts``; set ``stuck`` if a timestamp fills a slice."""
    probabilities = expr(
        f"array({', '.join(f'{n / num_slices}D' for n in range(num_slices + 1))})"
    )
    quantiles = percentile_approx(
        unix_micros("timestamp"), probabilities, _BOUNDARY_ACCURACY * num_slices
    )
    # Days with fewer rows than the largest need only a subset of the quantiles.
    stride = floor(max_day_rows / col("count"))
    boundaries = F.filter(
        "quantiles", lambda _, i: (i % stride == 0) | (i == num_slices)
    )
    return (
        day_groups.agg(quantiles.alias("quantiles"))
        .withColumn("stuck", size(array_distinct(boundaries)) < size(boundaries))
        .withColumn(
            "cuts", array_distinct(F.slice(boundaries, 2, size(boundaries) - 2))
        )
        .drop("count", "quantiles")
    )
