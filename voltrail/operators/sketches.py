"""Mergeable daily sketches for computing multi-day metrics without rescanning the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    unix_date,
    xxhash64,
)

from voltrail.functions import geo
from voltrail.operators.readings import drop_null_vehicle_ids

# A KLL sketch of this size has a rank error of about 0.2 percent and stays under 60 KB.
QUANTILE_SKETCH_SIZE = 2_000
# With 2**14 buckets a distinct count has a standard error of 0.8 percent and takes up to 16 KB.
DISTINCT_SKETCH_BITS = 14

_CELL_KEY = ["cell_lat", "cell_lon"]


def temperature_sketches(fact: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch for each day with non-null battery temperatures."""
    sketch = kll_sketch_agg_double("battery_temperature", QUANTILE_SKETCH_SIZE)
    return (
        fact.dropna(subset="battery_temperature")
        .groupBy("event_date")
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
    )


def running_percentiles(sketches: DataFrame) -> DataFrame:
    """Return daily percentiles and the cumulative 95th percentile."""

    def quantile(sketch: Column | str, probability: float) -> Column:
        return kll_sketch_get_quantile_double(sketch, lit(probability))

    # An unpartitioned window is safe because the input has only one row per day.
    window = Window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "event_date",
        "readings",
        F.sum("readings").over(window).alias("readings_to_date"),
        quantile("sketch", 0.50).alias("p50"),
        quantile("sketch", 0.95).alias("p95"),
        quantile("sketch", 0.99).alias("p99"),
        quantile(kll_merge_agg_double("sketch").over(window), 0.95).alias(
            "p95_to_date"
        ),
    )


def activity_sketches(fact: DataFrame) -> DataFrame:
    """Build an HLL sketch of vehicle IDs for each one-degree grid cell and day."""
    cell_coords = [floor(name).cast("int") for name in ("latitude", "longitude")]
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("vehicle_id"), DISTINCT_SKETCH_BITS)
    return (
        drop_null_vehicle_ids(fact)
        .filter(geo.has_valid_coordinates())
        .withColumns(dict(zip(_CELL_KEY, cell_coords)))
        .groupBy(*_CELL_KEY, "event_date", "vehicle_id")
        .count()
        .groupBy(*_CELL_KEY, "event_date")
        .agg(F.sum("count").alias("readings"), sketch.alias("sketch"))
    )


def active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per cell, daily and over a trailing seven-day window."""
    window_7d = (
        Window.partitionBy(_CELL_KEY)
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        *_CELL_KEY,
        "event_date",
        "readings",
        hll_sketch_estimate("sketch").alias("vehicles"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias(
            "vehicles_7d"
        ),
    )
