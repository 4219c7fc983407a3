"""Transform raw readings into the fact rows used by all analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from voltrail import schemas
from voltrail.functions.clock import utc_date
from voltrail.functions.numbers import finite


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures, which failing sensors send, with null."""
    measures = [name for name in readings.columns if name in schemas.MEASURES]
    return readings.withColumns({name: finite(col(name)) for name in measures})


def to_fact(readings: DataFrame) -> DataFrame:
    """Return the readings that have a timestamp, with finite measures and a UTC ``event_date``."""
    timestamped = readings.filter(col("timestamp").isNotNull())
    return with_finite_measures(timestamped).withColumn(
        "event_date", utc_date("timestamp")
    )


def drop_null_vehicle_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``vehicle_id``."""
    return df.filter(col("vehicle_id").isNotNull())


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, with nulls first.

    Uses an aggregate instead of a ranking window, so hot keys are reduced before the shuffle.
    """
    return _select_row_per_key(F.max, df, keys, order_by)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return _select_row_per_key(F.min, df, keys, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("picked")
    )
    return selected.select(*keys, "picked.*").select(df.columns)
