"""Upsert late-arriving readings and corrections into the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from voltrail import schemas
from voltrail.operators.readings import greatest_per_key
from voltrail.operators.skew import salted_join

_PRECEDENCE = ["received_at", "upload_id", *schemas.READING_VALUES]


def has_key() -> Column:
    return col("vehicle_id").isNotNull() & col("timestamp").isNotNull()


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the most recently received row for each vehicle and timestamp."""
    return greatest_per_key(uploads_df, schemas.READING_KEY, _PRECEDENCE)


def apply_corrections(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``get_latest_uploads`` rows, replacing all stored rows for each vehicle and timestamp.

    If a stored row also came from an upload, the one with higher precedence is kept. The merge is
    therefore idempotent and independent of the order in which uploads are applied.
    """
    is_uploaded = isnotnull("upload_id")
    merged_uploads_df = get_latest_uploads(
        stored.filter(is_uploaded).unionByName(latest)
    )
    key_cols = schemas.READING_KEY
    value_cols = schemas.READING_VALUES
    unchanged_df = salted_join(
        stored.filter(~is_uploaded),
        latest.select(key_cols),
        key_cols,
        value_cols,
        "anti",
    )
    return unchanged_df.unionByName(merged_uploads_df)
