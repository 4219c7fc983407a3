"""Merge late-arriving uploads into the fact table and the daily measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from voltrail import schemas
from voltrail.operators.corrections import (
    apply_corrections,
    has_key,
    get_latest_uploads,
)
from voltrail.operators.features import daily_measures
from voltrail.operators.readings import to_fact
from voltrail.session import run_concurrently, truncate_lineage
from voltrail.sources.warehouse import Warehouse


def merge_late_readings(late_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert late readings into the fact table, rewriting only the affected partitions.

    Rows with a missing key are stored separately in ``warehouse.keyless_uploads``.
    """
    missing_key_df = late_df.filter(~has_key())
    latest_df, _ = run_concurrently(
        warehouse.spark,
        lambda: truncate_lineage(
            get_latest_uploads(to_fact(late_df.filter(has_key())))
        ),
        lambda: warehouse.keyless_uploads.insert_surplus(missing_key_df),
    )
    warehouse.corrected_fact.merge(latest_df, apply_corrections)


def rebuild_daily_measures(warehouse: Warehouse) -> None:
    """Rebuild the daily measures from the full fact table."""
    daily_df = daily_measures(warehouse.fact.read())
    warehouse.daily.replace(daily_df.withColumn("recomputed", lit(False)))


def get_affected_vehicle_days(late_df: DataFrame) -> DataFrame:
    return to_fact(late_df.filter(has_key())).select(schemas.VEHICLE_DAY).distinct()


def recompute_affected_days(late_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert measures for the vehicle-days affected by ``late_df``, which must be merged first.

    Measures are recomputed from the readings rather than updated incrementally, because a
    correction can lower a maximum.
    """
    affected_keys = truncate_lineage(get_affected_vehicle_days(late_df))
    readings = warehouse.fact.read_matching(affected_keys)
    daily_df = daily_measures(readings).withColumn("recomputed", lit(True))
    warehouse.daily.replace_groups(affected_keys, daily_df)
