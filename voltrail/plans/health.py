"""Maintain the battery health table through full refreshes or incremental batches.

Both modes persist unrounded per-vehicle totals alongside the table, so they can run in any order.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from voltrail import schemas
from voltrail.functions.clock import INTERVAL_SECONDS, is_on_utc_date, utc_date
from voltrail.functions.numbers import sum_or_zero
from voltrail.operators import totals
from voltrail.operators.health import health_from_totals
from voltrail.operators.readings import to_fact
from voltrail.operators.skew import salted_join
from voltrail.plans.lake import read_as_fact
from voltrail.session import written
from voltrail.sources.lake import Lake
from voltrail.sources.tables import Table
from voltrail.sources.warehouse import Warehouse, get_totals_table

log = logging.getLogger(__name__)

_VEHICLE_KEY = ["vehicle_id"]
_UPLOAD_COLUMNS = schemas.UPLOAD.names


class HealthReport(NamedTuple):
    rows_read: int
    rows_written: int


class MissingTotalsError(RuntimeError):
    """Raised when the health table has no stored totals to update incrementally."""


def refresh_health(
    lake: Lake, health_table: Table, interval_seconds: int = INTERVAL_SECONDS
) -> HealthReport:
    """Overwrite ``health_table`` and its totals from a single full scan of the lake."""
    totals_table = get_totals_table(health_table)
    metrics = Observation()
    with totals_table.turn():
        totals_table.replace(totals.summarise(read_as_fact(lake), _VEHICLE_KEY))
        df = health_from_totals(totals_table.read(), interval_seconds)
        rows_read = sum_or_zero("total_readings").alias("rows_read")
        health_table.replace(
            df.observe(metrics, rows_read, count("*").alias("rows_written"))
        )
    report = HealthReport(**metrics.get)
    log.info("Read %d readings and wrote %d vehicles to %s", *report, health_table.path)
    return report


def add_batch(
    readings: DataFrame,
    batch: str,
    warehouse: Warehouse,
    interval_seconds: int = INTERVAL_SECONDS,
) -> None:
    """Update the health table incrementally, scanning only ``readings`` and the stored totals.

    Idempotent: the totals table records each ``batch`` name, so no batch is counted twice.
    """
    with warehouse.health_totals.turn():
        _add_totals(readings, batch, warehouse)
        _derive_health(readings, warehouse, interval_seconds)


def add_uploads(
    late_df: DataFrame, warehouse: Warehouse, interval_seconds: int = INTERVAL_SECONDS
) -> None:
    """Add unprocessed uploads to the health table, in one batch per UTC received date."""
    with warehouse.health_totals.turn():
        for (day,) in sorted(
            late_df.select(utc_date("received_at")).distinct().collect()
        ):
            _add_new_uploads(
                late_df.filter(is_on_utc_date("received_at", day)), day, warehouse
            )
        _derive_health(late_df, warehouse, interval_seconds)


def _add_new_uploads(received_df: DataFrame, day: date, warehouse: Warehouse) -> None:
    """Record new uploads in the ledger under a batch name, then merge that batch into the totals.

    Ledger entries count as processed only once their batch has been committed to the totals.
    """
    ledger = warehouse.health_uploads
    totals_table = warehouse.health_totals
    ledger_df = ledger.read_days([day])
    batches = [name for (name,) in ledger_df.select("batch").distinct().collect()]
    loaded_df = ledger_df.filter(
        col("batch").isin(list(filter(totals_table.has_load, batches)))
    )
    with written(
        received_df.select(_UPLOAD_COLUMNS)
        .distinct()
        .join(loaded_df, _UPLOAD_COLUMNS, "anti")
    ) as new_df:
        if new_df.isEmpty():
            return
        batch = f"received-{day}-{uuid.uuid4().hex}"
        ledger.append(
            new_df.withColumns({"batch": lit(batch), "received_date": lit(day)})
        )
        readings = salted_join(
            received_df, new_df, _UPLOAD_COLUMNS, schemas.READING_KEY, "semi"
        )
        _add_totals(readings, batch, warehouse)


def _add_totals(readings: DataFrame, batch: str, warehouse: Warehouse) -> None:
    table = warehouse.health_totals
    if table.is_empty() and not warehouse.health.read_or_empty().isEmpty():
        raise MissingTotalsError(
            f"{warehouse.health.path} has no totals; refresh it from the lake"
        )
    summary = totals.summarise(to_fact(readings), _VEHICLE_KEY).select(
        table.schema.names
    )
    table.merge(
        summary,
        lambda stored, new: totals.roll_up(stored.union(new), _VEHICLE_KEY),
        batch,
    )


def _derive_health(
    readings: DataFrame, warehouse: Warehouse, interval_seconds: int
) -> None:
    """Upsert health metrics for the vehicles in ``readings`` from their stored totals.

    Also runs for already loaded batches, since an earlier run may have stopped before this step.
    """
    totals_df = warehouse.health_totals.read_matching(readings.select(_VEHICLE_KEY))
    warehouse.health.upsert(
        health_from_totals(totals_df, interval_seconds), _VEHICLE_KEY
    )
