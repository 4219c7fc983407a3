"""Load the star schema, curated readings and master data tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltrail.operators import curation, registry
from voltrail.operators.vehicles import vehicle_dimension
from voltrail.plans.lake import read_as_fact
from voltrail.session import run_concurrently
from voltrail.sources.lake import Lake
from voltrail.sources.tables import Day, Table
from voltrail.sources.warehouse import Warehouse


def refresh(lake: Lake, warehouse: Warehouse) -> None:
    """Rebuild the raw table from the lake, then derive the fact table and vehicle dimension.

    Each source is already partitioned by date, so readings are not shuffled. Partitions that have
    expired from the lake are retained in the fact table, which holds their only copy.
    """
    warehouse.raw.replace(read_as_fact(lake), regroup=False)
    raw_df = warehouse.raw.read()
    expired_days = lake.expired.names()
    if expired_days:
        _replace_unexpired_partitions(expired_days, warehouse.fact, warehouse.raw)
        warehouse.vehicles.replace(vehicle_dimension(warehouse.fact.read()))
        return
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.fact.replace(raw_df, regroup=False),
        lambda: warehouse.vehicles.replace(vehicle_dimension(raw_df)),
    )


def _replace_unexpired_partitions(
    expired_days: list[str], fact: Table, raw: Table
) -> None:
    """Sync unexpired partitions from ``raw`` and append late-arriving readings to expired ones."""
    with fact.turn():
        fact.replace_days(
            raw.read_days(set(raw.days()).difference(expired_days)), regroup=False
        )
        fact.insert_surplus(raw.read_days(expired_days))
        fact.retire_days(set(fact.days()).difference(raw.days(), expired_days))


def compact_counts(
    warehouse: Warehouse, first: Day | None = None, last: Day | None = None
) -> None:
    """Compact the partial counts appended by streaming jobs into sums for faster reads."""
    for table in (
        warehouse.anomaly_windows,
        warehouse.online_periods,
        warehouse.delivery_health,
    ):
        with table.turn():
            if days := table.days(first, last):
                table.rewrite(table.read_days(days))


def curate(readings: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the curated and quarantine tables, which together contain every input row."""
    valid_df, rejected_df = curation.split_readings(readings)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.curated.replace(valid_df),
        lambda: warehouse.rejected_readings.replace(rejected_df),
    )


def load_registry(records: DataFrame, warehouse: Warehouse) -> None:
    """Merge a change feed batch into the registry. The merge is idempotent and order-independent.

    Retired vehicles are kept as tombstones, so a late-arriving older record cannot reactivate them.
    """
    warehouse.registry.merge(
        records.select(warehouse.registry.schema.names),
        lambda stored, new: registry.get_current_records(stored.unionByName(new)),
    )


def refresh_registry_history(records: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the registry's validity periods from the full change feed."""
    warehouse.registry_history.replace(registry.validity_periods(records))
