"""Write the daily sketches. Each job overwrites only the date partitions in its input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltrail.operators import sketches
from voltrail.sources.warehouse import Warehouse


def refresh_temperature_sketches(fact_df: DataFrame, warehouse: Warehouse) -> None:
    warehouse.temperature_sketches.replace_days(sketches.temperature_sketches(fact_df))


def refresh_activity_sketches(fact_df: DataFrame, warehouse: Warehouse) -> None:
    warehouse.activity_sketches.replace_days(sketches.activity_sketches(fact_df))
