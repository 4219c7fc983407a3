"""Scratch lakes and warehouses for queries, each populated up to a given pipeline stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from voltrail.operators.health import health_from_totals
from voltrail.operators.readings import to_fact
from voltrail.operators.totals import roll_up
from voltrail.plans import scoring
from voltrail.plans.lake import ingest
from voltrail.session import scratch_path
from voltrail.sources.inputs import Inputs
from voltrail.sources.lake import Lake
from voltrail.sources.warehouse import Warehouse

# Default reporting date (UTC) for queries.
RUN_DATE = date(2025, 6, 4)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table's rows directly from the source export."""
    return to_fact(Inputs(spark, data_dir).readings())


def populated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = empty_lake(spark)
    ingest(Inputs(spark, data_dir).readings_as_stored(), lake)
    return lake


def empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_path(spark, "lake"))


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = empty_warehouse(spark)
    warehouse.fact.replace(read_fact(spark, data_dir), regroup=False)
    return warehouse


def warehouse_with_features(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    fill_missing: bool = True,
) -> Warehouse:
    """Build a warehouse with features for all days and health for the days before ``run_date``."""
    warehouse = empty_warehouse(spark)
    daily_totals = scoring.summarise_days(read_fact(spark, data_dir))
    lifetime_totals = roll_up(
        daily_totals.filter(col("event_date") < run_date), ["vehicle_id"]
    )
    warehouse.health.replace(health_from_totals(lifetime_totals))
    scoring.refresh_features(daily_totals, warehouse, fill_missing)
    return warehouse


def warehouse_with_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> Warehouse:
    warehouse = warehouse_with_features(spark, data_dir, run_date)
    scoring.train_anomaly_model(warehouse)
    return warehouse


def split_into_batches(df: DataFrame, seq_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two batches at the mean of ``seq_col``, a non-null sequence column."""
    (mean,) = df.agg(avg(seq_col)).first()
    return df.filter(col(seq_col) <= int(mean or 0)), df.filter(
        col(seq_col) > int(mean or 0)
    )
