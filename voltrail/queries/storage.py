"""Queries that run a load job and return its stored output."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from voltrail import schemas
from voltrail.operators.health import battery_health
from voltrail.operators.quality import table_size
from voltrail.operators.skew import salted_join
from voltrail.operators.vehicles import vehicle_dimension
from voltrail.plans import enrichment, late
from voltrail.plans.export import export
from voltrail.plans.lake import (
    RETENTION_DAYS,
    append_upload,
    compact,
    expire_partitions,
    read_as_fact,
)
from voltrail.plans.nightly import NightlyRun
from voltrail.plans.restatement import restate
from voltrail.plans.warehouse import curate, refresh
from voltrail.queries import workspace
from voltrail.queries.workspace import RUN_DATE
from voltrail.session import (
    run_concurrently,
    truncate_lineage,
    scratch_path,
    create_small_dataframe,
)
from voltrail.sources.inputs import Inputs
from voltrail.sources.sinks import Sink
from voltrail.sources.tables import Table

_CSV_OPTIONS = {
    "compression": "gzip",
    "encoding": "UTF-8",
    "header": "true",
    "sep": ";",
}


def nightly_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full nightly pipeline from scratch and return each table's row count."""
    readings = Inputs(spark, data_dir).readings_as_stored()
    lake = workspace.empty_lake(spark)
    warehouse = workspace.empty_warehouse(spark)
    return NightlyRun(readings, lake, warehouse, run_date).run()


def lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings into the lake and read them back."""
    return workspace.populated_lake(spark, data_dir).readings.read()


def lake_day_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 5, 31),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Read state of charge and battery temperature from only the partitions in a date range."""
    readings = read_as_fact(workspace.populated_lake(spark, data_dir), first, last)
    return readings.select(
        *schemas.READING_KEY, "battery_soc", "battery_temperature", "event_date"
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a lake containing late uploads and return daily statistics and file counts."""
    lake = workspace.populated_lake(spark, data_dir)
    append_upload(Inputs(spark, data_dir).late_readings(), lake, "late")
    file_counts = create_small_dataframe(
        spark, compact(lake), "day string, files_before long, files_after long"
    )
    by_date = read_as_fact(lake).groupBy("event_date")
    stats = by_date.agg(
        count("*").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )
    return stats.join(file_counts, col("event_date") == col("day").cast("date")).drop(
        "day"
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    check_day: date = date(2026, 6, 2),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Expire old lake partitions and report row counts per day.

    The lake starts with late uploads that are missing from the fact table.
    """
    lake = workspace.populated_lake(spark, data_dir)
    append_upload(Inputs(spark, data_dir).late_readings(), lake, "late")
    fact = workspace.warehouse_with_fact(spark, data_dir).fact
    days = lake.readings.days()
    saved_counts = expire_partitions(lake, fact, check_day, retention_days)
    outcomes = [
        (date.fromisoformat(day), day in saved_counts, saved_counts.get(day, 0))
        for day in days
    ]
    report = create_small_dataframe(
        spark, outcomes, "event_date date, expired boolean, saved_rows long"
    )
    for name, df in {"lake_rows": read_as_fact(lake), "fact_rows": fact.read()}.items():
        counts = df.groupBy("event_date").agg(count("*").alias(name))
        report = report.join(counts, "event_date", "left").fillna(0, name)
    return report


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the lake and return the fact table."""
    warehouse = workspace.empty_warehouse(spark)
    refresh(workspace.populated_lake(spark, data_dir), warehouse)
    return warehouse.fact.read()


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings with vehicle model and health score, using CSV exports of the three tables."""
    warehouse = workspace.warehouse_with_fact(spark, data_dir)
    warehouse.vehicles.replace(vehicle_dimension(warehouse.fact.read()))
    warehouse.health.replace(battery_health(warehouse.fact.read()))

    def export_and_read(table: Table) -> DataFrame:
        sink = Sink(spark, "csv", scratch_path(spark, "export"), _CSV_OPTIONS)
        export(table, sink)
        # Wrap the join key in a struct to make the join null-safe.
        return sink.read(table.schema).withColumn("vehicle", struct("vehicle_id"))

    tables = warehouse.fact, warehouse.vehicles, warehouse.health
    fact, vehicles, health = run_concurrently(
        spark, *[partial(export_and_read, table) for table in tables]
    )
    vehicle_lookup = vehicles.join(health, "vehicle").select(
        "vehicle", "model", "health_score"
    )
    joined = salted_join(
        fact, truncate_lineage(vehicle_lookup), ["vehicle"], ["timestamp"], "left"
    )
    return joined.drop("vehicle")


def warehouse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and days in the stored fact table."""
    return table_size(workspace.warehouse_with_fact(spark, data_dir).fact.read())


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the vehicle dimension, with attributes derived from each vehicle ID."""
    vehicles = workspace.empty_warehouse(spark).vehicles
    vehicles.replace(vehicle_dimension(workspace.read_fact(spark, data_dir)))
    return vehicles.read()


def enrich_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich the previous day and the run date, rerun the latter, and return the enriched table."""
    warehouse = workspace.warehouse_with_fact(spark, data_dir)
    for day in (run_date - timedelta(days=1), run_date, run_date):
        enrichment.enrich_day(warehouse, day)
    return warehouse.enriched.read().drop("event_date")


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched table by applying the streaming rules to every stored reading."""
    enriched = workspace.empty_warehouse(spark).enriched
    enrichment.enrich_history(workspace.read_fact(spark, data_dir), enriched)
    return enriched.read().drop("event_date")


def curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid reading per vehicle and timestamp, quarantining the rest."""
    warehouse = workspace.empty_warehouse(spark)
    curate(Inputs(spark, data_dir).readings(), warehouse)
    return warehouse.curated.read()


def late_readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with late uploads merged in; merged rows carry their upload ID."""
    warehouse = workspace.warehouse_with_fact(spark, data_dir)
    late.merge_late_readings(Inputs(spark, data_dir).late_readings(), warehouse)
    return warehouse.corrected_fact.read().drop("received_at")


def daily_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily measures after recomputing only the vehicle-days affected by late uploads."""
    warehouse = workspace.warehouse_with_fact(spark, data_dir)
    late.rebuild_daily_measures(warehouse)
    uploads = Inputs(spark, data_dir).late_readings()
    late.merge_late_readings(uploads, warehouse)
    late.recompute_affected_days(uploads, warehouse)
    return warehouse.daily.read()


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late uploads change each vehicle-day's nightly flags, score and alert."""
    inputs = Inputs(spark, data_dir)
    warehouse = workspace.empty_warehouse(spark)
    NightlyRun(
        inputs.readings_as_stored(), workspace.empty_lake(spark), warehouse, RUN_DATE
    ).run()
    enrichment.enrich_history(
        warehouse.fact.read(), warehouse.enriched, keep_unknown=True
    )
    restate(inputs.late_readings(), warehouse)
    return warehouse.restatement.read()
