"""Queries that run data quality checks on the readings."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators import curation, faults, quality
from voltrail.operators.messages import parse_valid_readings
from voltrail.queries.workspace import RUN_DATE, read_fact
from voltrail.sources.inputs import Inputs

END_OF_RUN_DATE = datetime.combine(RUN_DATE + timedelta(days=1), time.min)


def dq_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that violate each physical plausibility rule."""
    return quality.bounds(Inputs(spark, data_dir).readings())


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each vehicle-day has one reading per five-minute interval."""
    return quality.completeness(read_fact(spark, data_dir))


def dq_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vehicle's deviation from the nominal voltage curve."""
    return quality.voltage_deviations(Inputs(spark, data_dir).readings())


def dq_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that reported positions outside the service area."""
    return quality.geofence_breaches(Inputs(spark, data_dir).readings())


def dq_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where the odometer value decreases."""
    return quality.odometer_falls(read_fact(spark, data_dir))


def dq_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_RUN_DATE
) -> DataFrame:
    """Check whether the fleet and each vehicle have reported within the last 25 hours."""
    return quality.freshness(read_fact(spark, data_dir), as_of)


def dq_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and flag those with conflicting values."""
    return curation.repeated_readings(read_fact(spark, data_dir))


def dq_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a vehicle missed its reporting interval."""
    return quality.reporting_gaps(read_fact(spark, data_dir))


def dq_dead_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days on which a vehicle reported but one of its sensors had no values."""
    return faults.dead_sensors(read_fact(spark, data_dir))


def dq_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that a vehicle could not have reached from its previous position."""
    return faults.position_jumps(read_fact(spark, data_dir))


def dq_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed vehicle IDs and suggest a likely correction for each."""
    return faults.malformed_ids(Inputs(spark, data_dir).readings())


def stream_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lake-only, topic-only and mismatched readings per day."""
    streamed = parse_valid_readings(Inputs(spark, data_dir).topic().read())
    return quality.reconcile(read_fact(spark, data_dir), streamed)
