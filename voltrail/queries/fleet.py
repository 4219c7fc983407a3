"""Queries for fleet driving, charging, energy consumption and the vehicle registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltrail.models.segments import with_segments
from voltrail.operators import charging, energy, fleet, places, registry, sketches
from voltrail.plans.summaries import refresh_activity_sketches
from voltrail.plans.warehouse import load_registry, refresh_registry_history
from voltrail.queries.workspace import empty_warehouse, split_into_batches, read_fact
from voltrail.sources.inputs import Inputs


def top_energy_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vehicles by energy consumption, with their models."""
    return energy.top_energy_vehicles(read_fact(spark, data_dir))


def time_weighted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per vehicle-day using both actual and nominal reading intervals."""
    return energy.time_weighted_energy(read_fact(spark, data_dir))


def efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by energy per 100 km within their registered model."""
    return energy.efficiency_ranking(
        read_fact(spark, data_dir), Inputs(spark, data_dir).registry()
    )


def remaining_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's remaining range from its latest state of charge."""
    return energy.remaining_range(
        read_fact(spark, data_dir), Inputs(spark, data_dir).registry()
    )


def fleet_energy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy per fleet, using the vehicle's fleet assignment as of each reading."""
    return energy.fleet_energy_as_of(
        read_fact(spark, data_dir), Inputs(spark, data_dir).registry()
    )


def model_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean state of charge, battery temperature and voltage per vehicle model."""
    return fleet.model_averages(read_fact(spark, data_dir))


def state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily shares of charging, driving and idle readings."""
    return fleet.state_mix(read_fact(spark, data_dir))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vehicle counts, energy and charging time by day, model and manufacture year."""
    return fleet.fleet_rollup(read_fact(spark, data_dir))


def driving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its distance, top speed and energy."""
    return fleet.driving_trips(read_fact(spark, data_dir))


def resample_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to five-minute intervals, filling short gaps."""
    return fleet.resample(read_fact(spark, data_dir))


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four segments by speed, battery temperature and charging time."""
    return with_segments(fleet.usage_profiles(read_fact(spark, data_dir)))


def active_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week vehicle counts per one-degree cell from stored sketches."""
    warehouse = empty_warehouse(spark)
    refresh_activity_sketches(read_fact(spark, data_dir), warehouse)
    return sketches.active_vehicles(warehouse.activity_sketches.read())


def top_charging_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vehicles by energy charged, with their time plugged in."""
    return charging.top_charging_vehicles(read_fact(spark, data_dir))


def charge_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that start a charging session."""
    return charging.charge_starts(read_fact(spark, data_dir))


def charge_start_soc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet's charging session count and starting state of charge."""
    return charging.charge_start_soc(read_fact(spark, data_dir))


def charge_start_soc_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's charging session count and mean starting state of charge."""
    return charging.charge_start_soc_by_vehicle(read_fact(spark, data_dir))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charging session's time span, charge levels, energy and peak temperature."""
    return charging.charging_sessions(read_fact(spark, data_dir))


def charging_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak charging load by region and local hour."""
    return charging.charging_load_profile(read_fact(spark, data_dir))


def station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sessions started at each known station and those not matched to a station."""
    return places.station_usage(
        read_fact(spark, data_dir), Inputs(spark, data_dir).stations()
    )


def charging_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells with charging activity into connected areas."""
    return places.charging_areas(Inputs(spark, data_dir).readings())


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-service vehicles after merging the registry change feed in two batches."""
    warehouse = empty_warehouse(spark)
    for batch_df in split_into_batches(Inputs(spark, data_dir).registry(), "record_id"):
        load_registry(batch_df, warehouse)
    return registry.filter_in_service(warehouse.registry.read())


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each vehicle's registered attributes (SCD Type 2)."""
    warehouse = empty_warehouse(spark)
    refresh_registry_history(Inputs(spark, data_dir).registry(), warehouse)
    return warehouse.registry_history.read()


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that are unregistered, report after retirement, or never report."""
    return registry.coverage(
        read_fact(spark, data_dir), Inputs(spark, data_dir).registry()
    )
