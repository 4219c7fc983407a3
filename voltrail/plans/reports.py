"""Named reports over the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from voltrail.models import anomaly, evaluation
from voltrail.operators import (
    anomalies,
    charging,
    curation,
    energy,
    faults,
    fleet,
    health,
    places,
    presence,
    quality,
    registry,
    sketches,
    temperature,
    trimming,
    wear,
)
from voltrail.plans.scoring import scored_features
from voltrail.sources.tables import Day
from voltrail.sources.warehouse import Warehouse

_READING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "warehouse_check": quality.table_size,
    "abnormal_temperature_vehicles": temperature.abnormal_temperature_vehicles,
    "temperature_distribution": temperature.temperature_distribution,
    "temperature_threshold_sweep": temperature.threshold_sweep,
    "robust_temperature_limits": trimming.robust_temperature_limits,
    "hot_day_streaks": temperature.hot_day_streaks,
    "anomaly_episodes": anomalies.episodes,
    "top_charging_vehicles": charging.top_charging_vehicles,
    "charge_starts": charging.charge_starts,
    "charge_start_soc": charging.charge_start_soc,
    "charge_start_soc_by_vehicle": charging.charge_start_soc_by_vehicle,
    "charging_sessions": charging.charging_sessions,
    "charging_areas": places.charging_areas,
    "state_mix": fleet.state_mix,
    "driving_trips": fleet.driving_trips,
    "resample_five_minutes": fleet.resample,
    "time_weighted_energy": energy.time_weighted_energy,
    "health_trend": health.health_trend,
    "battery_cycles": wear.battery_cycles,
    "standstill_drain": wear.standstill_drain,
    "voltage_curve_fit": wear.voltage_curves,
    "dq_bounds": quality.bounds,
    "dq_completeness": quality.completeness,
    "dq_voltage": quality.voltage_deviations,
    "dq_geofence": quality.geofence_breaches,
    "dq_odometer": quality.odometer_falls,
    "dq_freshness": quality.freshness,
    "dq_repeated_readings": curation.repeated_readings,
    "dq_reporting_gaps": quality.reporting_gaps,
    "dq_dead_sensors": faults.dead_sensors,
    "dq_position_jumps": faults.position_jumps,
    "dq_vehicle_ids": faults.malformed_ids,
}
_DIMENSION_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "top_energy_vehicles": energy.top_energy_vehicles,
    "model_averages": fleet.model_averages,
    "fleet_rollup": fleet.fleet_rollup,
    "charging_load_profile": charging.charging_load_profile,
    "anomaly_reason_rates": anomalies.reason_rates,
}
_REGISTRY_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "efficiency_ranking": energy.efficiency_ranking,
    "remaining_range": energy.remaining_range,
    "battery_capacity_estimate": wear.capacity_estimates,
    "registry_coverage": registry.coverage,
}
_WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "anomaly_model_evaluate": lambda wh: evaluation.evaluate(scored_features(wh)),
    "alert_threshold_curve": lambda wh: evaluation.threshold_curve(scored_features(wh)),
    "class_probabilities": lambda wh: anomaly.class_probabilities(scored_features(wh)),
    "top_risk_days": lambda wh: anomaly.top_risk_days(wh.predictions.read()),
    "online_periods": lambda wh: presence.join_periods(wh.online_periods.read()),
    "active_vehicles_approx": lambda wh: sketches.active_vehicles(
        wh.activity_sketches.read()
    ),
    "running_temperature_percentiles": lambda wh: sketches.running_percentiles(
        wh.temperature_sketches.read()
    ),
}

REPORTS = sorted(
    [*_READING_REPORTS, *_DIMENSION_REPORTS, *_REGISTRY_REPORTS, *_WAREHOUSE_REPORTS]
)


def report(
    name: str, warehouse: Warehouse, first: Day | None = None, last: Day | None = None
) -> DataFrame:
    """Run one of ``REPORTS`` by name. Reports over the fact table accept an optional date range."""
    if name in _WAREHOUSE_REPORTS:
        if first or last:
            raise ValueError(
                f"Report {name} doesn't read the fact table and takes no days"
            )
        return _WAREHOUSE_REPORTS[name](warehouse)
    fact_df = warehouse.fact.read_between(first, last)
    if name in _DIMENSION_REPORTS:
        return _DIMENSION_REPORTS[name](fact_df, warehouse.vehicles.read())
    if name in _REGISTRY_REPORTS:
        return _REGISTRY_REPORTS[name](fact_df, warehouse.registry.read())
    return _READING_REPORTS[name](fact_df)
