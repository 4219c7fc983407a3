"""Energy consumption by vehicle, model and fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from voltrail import schemas
from voltrail.functions.battery import (
    charge_power_kw,
    discharge_power_kw,
    scale_by_interval_hours,
)
from voltrail.functions.clock import SECONDS_PER_HOUR, INTERVAL_SECONDS, seconds_between
from voltrail.functions.numbers import is_true, round_half_away_from_zero
from voltrail.functions.rules import SOC_RANGE, is_driving
from voltrail.operators import registry, totals
from voltrail.operators.distribution import with_running_totals
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.timeline import (
    Total,
    deduplicate_readings,
    aggregate_with_neighbour,
    sums_as_of,
)
from voltrail.operators.vehicles import with_attributes
from voltrail.session import truncate_lineage


def top_energy_vehicles(
    fact: DataFrame,
    dimension: DataFrame | None = None,
    limit: int = 5,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Return the top vehicles by gross energy use, ignoring charging and regenerative braking."""
    vehicle_totals_df = totals.summarise(drop_null_vehicle_ids(fact), ["vehicle_id"])
    energy_kwh = round_half_away_from_zero(
        totals.energy_kwh_or_null(interval_seconds), 2
    ).alias("energy_kwh")
    return (
        with_attributes(vehicle_totals_df, ["model"], dimension)
        .select("vehicle_id", "model", energy_kwh)
        .orderBy(desc("energy_kwh"), "vehicle_id")
        .limit(limit)
    )


def time_weighted_energy(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute time-weighted daily energy, plus a nominal value that assumes fixed intervals.

    A reading lasts until the next one, capped at one interval so that reporting gaps add no energy.
    """
    seconds_to_next = seconds_between("timestamp", "next.timestamp")
    duration_hours = least(seconds_to_next, lit(interval_seconds)) / SECONDS_PER_HOUR
    aggregates = {
        "covered_hours": Total(F.sum, duration_hours),
        "energy_kwh": Total(F.sum, discharge_power_kw() * duration_hours),
        "charged_kwh": Total(F.sum, charge_power_kw() * duration_hours),
        "nominal_energy_kwh": Total(
            F.sum, discharge_power_kw() * (interval_seconds / SECONDS_PER_HOUR)
        ),
    }
    return aggregate_with_neighbour(
        deduplicate_readings(fact),
        "next",
        ["power_consumption"],
        aggregates,
        daily=True,
    )


def efficiency_ranking(
    fact: DataFrame, records: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Rank vehicles within their registered model by kWh per 100 km driven, highest first."""
    driving_df = drop_null_vehicle_ids(fact).filter(
        is_driving() & col("power_consumption").isNotNull()
    )
    usage_df = driving_df.groupBy("vehicle_id").agg(
        scale_by_interval_hours(F.sum("speed"), interval_seconds).alias("distance_km"),
        scale_by_interval_hours(F.sum(discharge_power_kw()), interval_seconds).alias(
            "energy_kwh"
        ),
    )
    models_df = registry.get_current_records(records, ["model"])
    kwh_per_100km = round_half_away_from_zero(
        try_divide(100 * col("energy_kwh"), "distance_km"), 2
    )
    vehicles_df = truncate_lineage(
        usage_df.join(models_df, "vehicle_id", "left").select(
            "vehicle_id",
            "model",
            "distance_km",
            "energy_kwh",
            kwh_per_100km.alias("kwh_per_100km"),
        )
    )
    counts_df = vehicles_df.groupBy("model", "kwh_per_100km").count()
    count_above = col("count_total") - col("count_below") - col("count")
    join_key = struct("model", "kwh_per_100km").alias("place")
    ranks_df = with_running_totals(
        counts_df, "kwh_per_100km", ["count"], ["model"]
    ).select(join_key, (count_above + 1).alias("model_rank"))
    return vehicles_df.select("*", join_key).join(ranks_df, "place").drop("place")


def remaining_range(fact: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate each vehicle's range from its latest state of charge and historical consumption.

    The range is null if the vehicle has no rated capacity in the registry or no driving history.
    """
    soc_reading = when(
        col("battery_soc").between(*SOC_RANGE), struct("timestamp", "battery_soc")
    )
    is_driving_sample = is_driving() & isnotnull("power_consumption")
    kwh_per_km = try_divide(
        *[
            F.sum(when(is_driving_sample, x))
            for x in (discharge_power_kw(), col("speed"))
        ]
    )
    capacity = col("battery_capacity_kwh")
    stored_kwh = when(capacity > 0, capacity * col("last.battery_soc") / 100)
    return (
        drop_null_vehicle_ids(fact)
        .groupBy("vehicle_id")
        .agg(F.max(soc_reading).alias("last"), kwh_per_km.alias("kwh_per_km"))
        .dropna(subset="last")
        .join(
            registry.get_current_records(records, ["battery_capacity_kwh"]),
            "vehicle_id",
            "left",
        )
        .select(
            "vehicle_id",
            "last.*",
            stored_kwh.alias("stored_kwh"),
            "kwh_per_km",
            try_divide(stored_kwh, "kwh_per_km").alias("range_km"),
        )
    )


def fleet_energy_as_of(
    fact: DataFrame, records: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Sum daily energy by the vehicle's fleet as of each reading (null fleet if unassigned)."""
    power_df = drop_null_vehicle_ids(fact).select(
        *schemas.READING_KEY,
        lit(1).alias("readings"),
        discharge_power_kw().alias("drawn_kw"),
        charge_power_kw().alias("charged_kw"),
    )
    fleet_assignments_df = registry.get_effective_records(
        records, ["fleet", "retired"]
    ).select(
        *schemas.READING_KEY,
        when(~is_true(col("retired")), col("fleet")).alias("fleet"),
    )
    return (
        sums_as_of(power_df, fleet_assignments_df)
        .groupBy("event_date", col("state.fleet").alias("fleet"))
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            scale_by_interval_hours(F.sum("drawn_kw"), interval_seconds).alias(
                "energy_kwh"
            ),
            scale_by_interval_hours(F.sum("charged_kw"), interval_seconds).alias(
                "charged_kwh"
            ),
        )
    )
