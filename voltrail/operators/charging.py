"""Charging analytics: session starts, session durations and load profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_utc_timestamp,
    lit,
    nullif,
    when,
    zeroifnull,
)

from voltrail import schemas
from voltrail.functions import clock
from voltrail.functions.battery import charge_power_kw, scale_by_interval_hours
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import is_true, round_half_away_from_zero
from voltrail.functions.rules import (
    DEFAULT_THRESHOLDS,
    LOW_SOC_WHILE_DRIVING,
    Limits,
    anomaly_rules,
    is_charging,
)
from voltrail.operators import timeline
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.timeline import Total
from voltrail.operators.vehicles import with_attributes

FLEET_TIME_ZONE = "Asia/Kolkata"
FOLLOWUP_SECONDS = 3_600


def top_charging_vehicles(
    fact: DataFrame, limit: int = 5, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Return the top vehicles by energy charged, net of consumption while plugged in."""
    charging_intervals = count_if("charging_status")
    net_charge_kw = F.sum(when(is_charging(), -col("power_consumption")).otherwise(0.0))
    return (
        fact.groupBy("vehicle_id")
        .agg(
            charging_intervals.alias("charging_intervals"),
            round_half_away_from_zero(
                scale_by_interval_hours(charging_intervals, interval_seconds), 2
            ).alias("charging_hours"),
            round_half_away_from_zero(
                scale_by_interval_hours(net_charge_kw, interval_seconds), 2
            ).alias("energy_charged_kwh"),
        )
        .orderBy(desc("energy_charged_kwh"), "vehicle_id")
        .limit(limit)
    )


def charge_starts(fact: DataFrame) -> DataFrame:
    """Return charging readings whose previous reading is missing or not charging.

    Timestamp ties are ordered with non-charging readings first, then charging readings by ascending
    state of charge, nulls first. The result is therefore unaffected by duplicates and row order.
    """
    null_sentinel = -math.inf
    charging_soc = when(is_charging(), coalesce("battery_soc", lit(null_sentinel)))
    aggregates = {
        "begins_charging": Total(F.min, is_charging()),
        "ends_charging": Total(F.max, is_charging()),
        "charge": Total(F.min, charging_soc),
    }
    per_timestamp_df = timeline.aggregate_by_timestamp(fact, aggregates)
    is_continuation = col("begins_charging") & is_true(col("previous.ends_charging"))
    is_start = col("ends_charging") & ~is_continuation
    starts_df = timeline.with_neighbour(
        per_timestamp_df, "previous", ["ends_charging"], is_start
    )
    soc = nullif("charge", lit(null_sentinel))
    return starts_df.select(*schemas.READING_KEY, soc.alias("battery_soc"))


def find_charge_starts(timeline_df: DataFrame) -> DataFrame:
    """Return the full rows of ``timeline_df`` that start a charging session."""
    is_start = is_charging() & ~is_true(col("previous.charging_status"))
    return timeline.with_neighbour(
        timeline_df, "previous", ["charging_status"], is_start
    )


def charge_start_soc(fact: DataFrame) -> DataFrame:
    """Summarise the fleet's session count and starting state of charge in a single row."""
    return charge_starts(fact).agg(
        count("*").alias("charging_sessions"),
        round_half_away_from_zero(avg("battery_soc"), 2).alias(
            "avg_soc_at_charge_start"
        ),
        round_half_away_from_zero(F.min("battery_soc"), 2).alias(
            "min_soc_at_charge_start"
        ),
        round_half_away_from_zero(F.max("battery_soc"), 2).alias(
            "max_soc_at_charge_start"
        ),
    )


def charge_start_soc_by_vehicle(fact: DataFrame) -> DataFrame:
    """Return each vehicle's session count and mean starting state of charge, lowest mean first."""
    return (
        charge_starts(fact)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("sessions"),
            round_half_away_from_zero(avg("battery_soc"), 2).alias("avg_soc_at_start"),
        )
        .orderBy("avg_soc_at_start", "vehicle_id")
    )


def charging_sessions(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Group readings into charging sessions.

    Only a non-charging reading ends a session; date boundaries and reporting gaps do not.
    """
    aggregates = {
        "start_soc": Total(timeline.earliest, col("battery_soc")),
        "end_soc": Total(timeline.latest, col("battery_soc")),
        "intake_kw": Total(F.sum, zeroifnull(-col("power_consumption"))),
        "max_batt_temp": Total(F.max, col("battery_temperature")),
    }
    sessions_df = timeline.find_runs(
        timeline.deduplicate_readings(fact), {"session": is_charging()}, aggregates
    )
    return sessions_df.select(
        "vehicle_id",
        "start_time",
        "end_time",
        "readings",
        "start_soc",
        "end_soc",
        scale_by_interval_hours(col("intake_kw"), interval_seconds).alias(
            "energy_charged_kwh"
        ),
        "max_batt_temp",
    )


def charging_load_profile(
    fact: DataFrame,
    dimension: DataFrame | None = None,
    zone: str = FLEET_TIME_ZONE,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Compute the peak concurrent charging load per region and local hour.

    Power is averaged per vehicle and time slot, so frequent reporting does not inflate the load.
    """
    loads_df = (
        drop_null_vehicle_ids(fact)
        .filter(col("charging_status") & (col("power_consumption") < 0))
        .groupBy(
            "vehicle_id",
            clock.time_bucket_start("timestamp", interval_seconds).alias("slot"),
        )
        .agg(avg(charge_power_kw()).alias("kw"))
    )
    local_ts = from_utc_timestamp("slot", zone)
    local_time_cols = {
        "local_date": clock.utc_date(local_ts),
        "local_hour": clock.utc_hour(local_ts),
    }
    hour_key = ["region", *local_time_cols]
    # Aggregate each hour by slot (for peaks) and by vehicle (for the distinct count) in one pass.
    grouped_df = (
        with_attributes(loads_df, ["region"], dimension)
        .withColumns(local_time_cols)
        .groupingSets(
            [[*hour_key, "slot"], [*hour_key, "vehicle_id"]],
            *hour_key,
            "slot",
            "vehicle_id",
        )
        .agg(count("*").alias("loads"), F.sum("kw").alias("kw"))
    )
    is_slot_total = col("slot").isNotNull()
    return grouped_df.groupBy(*hour_key).agg(
        count("vehicle_id").alias("vehicles"),
        F.max(when(is_slot_total, col("loads"))).alias("peak_vehicles"),
        F.max(when(is_slot_total, col("kw"))).alias("peak_kw"),
        scale_by_interval_hours(
            F.sum(when(is_slot_total, col("kw"))), interval_seconds
        ).alias("energy_kwh"),
    )


def filter_charge_events(
    readings: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the low-charge warnings and charging readings required by ``followups``."""
    events_df = readings.filter(
        anomaly_rules(limits)[LOW_SOC_WHILE_DRIVING] | is_charging()
    )
    return events_df.select(schemas.CHARGE_EVENT.names)


def followups(
    events_df: DataFrame, within_seconds: int = FOLLOWUP_SECONDS
) -> DataFrame:
    """Match each warning to the next charging reading, if it is at most ``within_seconds`` later.

    The match comes from the warning's own time slice, falling back to the earliest charging
    reading in any later slice.
    """
    aggregates = {
        "plugged_at": Total(F.min, when(is_charging(), col("timestamp"))),
        "battery_soc": Total(F.min, when(~is_charging(), col("battery_soc"))),
    }
    per_timestamp_df = timeline.aggregate_by_timestamp(events_df, aggregates)

    def get_next_charge_time(order_col: str, *partition_cols: str) -> Column:
        descending_window = Window.partitionBy("vehicle_id", *partition_cols).orderBy(
            desc(order_col)
        )
        return F.min("plugged_at").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    later_slices_df = (
        per_timestamp_df.groupBy("vehicle_id", "slice")
        .agg(F.min("plugged_at").alias("plugged_at"))
        .select(
            "vehicle_id", "slice", get_next_charge_time("slice").alias("in_later_slice")
        )
    )
    next_charge_time = coalesce("in_own_slice", "in_later_slice")
    is_within_limit = (
        clock.seconds_between("timestamp", next_charge_time) <= within_seconds
    )
    return (
        per_timestamp_df.withColumn(
            "in_own_slice", get_next_charge_time("timestamp", "slice")
        )
        .dropna(subset="battery_soc")
        .join(later_slices_df, ["vehicle_id", "slice"])
        .select(
            "vehicle_id",
            col("timestamp").alias("warned_at"),
            "battery_soc",
            when(is_within_limit, next_charge_time).alias("charging_at"),
        )
    )
