"""Rule-based anomaly detection and reporting."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
    window,
)

from voltrail import schemas
from voltrail.functions import rules
from voltrail.functions.clock import utc_date
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits, anomaly_rules
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.operators.timeline import Total, deduplicate_readings, find_runs
from voltrail.operators.vehicles import with_attributes

_WINDOW_LENGTH = "1 hour"
_WINDOW_STEP = "15 minutes"


def with_anomaly_flags(
    readings: DataFrame, limits: Limits = DEFAULT_THRESHOLDS, keep_unknown: bool = False
) -> DataFrame:
    """Add ``is_anomaly``, ``anomaly_reason`` and ``processed_at`` to batch or streaming readings.

    By default, ``is_anomaly`` is never null and normal readings have a null reason.
    ``keep_unknown`` applies the nightly batch semantics: the flag is null when a missing value
    makes the result unknown, and the reason is an empty string when no rule fires.
    """
    conditions = anomaly_rules(limits, keep_unknown)
    is_anomaly = reduce(or_, conditions.values())
    reason = rules.concat_true_condition_names(conditions)
    return readings.withColumns(
        {
            "is_anomaly": is_anomaly,
            "anomaly_reason": reason if keep_unknown else when(is_anomaly, reason),
            "processed_at": current_timestamp(),
        }
    )


def reason_rates(
    fact: DataFrame,
    dimension: DataFrame | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute each rule's anomaly rate per day and model, including rules that never fired."""
    rule_counts = [
        struct(lit(name).alias("reason"), count_if(condition).alias("flagged"))
        for name, condition in anomaly_rules(limits).items()
    ]
    daily_df = (
        drop_null_vehicle_ids(fact)
        .groupBy(schemas.VEHICLE_DAY)
        .agg(count("*").alias("readings"), array(*rule_counts).alias("counts"))
    )
    return (
        with_attributes(daily_df, ["model"], dimension)
        .select("event_date", "model", "readings", inline("counts"))
        .groupBy("event_date", "model", "reason")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("flagged").alias("flagged"),
            count_if(col("flagged") > 0).alias("vehicles"),
        )
        .withColumn("rate", col("flagged") / col("readings"))
    )


def episodes(
    fact: DataFrame, limits: Limits = DEFAULT_THRESHOLDS, max_gap_seconds: int = 900
) -> DataFrame:
    """Group consecutive readings that fire the same rule, so each episode raises one alert."""
    rule_name = col("kind")
    monitored_value = (
        when(rule_name == rules.BATTERY_TEMP_HIGH, col("battery_temperature"))
        .when(rule_name == rules.MOTOR_TEMP_HIGH, col("motor_temperature"))
        .otherwise(col("battery_soc"))
    )
    aggregates = {
        "lowest": Total(F.min, monitored_value),
        "highest": Total(F.max, monitored_value),
    }
    worst_value = when(
        rule_name == rules.LOW_SOC_WHILE_DRIVING, col("lowest")
    ).otherwise(col("highest"))
    return find_runs(
        deduplicate_readings(fact), anomaly_rules(limits), aggregates, max_gap_seconds
    ).select(
        "vehicle_id",
        rule_name.alias("reason"),
        "start_time",
        "end_time",
        "readings",
        worst_value.alias("worst_value"),
    )


def window_counts(
    readings: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count readings and anomalies per vehicle in one-hour windows sliding every 15 minutes."""
    quarter_hour_df = (
        with_anomaly_flags(readings, limits)
        .groupBy("vehicle_id", window("timestamp", _WINDOW_STEP).start.alias("quarter"))
        .agg(
            count("*").alias("messages"),
            count_if("is_anomaly").alias("anomalies"),
            F.max("battery_temperature").alias("max_batt_temp"),
        )
    )
    sliding_window = window("quarter", _WINDOW_LENGTH, _WINDOW_STEP)
    return sum_windows(quarter_hour_df.withColumn("window_start", sliding_window.start))


def sum_windows(counts: DataFrame) -> DataFrame:
    """Merge the ``window_counts`` results of multiple batches."""
    totals_df = counts.groupBy("vehicle_id", "window_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("anomalies").alias("anomalies"),
        F.max("max_batt_temp").alias("max_batt_temp"),
    )
    return totals_df.withColumn("event_date", utc_date("window_start"))
