"""Row-level rules for readings: operating state, anomalies and physical plausibility."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from voltrail.functions.numbers import is_true

BATTERY_TEMP_HIGH = "battery_temp_high"
MOTOR_TEMP_HIGH = "motor_temp_high"
LOW_SOC_WHILE_DRIVING = "low_soc_while_driving"

# Columns read by the anomaly rules.
RULE_INPUT_COLUMNS = [
    "battery_soc",
    "battery_temperature",
    "motor_temperature",
    "speed",
    "charging_status",
]

# Valid ranges for a working sensor (inclusive).
SOC_RANGE = (0.0, 100.0)
BATTERY_TEMPERATURE_RANGE = (-40.0, 120.0)


@dataclass(frozen=True)
class Limits:
    """Anomaly thresholds in degrees Celsius and percent. Values equal to one aren't flagged."""

    battery_temperature: float = 38.0
    motor_temperature: float = 70.0
    low_soc: float = 15.0


DEFAULT_THRESHOLDS = Limits()


def is_charging() -> Column:
    return is_true(col("charging_status"))


def is_driving() -> Column:
    return is_true(col("speed") > 0) & ~is_charging()


def operating_state() -> Column:
    return (
        when(is_charging(), "CHARGING").when(is_driving(), "DRIVING").otherwise("IDLE")
    )


def anomaly_rules(
    limits: Limits = DEFAULT_THRESHOLDS, keep_unknown: bool = False
) -> dict[str, Column]:
    """Return each anomaly rule's condition, keyed by name in reporting order.

    Streaming alerts need a non-null result, so by default a null measurement triggers no rule and
    a null charging flag means not charging. With ``keep_unknown``, a rule evaluates to null if its
    outcome depends on a null input.
    """
    not_charging = ~col("charging_status") if keep_unknown else ~is_charging()
    rules = {
        BATTERY_TEMP_HIGH: col("battery_temperature") > limits.battery_temperature,
        MOTOR_TEMP_HIGH: col("motor_temperature") > limits.motor_temperature,
        LOW_SOC_WHILE_DRIVING: (col("battery_soc") < limits.low_soc)
        & (col("speed") > 0)
        & not_charging,
    }
    return (
        rules
        if keep_unknown
        else {name: is_true(condition) for name, condition in rules.items()}
    )


def plausibility_violations() -> dict[str, Column]:
    """Return a violation flag per plausibility rule; null if it doesn't apply or input is null."""
    return {
        "soc_range": ~col("battery_soc").between(*SOC_RANGE),
        "speed_nonnegative": col("speed") < 0,
        "odometer_nonnegative": col("odometer") < 0,
        "battery_temp_range": ~col("battery_temperature").between(
            *BATTERY_TEMPERATURE_RANGE
        ),
        "charging_power": when(is_charging(), col("power_consumption") > 0),
    }


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
