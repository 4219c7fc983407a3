"""Battery pack calculations: energy flows, nominal voltage and health score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when

from voltrail.functions.clock import SECONDS_PER_HOUR
from voltrail.functions.numbers import round_half_away_from_zero

# A healthy pack reads 400 V at 50% state of charge, plus 0.4 V per additional percentage point.
HALF_CHARGE_PCT = 50.0
VOLTS_AT_HALF_CHARGE = 400.0
VOLTS_PER_PCT = 0.4

# A pack that averages 25 degrees scores 100, and loses two points for each degree above that.
MAX_HEALTH_SCORE = 100.0
IDEAL_TEMPERATURE = 25.0
HEALTH_PENALTY_PER_DEGREE = 2.0


def discharge_power_kw() -> Column:
    """Return the discharge power in kW, or zero if the pack isn't discharging or power is null."""
    return greatest(col("power_consumption"), lit(0.0))


def charge_power_kw() -> Column:
    """Return the charge power in kW, or zero if the pack isn't charging or power is null."""
    return greatest(0.0 - col("power_consumption"), lit(0.0))


def scale_by_interval_hours(total: Column, interval_seconds: int) -> Column:
    """Convert summed kW to kWh, or a count to hours, assuming each reading covers one interval."""
    return total / (SECONDS_PER_HOUR / interval_seconds)


def voltage_residual() -> Column:
    """Return the measured voltage minus the nominal voltage for the reading's state of charge."""
    nominal = (
        VOLTS_AT_HALF_CHARGE + (col("battery_soc") - HALF_CHARGE_PCT) * VOLTS_PER_PCT
    )
    return col("battery_voltage") - nominal


def health_score(mean_temperature: Column) -> Column:
    """Score battery health from mean temperature: floored at 0, uncapped, null for null input."""
    score = MAX_HEALTH_SCORE - HEALTH_PENALTY_PER_DEGREE * (
        mean_temperature - IDEAL_TEMPERATURE
    )
    return when(score < 0, 0.0).otherwise(round_half_away_from_zero(score, 1))
