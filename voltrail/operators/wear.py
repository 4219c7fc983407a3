"""Battery wear indicators: cycle counts, capacity fade, standstill drain and voltage deviation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofyear,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
    year,
)

from voltrail.functions import clock
from voltrail.functions.battery import (
    HALF_CHARGE_PCT,
    charge_power_kw,
    voltage_residual,
)
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import is_true, round_half_away_from_zero
from voltrail.functions.rules import DEFAULT_THRESHOLDS, SOC_RANGE
from voltrail.operators import registry
from voltrail.operators.readings import drop_null_vehicle_ids, with_finite_measures
from voltrail.operators.timeline import (
    Total,
    deduplicate_timeline,
    deduplicate_readings,
    aggregate_with_neighbour,
)
from voltrail.schemas import READING_KEY

DAYS_PER_YEAR = 365.25

# With less observed charging or driving than this, ratios are dominated by sensor noise.
MIN_SOC_GAIN_PCT = 20.0
MIN_OBSERVED_KM = 20.0

# A larger residual from the nominal voltage curve indicates a sensor fault, not pack wear.
_MAX_RESIDUAL_VOLTS = 50.0
# The reported state of charge (SOC) of a resting pack fluctuates by up to this much.
_SOC_NOISE_PCT = 1.0
# Maximum plausible drain for a parked vehicle, even with the air conditioning on.
_MAX_DRAIN_PCT_PER_HOUR = 3.0


def battery_cycles(
    fact: DataFrame, deep_soc: float = DEFAULT_THRESHOLDS.low_soc
) -> DataFrame:
    """Count each vehicle's equivalent full discharge cycles and SOC drops below ``deep_soc``."""
    soc = col("battery_soc")
    previous_soc = col("previous.battery_soc")
    valid_readings = (
        drop_null_vehicle_ids(fact).filter(_is_valid_soc()).select(*READING_KEY, soc)
    )
    soc_timeline = deduplicate_timeline(valid_readings, ["battery_soc"])
    is_deep_discharge = is_true((soc < deep_soc) & (previous_soc >= deep_soc))
    aggregates = {
        "readings": Total(F.sum, lit(1)),
        "equivalent_cycles": Total(F.sum, _discharge_cycles()),
        "deep_discharges": Total(F.sum, is_deep_discharge.cast("long")),
        "min_soc": Total(F.min, soc),
    }
    return aggregate_with_neighbour(
        soc_timeline, "previous", ["battery_soc"], aggregates
    )


def capacity_estimates(
    fact: DataFrame, records: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Estimate usable capacity from energy charged per SOC gained, and compare to rated capacity."""
    charging_totals = _pack_totals(fact, _charging_aggregates(interval_seconds))
    rated_capacities = registry.get_current_records(records, ["battery_capacity_kwh"])
    return (
        charging_totals.filter(_has_min_soc_gain())
        .join(rated_capacities, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "steps",
            _estimated_kwh().alias("estimated_kwh"),
            col("battery_capacity_kwh").alias("rated_kwh"),
            _capacity_ratio().alias("capacity_ratio"),
        )
    )


def standstill_drain(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute each vehicle's SOC loss per day while parked and not charging.

    A step between readings is ``idle`` if within the reporting interval and ``asleep`` if longer.
    An SOC rise beyond sensor noise, or a drop too fast for a parked vehicle, indicates a sensor
    glitch or an unreported charging session. Such steps count only towards ``rejected_steps``.
    """
    seconds = clock.seconds_between("previous.timestamp", "timestamp")
    hours = seconds / clock.SECONDS_PER_HOUR
    soc_loss = 0.0 - _soc_delta()
    is_parked = (
        (col("odometer") == col("previous.odometer"))
        & (col("speed") == 0)
        & ~(col("charging_status") | col("previous.charging_status"))
    )
    is_plausible = soc_loss.between(
        -_SOC_NOISE_PCT, _SOC_NOISE_PCT + _MAX_DRAIN_PCT_PER_HOUR * hours
    )
    modes = {"idle": seconds <= interval_seconds, "asleep": seconds > interval_seconds}
    aggregates = {
        f"{mode}_{name}": Total(
            F.sum, when(is_parked & is_plausible & in_mode, value).otherwise(0.0)
        )
        for mode, in_mode in modes.items()
        for name, value in {"hours": hours, "loss": soc_loss}.items()
    }
    aggregates["rejected_steps"] = Total(
        F.sum, is_true(is_parked & ~is_plausible).cast("long")
    )
    rates = {
        f"{m}_pct_per_day": 24 * try_divide(f"{m}_loss", f"{m}_hours") for m in modes
    }
    return (
        _pack_totals(fact, aggregates, "speed", "odometer")
        .filter(col("idle_hours") + col("asleep_hours") + col("rejected_steps") > 0)
        .withColumns(rates)
        .drop("idle_loss", "asleep_loss")
    )


def voltage_curves(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares line of voltage against SOC for each vehicle with enough data."""
    centred_soc = col("battery_soc") - HALF_CHARGE_PCT
    can_fit = (count("*") >= min_readings) & (
        F.min("battery_soc") < F.max("battery_soc")
    )
    return (
        drop_null_vehicle_ids(with_finite_measures(readings))
        .filter(_is_valid_soc() & col("battery_voltage").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("readings"),
            when(can_fit, regr_slope("battery_voltage", centred_soc)).alias("slope"),
            when(can_fit, regr_intercept("battery_voltage", centred_soc)).alias(
                "volts_at_half"
            ),
        )
    )


def wear_profiles(
    fact: DataFrame, records: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Compute each reporting vehicle's battery wear profile as of its last reading, in one pass.

    The readings cover only part of a pack's life, so ``lifetime_cycles`` extrapolates the observed
    cycles per kilometre to the full odometer distance. Age assumes a mid-year manufacture date.
    """
    seconds = clock.seconds_between("previous.timestamp", "timestamp")
    is_valid_step = (
        _soc_delta().isNotNull() & (seconds <= interval_seconds) & (col("speed") >= 0)
    )
    residual = when(
        F.abs(voltage_residual()) <= _MAX_RESIDUAL_VOLTS, voltage_residual()
    )
    aggregates = {
        **_charging_aggregates(interval_seconds),
        "cycles": Total(F.sum, when(is_valid_step, _discharge_cycles())),
        "km": Total(
            F.sum, when(is_valid_step, col("speed") * seconds / clock.SECONDS_PER_HOUR)
        ),
        "residuals": Total(F.sum, residual.isNotNull().cast("long")),
        "residual_squares": Total(F.sum, residual * residual),
        "odometer_km": Total(F.max, when(col("odometer") >= 0, col("odometer"))),
        "last_reading": Total(F.max, col("timestamp")),
    }
    current_records = registry.get_current_records(records)
    as_of = clock.utc_date("last_reading")
    age = (
        year(as_of) + dayofyear(as_of) / DAYS_PER_YEAR - (col("manufacture_year") + 0.5)
    )
    cycles_per_km = when(col("km") >= MIN_OBSERVED_KM, col("cycles") / col("km"))
    return (
        _pack_totals(fact, aggregates, "battery_voltage", "speed", "odometer")
        .join(current_records, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "model",
            as_of.alias("as_of"),
            when(age < 0, 0.0).otherwise(age).alias("age_years"),
            (cycles_per_km * col("odometer_km")).alias("lifetime_cycles"),
            sqrt(try_divide("residual_squares", "residuals")).alias("voltage_scatter"),
            _capacity_ratio().alias("capacity_ratio"),
        )
    )


def _pack_totals(
    fact: DataFrame, aggregates: Mapping[str, Total], *extra_columns: str
) -> DataFrame:
    """Aggregate per vehicle over consecutive readings of charge, power and ``extra_columns``."""
    soc = when(_is_valid_soc(), col("battery_soc"))
    readings = deduplicate_readings(fact).withColumn("battery_soc", soc)
    columns = ["battery_soc", "charging_status", "power_consumption", *extra_columns]
    return aggregate_with_neighbour(readings, "previous", columns, aggregates)


def _charging_aggregates(interval_seconds: int) -> dict[str, Total]:
    """Build aggregates over consecutive charging readings that are at most one interval apart."""
    seconds = clock.seconds_between("previous.timestamp", "timestamp")
    is_charging = col("charging_status") & col("previous.charging_status")
    is_valid_step = (
        is_charging
        & _soc_delta().isNotNull()
        & (charge_power_kw() > 0)
        & (seconds <= interval_seconds)
    )
    kwh = charge_power_kw() * seconds / clock.SECONDS_PER_HOUR
    values = {"steps": lit(1), "kwh": kwh, "gain": _soc_delta()}
    return {
        name: Total(F.sum, when(is_valid_step, value)) for name, value in values.items()
    }


def _is_valid_soc() -> Column:
    return col("battery_soc").between(*SOC_RANGE)


def _soc_delta() -> Column:
    return col("battery_soc") - col("previous.battery_soc")


def _discharge_cycles() -> Column:
    return greatest(0.0 - _soc_delta(), lit(0.0)) / 100


def _has_min_soc_gain() -> Column:
    return round_half_away_from_zero(col("gain"), 2) >= MIN_SOC_GAIN_PCT


def _estimated_kwh() -> Column:
    return when(_has_min_soc_gain(), 100 * col("kwh") / col("gain"))


def _capacity_ratio() -> Column:
    rated_kwh = col("battery_capacity_kwh")
    return when(rated_kwh > 0, _estimated_kwh() / rated_kwh)
