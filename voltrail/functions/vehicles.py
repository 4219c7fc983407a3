"""Parse and normalise vehicle IDs, and derive vehicle attributes from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    get,
    lit,
    regexp_extract,
    translate,
    when,
)

from voltrail.schemas import VEHICLE

# The canonical ID format, and a regex matching canonical IDs with up to 18 digits.
ID_FORMAT = "EV-%04d"
ID_PATTERN = r"^EV-(?:[0-9]{4}|[1-9][0-9]{4,17})\z"

# Attribute values, indexed by the vehicle number modulo the length of each list.
ATTRIBUTE_CYCLES = {
    "model": ["Model A", "Model B", "Model C", "Model D"],
    "manufacture_year": [2019, 2020, 2021, 2022, 2023, 2024],
    "battery_capacity_kwh": [40.0, 60.0, 75.0, 90.0],
    "fleet": ["north", "south", "east", "west"],
    "region": ["Maharashtra", "Karnataka", "Tamil Nadu", "Gujarat"],
}


def extract_vehicle_number(vehicle_id: Column | str) -> Column:
    """Extract the ID's trailing ASCII digits as a long; null if there are none or on overflow."""
    return regexp_extract(vehicle_id, r"(?<![0-9])[0-9]++\z", 0).try_cast("long")


def intended_id(vehicle_id: Column | str) -> Column:
    """Return the canonical ID, normalising case, whitespace, full-width digits and zero padding.

    Returns null if the value can't be parsed as a vehicle ID.
    """
    half_width_id = translate(vehicle_id, "０１２３４５６７８９", "0123456789")
    number = regexp_extract(half_width_id, r"(?i)^\s*+EV-([0-9]++)\s*+\z", 1).try_cast(
        "long"
    )
    return when(number.isNotNull(), format_string(ID_FORMAT, number))


def vehicle_attribute(name: str, vehicle_number: Column) -> Column:
    values = ATTRIBUTE_CYCLES[name]
    value = get(lit(values), (vehicle_number % len(values)).cast("int"))
    return value.cast(VEHICLE[name].dataType)
