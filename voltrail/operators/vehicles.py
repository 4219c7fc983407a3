"""The vehicle dimension of the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltrail import schemas
from voltrail.functions.vehicles import vehicle_attribute, extract_vehicle_number


def vehicle_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per vehicle ID, including null, with attributes derived from its number."""
    return with_attributes(
        fact.select("vehicle_id").distinct(), schemas.VEHICLE_ATTRIBUTES
    )


def with_attributes(
    df: DataFrame, attributes: Sequence[str], dimension: DataFrame | None = None
) -> DataFrame:
    """Add vehicle attributes, ideally to rows already aggregated per vehicle.

    If ``dimension`` is given, this is an inner join. Otherwise the attributes are derived from the
    vehicle ID, which gives the same values as ``vehicle_dimension`` without a join.
    """
    if dimension is not None:
        return df.join(dimension.select("vehicle_id", *attributes), "vehicle_id")
    vehicle_number = extract_vehicle_number("vehicle_id")
    return df.withColumns(
        {name: vehicle_attribute(name, vehicle_number) for name in attributes}
    )
