"""Geospatial column expressions for coordinate validation and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_METRES = 6_371_000.0

# Bounding box of the service area in degrees (inclusive).
SERVICE_LATITUDES = (8.0, 28.0)
SERVICE_LONGITUDES = (72.0, 88.0)

AXES = ("x", "y", "z")


def in_service_area() -> Column:
    latitude = col("latitude")
    longitude = col("longitude")
    return latitude.between(*SERVICE_LATITUDES) & longitude.between(*SERVICE_LONGITUDES)


def has_valid_coordinates() -> Column:
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def has_no_gps_fix() -> Column:
    """Check for (0, 0), which a GPS receiver reports when it has no fix."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def cartesian_position() -> Column:
    """Return the Earth-centred Cartesian position in metres, or null for invalid coordinates.

    These coordinates preserve proximity, even at the poles and across the antimeridian.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_METRES * cos(latitude)
    point = struct(
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (EARTH_RADIUS_METRES * sin(latitude)).alias("z"),
    )
    return when(has_valid_coordinates(), point)


def great_circle_metres(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres between two ``cartesian_position`` points."""
    chord = sqrt(sum((point_a[axis] - point_b[axis]) ** 2 for axis in AXES))
    sine = chord / (2 * EARTH_RADIUS_METRES)
    return 2 * EARTH_RADIUS_METRES * asin(when(sine > 1, 1.0).otherwise(sine))
