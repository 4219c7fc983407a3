"""Charging locations: usage of known stations and connected charging areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    sequence,
    struct,
    when,
)

from voltrail import schemas
from voltrail.functions import geo
from voltrail.operators.charging import find_charge_starts
from voltrail.operators.components import find_connected_components
from voltrail.operators.timeline import deduplicate_readings
from voltrail.session import truncate_lineage

CELLS_PER_DEGREE = 100

# Cell id = row * stride + column.
_GRID_ROW_STRIDE = 10_000
_LOWER_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_ROW_STRIDE - 1,
    _GRID_ROW_STRIDE,
    _GRID_ROW_STRIDE + 1,
]


def station_usage(
    fact: DataFrame, stations: DataFrame, radius_metres: float = 200.0
) -> DataFrame:
    """Aggregate charge starts by nearest station within the radius, or a null station if none."""
    charge_starts = find_charge_starts(deduplicate_readings(fact))
    indexed_starts = charge_starts.withColumn(
        "point", geo.cartesian_position()
    ).withColumns(
        {axis: _grid_index(col("point")[axis], radius_metres) for axis in geo.AXES}
    )
    distance_metres = geo.great_circle_metres(col("point"), col("site"))
    candidate = when(
        distance_metres <= radius_metres, struct(distance_metres, "station_id")
    )
    usage = (
        indexed_starts.join(
            _explode_to_grid_cells(stations, radius_metres), list(geo.AXES), "left"
        )
        .groupBy(*schemas.READING_KEY, "battery_soc")
        .agg(F.min(candidate)["station_id"].alias("station_id"))
        .groupBy("station_id")
        .agg(
            count("*").alias("sessions"),
            count_distinct("vehicle_id").alias("vehicles"),
            avg("battery_soc").alias("avg_soc_at_start"),
        )
    )
    joined = stations.select("station_id", "station_name").join(
        usage, "station_id", "full"
    )
    return joined.fillna(0, ["sessions", "vehicles"])


def _explode_to_grid_cells(stations: DataFrame, radius_metres: float) -> DataFrame:
    """Explode each site into the 3D grid cells, usually eight, that cover its radius.

    This turns the proximity search into an equi-join. Stations with identical coordinates are
    deduplicated into one site, keeping the lowest id.
    """
    sites = (
        stations.filter(geo.has_valid_coordinates())
        .groupBy(geo.cartesian_position().alias("site"))
        .agg(F.min("station_id").alias("station_id"))
    )
    for axis in geo.AXES:
        centre = col("site")[axis]
        bounds = [
            _grid_index(centre + sign * radius_metres, radius_metres)
            for sign in (-1, 1)
        ]
        sites = sites.withColumn(axis, explode(sequence(*bounds)))
    return sites


def _grid_index(coordinate: Column, radius_metres: float) -> Column:
    return floor(coordinate / (2 * radius_metres))


def charging_areas(readings: DataFrame) -> DataFrame:
    """Return the grid cells in which vehicles charge, each with its charging area.

    An area is a connected component of adjacent cells, identified by its smallest cell id.
    """
    row, column = (
        floor(col(name) * CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    visits = truncate_lineage(
        readings.filter(col("charging_status") & geo.in_service_area())
        .groupBy((row * _GRID_ROW_STRIDE + column).alias("node"), "vehicle_id")
        .agg(count("*").alias("readings"))
    )
    cells = visits.groupBy("node").agg(F.sum("readings").alias("readings"))
    neighbours = array(*[col("node") - offset for offset in _LOWER_NEIGHBOUR_OFFSETS])
    edges = cells.select("node", explode(neighbours).alias("target")).join(
        cells.select(col("node").alias("target")), "target", "semi"
    )
    components = find_connected_components(edges)

    def with_area(df: DataFrame) -> DataFrame:
        return df.join(components, "node", "left").withColumn(
            "area_id", coalesce("target", "node")
        )

    areas = (
        with_area(visits)
        .groupBy("area_id")
        .agg(
            count_distinct("node").alias("area_cells"),
            count_distinct("vehicle_id").alias("area_vehicles"),
        )
    )
    return (
        with_area(cells)
        .join(areas, "area_id")
        .select(
            floor(col("node") / _GRID_ROW_STRIDE).cast("int").alias("cell_y"),
            (col("node") % _GRID_ROW_STRIDE).cast("int").alias("cell_x"),
            "readings",
            *areas.columns,
        )
    )
