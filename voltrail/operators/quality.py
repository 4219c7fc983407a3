"""Data-quality checks. Each returns its findings as a DataFrame and never fails on bad data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    floor,
    get,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from voltrail import schemas
from voltrail.functions import clock, geo
from voltrail.functions.battery import voltage_residual
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import is_true, round_half_away_from_zero, sum_or_zero
from voltrail.functions.rules import plausibility_violations
from voltrail.operators.readings import drop_null_vehicle_ids, with_finite_measures
from voltrail.operators.timeline import Total, aggregate_by_timestamp, with_neighbour

_WORD_BITS = 64


def table_size(fact: DataFrame) -> DataFrame:
    """Return a single row with the table's row count and distinct day count."""
    return fact.agg(
        count("*").alias("row_count"), count_distinct("event_date").alias("day_count")
    )


def bounds(readings: DataFrame) -> DataFrame:
    """Count checked rows, violations and affected vehicles for each plausibility rule."""
    rules = plausibility_violations()
    vehicle_counts = (
        with_finite_measures(readings)
        .groupBy("vehicle_id")
        .agg(
            *[
                count(is_violated).alias(f"checked_{rule}")
                for rule, is_violated in rules.items()
            ],
            *[count_if(is_violated).alias(rule) for rule, is_violated in rules.items()],
        )
    )
    findings = [
        struct(
            lit(rule).alias("rule"),
            sum_or_zero(f"checked_{rule}").alias("checked"),
            sum_or_zero(rule).alias("violations"),
            count(when(col(rule) > 0, col("vehicle_id"))).alias("vehicles"),
        )
        for rule in rules
    ]
    return vehicle_counts.agg(array(*findings).alias("findings")).select(
        inline("findings")
    )


def completeness(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Check that each vehicle-day has a reading in every time bucket.

    Duplicates don't compensate for an empty bucket.
    """
    expected = clock.time_buckets_per_day(interval_seconds)
    # Track filled buckets in 64-bit bitmaps, which unlike distinct values merge before the shuffle.
    bitmask = call_function("shiftleft", lit(1).cast("long"), col("slot") % _WORD_BITS)
    bucket = pmod(
        clock.time_bucket_index("timestamp", interval_seconds), lit(expected)
    ).cast("int")
    status = (
        when(col("filled_slots") < expected, "short")
        .when(col("readings") == expected, "complete")
        .otherwise("excess")
    )
    return (
        drop_null_vehicle_ids(fact)
        .withColumn("slot", bucket)
        .groupBy(*schemas.VEHICLE_DAY, floor(col("slot") / _WORD_BITS))
        .agg(count("*").alias("readings"), bit_or(bitmask).alias("word"))
        .groupBy(schemas.VEHICLE_DAY)
        .agg(
            F.sum("readings").alias("readings"),
            lit(expected).cast("long").alias("expected"),
            F.sum(bit_count("word")).alias("filled_slots"),
        )
        .withColumn("status", status)
    )


def voltage_deviations(readings: DataFrame, tolerance_volts: float = 0.01) -> DataFrame:
    """Report how often and how far each vehicle's voltage deviates from the nominal curve."""
    residual = col("residual")
    return (
        drop_null_vehicle_ids(with_finite_measures(readings))
        .dropna(subset=["battery_soc", "battery_voltage"])
        .withColumn("residual", F.abs(round_half_away_from_zero(voltage_residual(), 3)))
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("checked"),
            count_if(residual > tolerance_volts).alias("violations"),
            F.max(residual).alias("max_abs_residual"),
        )
    )


def geofence_breaches(readings: DataFrame) -> DataFrame:
    """Find vehicles seen outside the service area. Positions without a GPS fix count as outside."""
    is_outside = ~geo.in_service_area()
    return (
        drop_null_vehicle_ids(with_finite_measures(readings))
        .dropna(subset=["latitude", "longitude"])
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("located"),
            count_if(is_outside).alias("outside"),
            count_if(geo.has_no_gps_fix()).alias("no_fix"),
            F.min(when(is_outside, col("timestamp"))).alias("first_outside"),
            F.max(when(is_outside, col("timestamp"))).alias("last_outside"),
        )
        .filter(col("outside") > 0)
    )


def odometer_falls(fact: DataFrame) -> DataFrame:
    """Find timestamps whose minimum odometer is below the maximum at the vehicle's previous one."""
    odometer = col("odometer")
    aggregates = {"odometer": Total(F.min, odometer), "highest": Total(F.max, odometer)}
    timeline = aggregate_by_timestamp(
        drop_null_vehicle_ids(fact).dropna(subset="odometer"), aggregates
    )
    previous_max = col("previous.highest")
    return with_neighbour(
        timeline, "previous", ["timestamp", "highest"], odometer < previous_max
    ).select(
        *schemas.READING_KEY,
        col("previous.timestamp").alias("previous_timestamp"),
        "odometer",
        previous_max.alias("previous_odometer"),
        (previous_max - odometer).alias("drop_km"),
    )


def reporting_gaps(
    fact: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Find gaps between a vehicle's consecutive readings that exceed the reporting interval."""
    timeline = aggregate_by_timestamp(drop_null_vehicle_ids(fact), {})
    gap_seconds = clock.seconds_between("previous.timestamp", "timestamp")
    return with_neighbour(
        timeline, "previous", ["timestamp"], gap_seconds > interval_seconds
    ).select(
        "vehicle_id",
        col("previous.timestamp").alias("gap_start"),
        col("timestamp").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        (ceil(gap_seconds / interval_seconds) - 1).alias("missed_readings"),
    )


def freshness(
    fact: DataFrame, as_of: datetime | None = None, max_age_hours: float = 25.0
) -> DataFrame:
    """Report the age of the latest reading per vehicle and fleet-wide, now or at ``as_of``."""
    cutoff = clock.timestamp_literal(as_of) if as_of else current_timestamp()
    latest = (
        fact.filter(col("timestamp") <= cutoff)
        .groupBy("vehicle_id")
        .agg(F.max("timestamp").alias("last_reading"))
    )
    vehicles = drop_null_vehicle_ids(latest).select(lit("vehicle").alias("scope"), "*")
    fleet = latest.agg(
        lit("fleet").alias("scope"), F.max("last_reading").alias("last_reading")
    )
    age_hours = clock.seconds_between("last_reading", cutoff) / clock.SECONDS_PER_HOUR
    return vehicles.unionByName(fleet, allowMissingColumns=True).withColumns(
        {"age_hours": age_hours, "stale": ~is_true(age_hours <= max_age_hours)}
    )


def reconcile(lake: DataFrame, stream: DataFrame) -> DataFrame:
    """Count reading keys per day that are lake-only, stream-only, matching or mismatched."""

    def with_source_flags(readings: DataFrame, from_lake: bool) -> DataFrame:
        flags = [lit(from_lake).alias("lake"), lit(not from_lake).alias("stream")]
        return drop_null_vehicle_ids(readings).select(*schemas.READING.names, *flags)

    in_lake = col("lake")
    in_stream = col("stream")
    is_match = col("agreed")
    source_aggregates = [
        bool_or(in_lake).alias("lake"),
        bool_or(in_stream).alias("stream"),
    ]
    return (
        with_source_flags(lake, True)
        .union(with_source_flags(stream, False))
        .groupBy(schemas.READING.names)
        .agg(*source_aggregates)
        .groupBy(schemas.READING_KEY)
        .agg(*source_aggregates, bool_or(in_lake & in_stream).alias("agreed"))
        .groupBy(clock.utc_date("timestamp").alias("event_date"))
        .agg(
            count_if(~in_stream).alias("lake_only"),
            count_if(~in_lake).alias("stream_only"),
            count_if(is_match).alias("agreeing"),
            count_if(in_lake & in_stream & ~is_match).alias("differing"),
        )
    )


def detect_schema_drift(
    footers: DataFrame, expected_schema: StructType = schemas.READING
) -> DataFrame:
    """Report the most severe mismatch with ``expected_schema`` for each day in ``Lake.footers``.

    The most severe problem is ``unreadable_file``; the rows of such a file can't be counted either.
    """
    names, types = col("names"), col("types")
    expected_names = lit(expected_schema.names)
    expected_types = lit([field.dataType.simpleString() for field in expected_schema])

    def is_type_mismatch(name: Column, position: Column) -> Column:
        return get(types, array_position(names, name) - 1) != get(
            expected_types, position
        )

    columns_by_problem = {
        "unreadable_file": when(names.isNull(), array(lit(None).cast("string"))),
        "missing_column": array_except(expected_names, names),
        "extra_column": array_except(names, expected_names),
        "wrong_type": F.filter(expected_names, is_type_mismatch),
        "wrong_order": F.filter(
            expected_names, lambda name, position: get(names, position) != name
        ),
    }
    findings = [
        when(
            size(columns) > 0,
            struct(
                lit(rank).alias("rank"),
                lit(problem).alias("problem"),
                array_position(expected_names, columns[0]).alias("position"),
                columns[0].alias("column_name"),
            ),
        )
        for rank, (problem, columns) in enumerate(columns_by_problem.items())
    ]
    return (
        footers.groupBy(col("date").alias("event_date"))
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            F.min(coalesce(*findings)).alias("worst"),
        )
        .select("event_date", "row_count", "worst.problem", "worst.column_name")
    )
