"""The registry's change feed. Each record is a full vehicle state, valid from ``updated_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from voltrail import schemas
from voltrail.functions.numbers import is_true
from voltrail.operators.distribution import with_running_totals
from voltrail.operators.readings import greatest_per_key, drop_null_vehicle_ids
from voltrail.operators.timeline import deduplicate_timeline, with_neighbour

STATE_COLUMNS = (*schemas.VEHICLE_ATTRIBUTES, "retired")
_PRECEDENCE = ["updated_at", "record_id"]


def get_current_records(
    records: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return each vehicle's latest record, even if retired. Ties use the highest ``record_id``."""
    projected = records.select("vehicle_id", *columns, *_PRECEDENCE)
    return greatest_per_key(projected, ["vehicle_id"], _PRECEDENCE)


def filter_in_service(current_records: DataFrame) -> DataFrame:
    return current_records.filter(~is_true(col("retired"))).drop("retired")


def get_effective_records(
    records: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Deduplicate records by vehicle and ``updated_at``, which is renamed to ``timestamp``."""
    timestamped = _select_with_timestamp(records, columns)
    return greatest_per_key(timestamped, schemas.READING_KEY, ["record_id"]).drop(
        "record_id"
    )


def _select_with_timestamp(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    timestamp = col("updated_at").alias("timestamp")
    return records.select("vehicle_id", timestamp, "record_id", *columns)


def validity_periods(records: DataFrame) -> DataFrame:
    """Build each vehicle's SCD Type 2 history. Unchanged records don't start a new version."""
    states = _select_with_timestamp(records, STATE_COLUMNS).withColumn(
        "retired", is_true(col("retired"))
    )
    has_changed = ~struct(*STATE_COLUMNS).eqNullSafe(col("previous"))
    timeline = deduplicate_timeline(states, ["record_id"])
    changes = with_neighbour(timeline, "previous", STATE_COLUMNS, has_changed).drop(
        "previous"
    )
    periods = with_neighbour(changes, "next", ["timestamp"], lit(True))
    numbered = with_running_totals(
        periods.withColumn("periods", lit(1)),
        order="timestamp",
        counts=["periods"],
        groups=["vehicle_id"],
        band=col("slice"),
    )
    return numbered.select(
        "vehicle_id",
        *STATE_COLUMNS,
        col("timestamp").alias("valid_from"),
        col("next.timestamp").alias("valid_to"),
        (col("periods_below") + 1).cast("int").alias("version"),
    )


def coverage(fact: DataFrame, records: DataFrame) -> DataFrame:
    """Find vehicles that are unregistered, report after retirement, or are active with no data."""
    reading_stats = (
        drop_null_vehicle_ids(fact)
        .groupBy("vehicle_id")
        .agg(count("*").alias("readings"), F.max("timestamp").alias("last_reading"))
    )
    is_retired = is_true(col("retired"))
    finding = (
        when(col("record_id").isNull(), "unregistered")
        .when(
            is_retired & (col("last_reading") > col("updated_at")), "retired_reporting"
        )
        .when(~is_retired & col("readings").isNull(), "silent")
    )
    return (
        reading_stats.join(
            get_current_records(records, ["retired"]), "vehicle_id", "full"
        )
        .select(
            "vehicle_id",
            finding.alias("finding"),
            zeroifnull("readings").alias("readings"),
            "last_reading",
        )
        .dropna(subset="finding")
    )
