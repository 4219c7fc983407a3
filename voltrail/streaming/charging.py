"""Streaming jobs for charging events, whose results can be invalidated by late readings.

Each job logs the columns it needs, deduplicated within the micro-batch. It then reruns the batch
operator on the affected vehicle-hours and overwrites only their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    inline,
    lag,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from voltrail import schemas
from voltrail.functions.clock import hourly_partition_columns, add_seconds
from voltrail.functions.numbers import is_true
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.operators import charging
from voltrail.operators.readings import greatest_per_key
from voltrail.operators.timeline import deduplicate_timeline
from voltrail.schemas import READING_KEY, VEHICLE_DAY, VEHICLE_HOUR
from voltrail.session import run_concurrently, written
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming.subscription import Subscription


def start_charge_starts(
    subscription: Subscription, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain charging session starts, using the highest message id per vehicle and timestamp.

    Alongside the reading log, state tables hold each vehicle's reporting days and its last reading
    per hour. They locate the adjacent hours with data across any gap without scanning other days.
    """
    reading_log = subscription.state(
        "readings", schemas.PLUG_READING, **warehouse.hourly
    )
    last_readings = subscription.state(
        "closing_readings", schemas.PLUG_READING, **warehouse.bucketed
    )
    calendar = subscription.state(
        "calendar", schemas.CALENDAR, None, **warehouse.bucketed
    )

    def merge_last_readings(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return greatest_per_key(
            existing.unionByName(updates), VEHICLE_HOUR, ["timestamp", "message_id"]
        )

    def merge_reporting_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
        days = updates.union(existing.select("vehicle_id", explode("days")))
        return days.groupBy("vehicle_id").agg(collect_set("event_date").alias("days"))

    def recompute_charge_starts(affected: DataFrame) -> None:
        hours = affected.select(VEHICLE_HOUR)
        previous_readings = affected.dropna(subset="lead_in").select("lead_in.*")
        with written(
            reading_log.read_matching(hours).unionByName(previous_readings)
        ) as history:
            starts = charging.find_charge_starts(
                deduplicate_timeline(history, ["message_id"])
            )
            warehouse.charge_starts.replace_groups(
                hours, starts.join(hours, VEHICLE_HOUR, "semi")
            )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with written(greatest_per_key(batch, READING_KEY, ["message_id"])) as readings:
            days = readings.select(VEHICLE_DAY).distinct()
            run_concurrently(
                batch.sparkSession,
                lambda: reading_log.append(readings, load_id),
                lambda: last_readings.merge(readings, merge_last_readings, load_id),
                lambda: calendar.merge(days, merge_reporting_days, load_id),
            )
            scan_days = _with_adjacent_days(
                days, calendar.read_matching(days.select("vehicle_id"))
            )
            batch_hours = readings.select(VEHICLE_HOUR).distinct()
            with written(
                _get_affected_hours(last_readings.read_matching(scan_days), batch_hours)
            ) as affected:
                recompute_charge_starts(affected)

    return subscription.start(
        subscription.readings(*reading_log.schema.names), process_batch
    )


def _with_adjacent_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each vehicle-day along with the vehicle's previous and next reporting days."""
    day = col("event_date")
    previous_day = array_max(F.filter("days", lambda other: other < day))
    next_day = array_min(F.filter("days", lambda other: other > day))
    event_date = explode(array_compact(array(previous_day, day, next_day))).alias(
        "event_date"
    )
    return days.join(calendar, "vehicle_id").select("vehicle_id", event_date)


def _get_affected_hours(last_readings: DataFrame, batch_hours: DataFrame) -> DataFrame:
    """Return the batch's vehicle-hours and, for each, the next hour that has readings.

    ``lead_in`` is the last reading before the hour, the only history needed to detect its starts.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("timestamp")
    return (
        last_readings.join(
            batch_hours.withColumn("touched", lit(True)), VEHICLE_HOUR, "left"
        )
        .withColumn("lead_in", lag(struct(*last_readings.columns)).over(vehicle_window))
        .withColumn(
            "questioned", is_true(col("touched") | lag("touched").over(vehicle_window))
        )
        .filter("questioned")
        .select(*VEHICLE_HOUR, "lead_in")
    )


def start_low_charge_followup(
    subscription: Subscription,
    warehouse: Warehouse,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Track when the vehicle was next charging within an hour of each low-charge warning."""
    event_log = subscription.state(
        "events", schemas.LOGGED_CHARGE_EVENT, **warehouse.hourly
    )
    horizon = charging.FOLLOWUP_SECONDS

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with written(batch.distinct()) as updates:
            event_log.append(updates, load_id)
            with written(
                event_log.read_matching(
                    _get_hours_at_offsets(updates, -horizon, 0, horizon)
                )
            ) as events:
                followups = charging.followups(events).withColumns(
                    hourly_partition_columns("warned_at")
                )
                hours = _get_hours_at_offsets(updates, -horizon, 0)
                warehouse.followups.replace_groups(
                    hours, followups.join(hours, VEHICLE_HOUR, "semi")
                )

    events = charging.filter_charge_events(
        subscription.readings(*event_log.schema.names, "speed"), limits
    )
    return subscription.start(
        events.withColumns(hourly_partition_columns("timestamp")), process_batch
    )


def _get_hours_at_offsets(events: DataFrame, *offsets: int) -> DataFrame:
    """Return the distinct vehicle-hours at the given ``offsets``, in seconds, from each event."""

    def hour_at_offset(offset: int) -> Column:
        partition_columns = hourly_partition_columns(add_seconds("timestamp", offset))
        return struct(
            *[column.alias(name) for name, column in partition_columns.items()]
        )

    return events.select(
        "vehicle_id", inline(array(*map(hour_at_offset, offsets)))
    ).distinct()
