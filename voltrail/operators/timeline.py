"""Skew-resistant window operations over each vehicle's time-ordered readings.

A window partitioned only by vehicle would send a high-volume vehicle's entire history to one task.
These operators run in two stages instead. The first splits the history into time slices and
processes them independently. The second merges only the slice boundaries per vehicle, to resolve
values that depend on an adjacent slice. Results don't depend on where the boundaries fall.

A *timeline* has ``vehicle_id``, ``timestamp`` and ``slice``, and one row per vehicle and timestamp.
Building one shuffles the readings once, by vehicle and slice, so the first stage needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from voltrail import schemas
from voltrail.functions import clock
from voltrail.functions.numbers import is_true
from voltrail.operators.readings import greatest_per_key, drop_null_vehicle_ids
from voltrail.operators.slices import INSTANT_KEY, with_time_slice
from voltrail.schemas import READING_KEY, VEHICLE_DAY

Side = Literal["previous", "next"]


class Total(NamedTuple):
    """An expression and an aggregate function that can merge its partial results, e.g. sum or max."""

    gather: Callable[[Column], Column]
    value: Column


def earliest(value: Column) -> Column:
    """Aggregate a run to its earliest value, even if it is null."""
    return min_by(value, "timestamp")


def latest(value: Column) -> Column:
    return max_by(value, "timestamp")


def earliest_known(value: Column) -> Column:
    """Aggregate a run to its earliest non-null value."""
    return min_by(value, when(value.isNotNull(), col("timestamp")))


def latest_known(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), col("timestamp")))


def deduplicate_readings(fact: DataFrame) -> DataFrame:
    """Keep one whole reading per non-null vehicle ID and timestamp.

    Conflicts resolve to the greatest row, comparing columns in schema order. This tie-break is
    arbitrary but deterministic.
    """
    return deduplicate_timeline(
        drop_null_vehicle_ids(fact).select(schemas.READING.names),
        schemas.READING_VALUES,
    )


def deduplicate_timeline(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per vehicle and timestamp, sorted by ``order_by`` with nulls first."""
    sliced = with_time_slice(
        df, lambda skewed: greatest_per_key(skewed, INSTANT_KEY, order_by)
    )
    return _keep_last_per_timestamp(sliced, order_by, {})


def aggregate_by_timestamp(df: DataFrame, aggregates: Mapping[str, Total]) -> DataFrame:
    """Compute ``aggregates`` per vehicle and timestamp."""
    projected = df.select(
        *READING_KEY, *[agg.value.alias(name) for name, agg in aggregates.items()]
    )

    def pre_aggregate(skewed: DataFrame) -> DataFrame:
        return (
            skewed.groupBy(INSTANT_KEY).agg(*_merge_expressions(aggregates))
            if aggregates
            else skewed.distinct()
        )

    timestamp_window = _vehicle_window("slice").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    agg_columns = {
        name: agg.gather(col(name)).over(timestamp_window)
        for name, agg in aggregates.items()
    }
    return _keep_last_per_timestamp(
        with_time_slice(projected, pre_aggregate), [], agg_columns
    )


def with_neighbour(
    timeline: DataFrame, side: Side, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Return rows matching ``condition``, which may reference the vehicle's previous or next row.

    That row's ``columns`` are added as a struct named after ``side``, null if there is no such row.
    """
    is_boundary = isnull(side) | col("closes_slice")
    boundary_neighbour = lag(struct(*columns)).over(_vehicle_window("lane", side=side))
    return (
        _with_neighbour_in_slice(timeline, side, columns)
        .filter(is_boundary | condition)
        .withColumn("lane", _boundary_merge_key(is_boundary))
        .withColumn(side, coalesce(side, boundary_neighbour))
        .filter(condition)
        .select(*timeline.columns, side)
    )


def aggregate_with_neighbour(
    timeline: DataFrame,
    side: Side,
    columns: Sequence[str],
    aggregates: Mapping[str, Total],
    daily: bool = False,
) -> DataFrame:
    """Aggregate expressions that may reference each row's neighbour, per vehicle or vehicle-day.

    Expressions may use ``timestamp`` and ``columns`` from the current row or from the struct named
    after ``side``. Each slice is partially aggregated first, so the second stage only has to add
    the slice's first row.
    """
    columns = ["timestamp", *columns]

    def select_row(condition: Column) -> Column:
        return struct(
            *[F.max(when(condition, col(name))).alias(name) for name in columns]
        )

    is_slice_start = isnull(side)
    partial_aggs = [
        agg.gather(when(~is_slice_start, agg.value)).alias(name)
        for name, agg in aggregates.items()
    ]
    slices = (
        _with_neighbour_in_slice(timeline, side, columns)
        .groupBy("vehicle_id", "slice")
        .agg(
            struct(*partial_aggs).alias("inner"),
            select_row(is_slice_start).alias("opening"),
            select_row(col("closes_slice")).alias("closing"),
        )
        .select("vehicle_id", "opening.*", "inner", "closing")
        .withColumn(side, lag("closing").over(_vehicle_window(side=side)))
    )
    first_row_values = struct(
        *[agg.value.alias(name) for name, agg in aggregates.items()]
    )
    event_date = clock.utc_date("timestamp").alias("event_date")
    partials = slices.select(
        "vehicle_id", event_date, inline(array("inner", first_row_values))
    )
    return partials.groupBy(VEHICLE_DAY if daily else "vehicle_id").agg(
        *_merge_expressions(aggregates)
    )


def find_runs(
    timeline: DataFrame,
    conditions: Mapping[str, Column],
    aggregates: Mapping[str, Total],
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive matching rows for each kind in ``conditions``.

    Returns ``vehicle_id``, ``kind``, ``start_time``, ``end_time``, ``readings`` and the
    ``aggregates``, whose expressions may reference ``kind``. Runs of different kinds may overlap.
    """
    aggregates = {
        "end_time": Total(F.max, col("timestamp")),
        "readings": Total(F.sum, lit(1)),
        **aggregates,
    }
    partial_runs = (
        _with_run_start_in_slice(timeline, conditions, max_gap_seconds)
        .groupBy("vehicle_id", "slice", "kind", "member", "start_time")
        .agg(
            F.max("opens_slice").alias("opens_slice"),
            F.max("closes_slice").alias("closes_slice"),
            *[agg.gather(agg.value).alias(name) for name, agg in aggregates.items()],
        )
        .withColumnRenamed("start_time", "timestamp")
    )
    window = _vehicle_window("kind", "lane")
    is_continuation = col("opens_slice") & _continues_run(
        col("member"), "end_time", window, max_gap_seconds
    )
    return (
        partial_runs.withColumn(
            "lane", _boundary_merge_key(col("opens_slice") | col("closes_slice"))
        )
        .withColumn("start_time", _run_start_time(is_continuation, window))
        .filter("member")
        .groupBy("vehicle_id", "kind", "lane", "start_time")
        .agg(*_merge_expressions(aggregates))
        .drop("lane")
    )


def sums_as_of(df: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join ``df`` to ``changes`` and return partial sums of its non-key columns.

    A change applies to its vehicle from its ``timestamp`` onwards, and must be unique by vehicle
    and timestamp. Returns ``vehicle_id``, ``event_date``, the sums, and the effective change as a
    ``state`` struct, which is null before the first change.
    """
    value_columns = [name for name in df.columns if name not in READING_KEY]
    sums = [F.sum(name).alias(name) for name in value_columns]
    states = changes.select(*READING_KEY, struct(*changes.columns).alias("state"))
    events = df.unionByName(states, allowMissingColumns=True)
    changes_first_window = _vehicle_window("slice").orderBy(
        "timestamp", isnull("state")
    )
    latest_state = last("state", ignorenulls=True)
    partials = (
        with_time_slice(
            events, lambda skewed: skewed.groupBy(*INSTANT_KEY, "state").agg(*sums)
        )
        .withColumns(
            {
                "state": latest_state.over(_cumulative_window(changes_first_window)),
                "closes_slice": lead("timestamp").over(changes_first_window).isNull(),
            }
        )
        .groupBy("vehicle_id", "slice", "state")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.max("closes_slice").alias("closes"),
            *sums,
        )
    )
    return (
        partials.withColumn(
            "lane", _boundary_merge_key(isnull("state") | col("closes"))
        )
        .withColumn(
            "state", latest_state.over(_cumulative_window(_vehicle_window("lane")))
        )
        .dropna(how="all", subset=value_columns)
        .select(
            "vehicle_id",
            clock.utc_date("timestamp").alias("event_date"),
            "state",
            *value_columns,
        )
    )


def _keep_last_per_timestamp(
    df: DataFrame, order_by: Sequence[str], extra_columns: dict[str, Column]
) -> DataFrame:
    next_timestamp = lead("timestamp").over(
        _vehicle_window("slice").orderBy("timestamp", *order_by)
    )
    flagged = df.withColumns(
        {**extra_columns, "is_last": ~is_true(next_timestamp == col("timestamp"))}
    )
    return flagged.filter("is_last").drop("is_last")


def _with_neighbour_in_slice(
    timeline: DataFrame, side: Side, columns: Sequence[str]
) -> DataFrame:
    window = _vehicle_window("slice", side=side)
    return timeline.withColumns(
        {
            side: lag(struct(*columns)).over(window),
            "closes_slice": lead("timestamp").over(window).isNull(),
        }
    )


def _with_run_start_in_slice(
    timeline: DataFrame, conditions: Mapping[str, Column], max_gap_seconds: int | None
) -> DataFrame:
    """Emit each row once per matching ``kind``, with its run's start time within the slice.

    A slice's last row is kept even if it doesn't match, so runs on either side are not merged.
    """
    window = _vehicle_window("slice")
    is_slice_end = col("closes_slice")
    member_flags = {kind: is_true(condition) for kind, condition in conditions.items()}
    flags = {
        "opens_slice": lag("timestamp").over(window).isNull(),
        "closes_slice": lead("timestamp").over(window).isNull(),
        **{
            f"continues_{kind}": _continues_run(
                is_member, "timestamp", window, max_gap_seconds
            )
            for kind, is_member in member_flags.items()
        },
    }
    memberships = [
        struct(
            lit(kind).alias("kind"),
            is_member.alias("member"),
            _run_start_time(col(f"continues_{kind}"), window).alias("start_time"),
        )
        for kind, is_member in member_flags.items()
    ]
    return (
        timeline.withColumns(flags)
        .filter(reduce(or_, member_flags.values(), is_slice_end))
        .withColumn("memberships", array(*memberships))
        .select("*", inline("memberships"))
        .filter(col("member") | is_slice_end)
    )


def _continues_run(
    is_member: Column, end_column: str, window: WindowSpec, max_gap_seconds: int | None
) -> Column:
    """Check whether a row is in the same run as the previous row, which ends at ``end_column``."""
    both_members = is_member & lag(is_member).over(window)
    if max_gap_seconds is None:
        return both_members
    return both_members & (
        clock.seconds_between(lag(end_column).over(window), "timestamp")
        <= max_gap_seconds
    )


def _run_start_time(is_continuation: Column, window: WindowSpec) -> Column:
    return F.max(when(~is_true(is_continuation), col("timestamp"))).over(
        _cumulative_window(window)
    )


def _boundary_merge_key(is_boundary: Column) -> Column:
    """Return the second-stage partition key: null for all boundary rows, otherwise the slice."""
    return when(~is_boundary, col("slice"))


def _vehicle_window(*partition_columns: str, side: Side = "previous") -> WindowSpec:
    """Build a per-vehicle window ordered so that ``lag`` returns the neighbour on ``side``."""
    order_by = asc("timestamp") if side == "previous" else desc("timestamp")
    return Window.partitionBy("vehicle_id", *partition_columns).orderBy(order_by)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _merge_expressions(aggregates: Mapping[str, Total]) -> list[Column]:
    return [agg.gather(col(name)).alias(name) for name, agg in aggregates.items()]
