"""The sliced walks along time against plain loops over each vehicle's whole history."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, zeroifnull

from tests.awkward import STUCK
from tests.support import (
    DAY,
    HOUR,
    ROWS_PER_TASK,
    TODAY,
    Record,
    at,
    make_fact_df,
    make_df,
    reading,
    collect_sorted_tuples,
    values,
)
from voltrail.operators import charging, slices, timeline
from voltrail.operators.timeline import Total
from voltrail.queries.workspace import read_fact


def generate_history(vehicle: str, size: int, pauses: list[float]) -> list[Record]:
    """Readings in time order whose charging state changes now often and now rarely."""
    dice = random.Random(size)
    rows = []
    seconds = -DAY
    plugged = True
    for number in range(size):
        seconds += dice.choice(pauses)
        plugged ^= dice.random() < (0.4 if number // 400 % 2 else 0.005)
        soc = dice.choice([None, float(dice.randrange(30))])
        rows.append(reading(vehicle, seconds, charging_status=plugged, battery_soc=soc))
    return rows


HISTORIES = [
    generate_history("busy", 5_000, [1e-6, 1, 10, 20, 30] * 20 + [900, 901]),
    generate_history("lone", 1, [0]),
    generate_history("sparse", 700, [300, 900, 901, HOUR, DAY]),
]
ROWS = [row for rows in HISTORIES for row in rows]
# As delivered: out of order, with repeats, and with a clock that was stuck for a while.
ROWS_WITH_DUPLICATES = ROWS[::-1] + ROWS[::7] + [ROWS[300]] * 2_000


@pytest.fixture(scope="module")
def readings(spark):
    return timeline.deduplicate_readings(make_fact_df(spark, ROWS_WITH_DUPLICATES))


def pair_adjacent_readings(side: str) -> list[tuple[Record, Record | None]]:
    ordered = [rows if side == "previous" else rows[::-1] for rows in HISTORIES]
    return [pair for rows in ordered for pair in zip(rows, [None, *rows])]


def test_only_crowded_days_are_cut_into_slices(readings):
    days = (
        readings.groupBy(
            "vehicle_id", floor(col("slice") / (DAY * 1e6)).alias("day"), "slice"
        )
        .count()
        .groupBy("vehicle_id", "day")
        .agg(F.sum("count").alias("rows"), count("*").alias("slices"), F.max("count"))
    )
    for _, _, rows, pieces, largest in collect_sorted_tuples(days):
        assert largest <= 1.1 * ROWS_PER_TASK and (pieces > 1) == (rows > ROWS_PER_TASK)
    assert max(values(days, "slices")) > 5


def test_every_crowded_day_is_cut_by_its_rows_even_within_a_burst(spark):
    steady = [
        reading(f"EV-{v}", n * 40) for v in range(30) for n in range(ROWS_PER_TASK + 50)
    ]
    burst = [
        reading("burst", n * 1e-6 if n % 50 else n * 10)
        for n in range(20 * ROWS_PER_TASK)
    ]
    sliced = slices.with_time_slice(
        make_df(spark, steady + burst), lambda crowd: crowd.limit(0)
    )
    sizes = values(sliced.groupBy("vehicle_id", "slice").count(), "count")
    assert sum(sizes) == len(steady + burst) and max(sizes) <= 1.1 * ROWS_PER_TASK


def test_only_the_day_of_a_stuck_clock_is_thinned(spark, awkward_dir):
    rows = read_fact(spark, awkward_dir).withColumn("thinned", lit(False))
    marked = slices.with_time_slice(
        rows, lambda crowd: crowd.withColumn("thinned", lit(True))
    )
    assert set(
        collect_sorted_tuples(marked.filter("thinned"), "vehicle_id", "event_date")
    ) == {(STUCK, TODAY)}


def test_thinned_rows_all_still_count(spark):
    rows = make_df(spark, [reading(None)] * 5_000 + [reading()] * 3)
    assert slices.with_time_slice(rows, lambda crowd: crowd.distinct()).count() == 1 + 3
    counted = timeline.aggregate_by_timestamp(rows, {"copies": Total(F.sum, lit(1))})
    assert collect_sorted_tuples(counted, "vehicle_id", "copies") == [
        (None, 5_000),
        ("EV-0001", 3),
    ]


@pytest.mark.parametrize("side", ["previous", "next"])
def test_neighbours_are_found_across_slices(readings, side):
    changed = ~col("charging_status").eqNullSafe(col(f"{side}.charging_status"))
    kept = timeline.with_neighbour(
        readings, side, ["timestamp", "charging_status"], changed
    )
    assert collect_sorted_tuples(
        kept, "vehicle_id", "timestamp", f"{side}.timestamp"
    ) == sorted(
        (row["vehicle_id"], row["timestamp"], other and other["timestamp"])
        for row, other in pair_adjacent_readings(side)
        if other is None or other["charging_status"] != row["charging_status"]
    )


@pytest.mark.parametrize("side", ["previous", "next"])
def test_step_totals_count_every_step_once(readings, side):
    rose = (col("battery_soc") > col(f"{side}.battery_soc")).cast("long")
    totals = {"rises": Total(F.sum, zeroifnull(rose))}
    expected = Counter()
    for row, other in pair_adjacent_readings(side):
        socs = [row["battery_soc"], other and other["battery_soc"]]
        expected[row["vehicle_id"], row["timestamp"].date()] += (
            None not in socs and socs[0] > socs[1]
        )
    found = timeline.aggregate_with_neighbour(
        readings, side, ["battery_soc"], totals, daily=True
    )
    assert collect_sorted_tuples(found) == sorted(
        (*key, rises) for key, rises in expected.items()
    )


@pytest.mark.parametrize("max_gap", [None, 900])
def test_runs_are_joined_across_slices(readings, max_gap):
    stretches = []
    for row, before in pair_adjacent_readings("previous"):
        alike = before and before["charging_status"] == row["charging_status"]
        gap = alike and (row["timestamp"] - before["timestamp"]).total_seconds()
        if not alike or gap > (max_gap or gap):
            stretches.append([])
        stretches[-1].append(row)

    def summary(rows: list[Record]) -> tuple:
        socs = [row["battery_soc"] for row in rows]
        known = [soc for soc in socs if soc is not None] or [None]
        kind = "plugged" if rows[0]["charging_status"] else "free"
        span = rows[0]["timestamp"], rows[-1]["timestamp"], len(rows)
        return (
            rows[0]["vehicle_id"],
            kind,
            *span,
            socs[0],
            socs[-1],
            known[0],
            known[-1],
        )

    ends = [
        timeline.earliest,
        timeline.latest,
        timeline.earliest_known,
        timeline.latest_known,
    ]
    totals = {gather.__name__: Total(gather, col("battery_soc")) for gather in ends}
    kinds = {"plugged": col("charging_status"), "free": ~col("charging_status")}
    found = timeline.find_runs(readings, kinds, totals, max_gap)
    assert collect_sorted_tuples(found) == sorted(map(summary, stretches))


def test_each_row_is_summed_under_the_change_then_in_effect(spark):
    on_readings = [
        {**row, "odometer": float(n)} for n, row in enumerate(ROWS[300::230])
    ]
    changes = on_readings + [
        reading("busy", n + 0.5, odometer=-n - 1.0) for n in range(40)
    ]
    expected = Counter()
    for row in ROWS_WITH_DUPLICATES:
        earlier = [
            (change["timestamp"], change["odometer"])
            for change in changes
            if change["vehicle_id"] == row["vehicle_id"]
            and change["timestamp"] <= row["timestamp"]
        ]
        expected[row["timestamp"].date(), max(earlier)[1] if earlier else None] += 1

    sums = timeline.sums_as_of(
        make_df(spark, ROWS_WITH_DUPLICATES).select(
            "vehicle_id", "timestamp", lit(1).alias("rows")
        ),
        make_df(spark, changes).select("vehicle_id", "timestamp", "odometer"),
    )
    found = collect_sorted_tuples(
        sums.groupBy("event_date", "state.odometer").sum("rows")
    )
    assert {(day, state): rows for day, state, rows in found} == expected


def test_followups_find_the_next_charging_across_slices(spark):
    expected = []
    for vehicle, rows in groupby(ROWS[::-1], lambda row: row["vehicle_id"]):
        plugged_at = None
        for row in rows:
            if row["charging_status"]:
                plugged_at = row["timestamp"]
            elif row["battery_soc"] is not None and row["battery_soc"] < 15:
                in_time = (
                    plugged_at
                    and (plugged_at - row["timestamp"]).total_seconds() <= HOUR
                )
                expected.append(
                    (vehicle, row["timestamp"], plugged_at if in_time else None)
                )
    found = charging.followups(
        charging.filter_charge_events(make_fact_df(spark, ROWS_WITH_DUPLICATES))
    )
    assert collect_sorted_tuples(
        found, "vehicle_id", "warned_at", "charging_at"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("states", "starts"),
    [
        ([True, True], [0]),
        ([False, True, True, False, True], [1, 4]),
        ([True, None, True], [0, 2]),
    ],
)
def test_only_plugging_in_starts_a_session_however_many_days_pass(
    spark, states, starts
):
    rows = [
        reading(None, n * DAY, charging_status=state) for n, state in enumerate(states)
    ]
    found = charging.charge_starts(make_fact_df(spark, rows))
    assert values(found, "timestamp") == [at(n * DAY) for n in starts]
