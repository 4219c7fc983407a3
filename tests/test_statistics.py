"""Tests for percentiles, sigma clipping, sketches and connected components against brute force."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from tests.support import (
    DAY,
    make_fact_df,
    make_df,
    reading,
    collect_records,
    collect_sorted_tuples,
    write_inputs,
)
from voltrail.operators.distribution import percentile, value_counts
from voltrail.operators.places import charging_areas
from voltrail.operators.trimming import robust_temperature_limits
from voltrail.queries.batteries import running_temperature_percentiles
from voltrail.queries.fleet import active_vehicles_approx


def nearest_rank_percentile(samples: list[float], percent: float) -> float:
    return sorted(samples)[math.ceil(Fraction(str(percent)) * len(samples) / 100) - 1]


@pytest.mark.parametrize("size", [1, 20, 3_000])
def test_percentiles_are_exact(spark, size):
    rng = random.Random(size)
    choices = [
        0.0,
        -1e300,
        30.0,
        *[rng.gauss(30, 0.05) for _ in range(500)],
        *range(-99, 99),
    ]
    speeds = [float(speed) for speed in rng.choices(choices, k=size)]
    df = make_df(spark, [reading(speed=speed) for speed in [*speeds, None, None]])
    percents = [0.1, 50, 95, 100]
    counts = value_counts(df, "speed")
    actual = spark.range(1).select([percentile(counts, p) for p in percents]).first()
    assert list(actual) == [nearest_rank_percentile(speeds, p) for p in percents]


def test_trimming_matches_iterative_sigma_clipping(spark):
    rng = random.Random(5)
    temperatures = {
        ("spare", None): [30.1] * 7,
        ("EV-0000", "Model A"): [
            round(rng.lognormvariate(3, 0.6), 1) for _ in range(900)
        ],
        ("EV-0001", "Model B"): [20.0] * 9 + [30.0],
        ("EV-0002", "Model C"): [25.0, 26.0] * 20
        + [10.0**power for power in range(2, 30)],
        ("EV-0003", "Model D"): [65_535.0, 65_535.01] * 20 + [-999.0],
    }
    rows = [
        reading(vehicle, battery_temperature=value)
        for (vehicle, _), samples in temperatures.items()
        for value in [*samples, None, math.nan]
    ]
    actual = collect_sorted_tuples(
        robust_temperature_limits(make_fact_df(spark, [*rows, reading(None)]))
    )

    for row, ((_, model), samples) in zip(actual, temperatures.items(), strict=True):
        retained, iterations = samples, 0
        while True:
            mean, sigma = statistics.mean(retained), statistics.pstdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * sigma]
            if inliers == retained or iterations == 20:
                break
            retained, iterations = inliers, iterations + 1
        assert row[:4] == (model, len(samples), len(retained), iterations)
        assert row[4:] == pytest.approx((mean, sigma, mean + 3 * sigma), rel=1e-8)


def test_approx_percentiles_are_within_one_percent_rank_error(spark, tmp_path):
    rng = random.Random(6)
    sizes = {-9: 1, -3: 30_000, -2: 40, 0: 9_000}
    temps_by_day = {
        day: [rng.gauss(30 + day, 4) for _ in range(size)]
        for day, size in sizes.items()
    }
    rows = [
        reading(None, d * DAY, battery_temperature=t)
        for d in temps_by_day
        for t in [*temps_by_day[d], None]
    ]
    rows.append(reading(seconds=-DAY, battery_temperature=math.inf))
    result_df = running_temperature_percentiles(
        spark, write_inputs(tmp_path, {"telemetry": rows})
    )

    cumulative_temps = []
    for row, daily_temps in zip(
        collect_records(result_df.orderBy("event_date")),
        temps_by_day.values(),
        strict=True,
    ):
        cumulative_temps += daily_temps
        assert (row["readings"], row["readings_to_date"]) == (
            len(daily_temps),
            len(cumulative_temps),
        )
        estimates = [(daily_temps, p, row[f"p{p}"]) for p in (50, 95, 99)]
        for samples, p, estimate in [
            *estimates,
            (cumulative_temps, 95, row["p95_to_date"]),
        ]:
            assert (
                nearest_rank_percentile(samples, p - 1)
                <= estimate
                <= nearest_rank_percentile(samples, p + 1)
            )


def test_approx_distinct_vehicle_counts_are_within_five_percent(spark, tmp_path):
    rng = random.Random(7)
    latitudes = [-0.5, 90.0, *[18.5] * 200]
    rows = [
        reading(f"EV-{rng.randrange(9_000)}", day * DAY, latitude=rng.choice(latitudes))
        for day in rng.choices([-20, -7, -6, -1, 0], k=30_000)
    ] + [reading("", latitude=5.0)]
    ids_by_cell_day = defaultdict(list)
    for row in rows:
        ids_by_cell_day[math.floor(row["latitude"]), row["timestamp"].date()].append(
            row["vehicle_id"]
        )
    invalid_rows = [reading(None), reading(latitude=91.0), reading(longitude=math.nan)]
    result_df = active_vehicles_approx(
        spark, write_inputs(tmp_path, {"telemetry": rows + invalid_rows})
    )

    actual = collect_sorted_tuples(
        result_df, "cell_lat", "event_date", "readings", "vehicles", "vehicles_7d"
    )
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in ids_by_cell_day.items()
    )
    for cell, day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7), estimates):
            exact_count = len(
                {
                    v
                    for lag in range(window_days)
                    for v in ids_by_cell_day[cell, day - timedelta(lag)]
                }
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_charging_areas_match_flood_fill(spark):
    rng = random.Random(8)
    random_cells = {
        (900 + rng.randrange(40), 7_300 + rng.randrange(40)) for _ in range(600)
    }
    zigzag_cells = {(1_500 + abs(x % 30 - 15), 7_500 + x) for x in range(300)}
    cells = random_cells | zigzag_cells
    area_by_cell = {}
    for seed in sorted(cells):
        frontier = [seed]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in area_by_cell:
                area_by_cell[cell] = seed[0] * 10_000 + seed[1]
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]

    rows = [
        reading(
            latitude=(y + 0.5) / 100, longitude=(x + 0.5) / 100, charging_status=True
        )
        for y, x in cells
    ]
    actual = collect_sorted_tuples(
        charging_areas(make_df(spark, rows)), "cell_y", "cell_x", "area_id"
    )
    assert actual == sorted((*cell, area_id) for cell, area_id in area_by_cell.items())
