"""Check queries against hand-computed results on small inputs, including boundaries and nulls.

By default, a reading is for EV-0001 at midnight: 60% charge, 30 degrees, 40 km/h and 12 kW.
"""

from __future__ import annotations

import math
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.support import (
    DAY,
    HOUR,
    TODAY,
    YESTERDAY,
    Record,
    assert_same_rows,
    at,
    reading,
    run_jobs_concurrently,
    write_inputs,
)
from voltrail.queries.catalogue import QUERIES

KM_PER_DEGREE = 6_371 * math.pi / 180


class Example(NamedTuple):
    inputs: dict[str, list[Record]]
    columns: str
    answer: list[tuple]


def day(offset: int):
    return TODAY + timedelta(days=offset)


def make_registry_record(
    record_id: int, vehicle_id: str, seconds: float = 0, **state
) -> Record:
    return {
        "record_id": record_id,
        "vehicle_id": vehicle_id,
        "updated_at": at(seconds),
        **state,
    }


def plugged(vehicle_id: str, seconds: float = 0, **overrides) -> Record:
    return reading(vehicle_id, seconds, charging_status=True, **overrides)


def standstill_drain() -> Example:
    def make_parked_readings(
        vehicle_id: str, soc_by_time: dict[int, float | None]
    ) -> list[Record]:
        return [
            reading(vehicle_id, t, speed=0.0, battery_soc=soc)
            for t, soc in soc_by_time.items()
        ]

    readings = [
        *make_parked_readings("glitch", {0: 60.0, 300: 0.0, 600: 60.0, 900: 60.0}),
        *make_parked_readings("drains", {0: 60.0, 300: 59.75, 300 + 12 * HOUR: 58.75}),
        *make_parked_readings("charged unseen", {0: 60.0, 6 * HOUR: 90.0}),
        *make_parked_readings("unknown", {0: 60.0, 300: None}),
        reading("towed", 0, speed=0.0),
        reading("towed", 300, speed=0.0, odometer=1_001.0, battery_soc=59.5),
    ]
    return Example(
        {"telemetry": readings},
        "vehicle_id idle_hours asleep_hours rejected_steps idle_pct_per_day asleep_pct_per_day",
        [
            ("glitch", 1 / 12, 0.0, 2, 0.0, None),
            ("drains", 1 / 12, 12.0, 0, 72.0, 2.0),
            ("charged unseen", 0.0, 0.0, 1, None, None),
        ],
    )


def remaining_range() -> Example:
    readings = [
        reading("a", 0, speed=60.0, power_consumption=20.0),
        reading("a", 300, battery_soc=40.0, power_consumption=-5.0),
        reading("a", 600, battery_soc=101.0, power_consumption=None),
        reading("parked", speed=0.0),
        reading("unrated"),
        reading("no charge", battery_soc=None),
    ]
    capacities = [("a", 80.0), ("a", 50.0), ("parked", 50.0), ("unrated", 0.0)]
    records = [
        make_registry_record(n, v, battery_capacity_kwh=kwh)
        for n, (v, kwh) in enumerate(capacities)
    ]
    return Example(
        {"telemetry": readings, "vehicle_registry": records},
        "vehicle_id timestamp stored_kwh kwh_per_km range_km",
        [
            ("a", at(300), 20.0, 0.2, 100.0),
            ("parked", at(0), 30.0, None, None),
            ("unrated", at(0), None, 0.3, None),
        ],
    )


def dq_dead_sensors() -> Example:
    readings = [
        reading("a", -5 * DAY, speed=None),
        reading("a", -3 * DAY, speed=math.nan),
        reading("a", -DAY, speed=None),
        reading("a", -DAY + 1),
        reading("a", 0, speed=None, odometer=None),
        reading(None, speed=None),
    ]
    return Example(
        {"telemetry": readings},
        "vehicle_id sensor first_day last_day readings ongoing",
        [
            ("a", "speed", day(-5), day(-3), 2, False),
            ("a", "speed", TODAY, TODAY, 1, True),
            ("a", "odometer", TODAY, TODAY, 1, True),
        ],
    )


def dq_position_jumps() -> Example:
    # A vehicle can travel 25 km in five minutes, or 26 km (0.2338 degrees) allowing for GPS error.
    latitudes = {
        0: 18.0,
        300: 18.23,
        600: 18.47,
        700: None,
        900: 18.47,
        HOUR + 900: 21.0,
    }
    readings = [reading("a", t, latitude=latitude) for t, latitude in latitudes.items()]
    return Example(
        {"telemetry": [*readings, reading("a", 800, latitude=0.0, longitude=0.0)]},
        "timestamp seconds jump_km",
        [(at(600), 300.0, 0.24 * KM_PER_DEGREE)],
    )


def dq_vehicle_ids() -> Example:
    ids = ["EV-0007", "ev-0007", "ev-0007", "EV-0007 ", "spare", "", None]
    return Example(
        {"telemetry": [reading(vehicle_id) for vehicle_id in ids]},
        "vehicle_id intended_id readings",
        [
            ("ev-0007", "EV-0007", 2),
            ("EV-0007 ", "EV-0007", 1),
            ("spare", None, 1),
            ("", None, 1),
        ],
    )


def dq_bounds() -> Example:
    readings = [
        plugged(
            "a",
            battery_soc=0.0,
            speed=0.0,
            battery_temperature=-40.0,
            power_consumption=0.0,
        ),
        reading("b", battery_soc=100.0, odometer=0.0, battery_temperature=120.0),
        *[plugged("beyond", None, battery_soc=100.5, speed=-0.5, odometer=None)] * 2,
        reading(None, battery_soc=-0.5, speed=math.nan, battery_temperature=math.inf),
    ]
    return Example(
        {"telemetry": readings},
        "rule checked violations vehicles",
        [
            ("soc_range", 5, 3, 1),
            ("speed_nonnegative", 4, 2, 1),
            ("odometer_nonnegative", 3, 0, 0),
            ("battery_temp_range", 4, 0, 0),
            ("charging_power", 3, 2, 1),
        ],
    )


def station_usage() -> Example:
    def offset_latitude(metres: float) -> float:
        return 18.5 + metres / 1_000 / KM_PER_DEGREE

    stations = [
        {
            "station_id": station_id,
            "station_name": name,
            "latitude": latitude,
            "longitude": 73.8,
        }
        for station_id, name, latitude in [
            (2, "twin", 18.5),
            (1, "depot", 18.5),
            (3, "lost", None),
        ]
    ]
    readings = [
        plugged("a", 0, latitude=offset_latitude(199), battery_soc=20.0),
        plugged("a", 300),
        reading("a", 600, charging_status=None),
        plugged("a", 900, battery_soc=None),
        plugged("b", latitude=offset_latitude(201), battery_soc=10.0),
        plugged("c", latitude=None, battery_soc=40.0),
    ]
    return Example(
        {"telemetry": readings, "charging_stations": stations},
        "station_id station_name sessions vehicles avg_soc_at_start",
        [
            (1, "depot", 2, 1, 20.0),
            (2, "twin", 0, 0, None),
            (3, "lost", 0, 0, None),
            (None, None, 2, 2, 25.0),
        ],
    )


def charging_load_profile() -> Example:
    loads = [
        *[("EV-0001", 0, 10.0), ("EV-0001", 299, 14.0), ("EV-0005", 0, 12.0)],
        *[("EV-0001", 300, 36.0), ("EV-0001", 1_800, 6.0), ("EV-0009", 0, -5.0)],
        ("spare", -5.5 * HOUR, 24.0),
    ]
    return Example(
        {
            "telemetry": [
                plugged(vehicle_id, t, power_consumption=-kw)
                for vehicle_id, t, kw in loads
            ]
        },
        "region local_date local_hour vehicles peak_vehicles peak_kw energy_kwh",
        [
            ("Karnataka", TODAY, 5, 2, 2, 36.0, 5.0),
            ("Karnataka", TODAY, 6, 1, 1, 6.0, 0.5),
            (None, TODAY, 0, 1, 1, 24.0, 2.0),
        ],
    )


def resample_five_minutes() -> Example:
    soc_samples = [(-300, 50.0), (-1, None), (900, 40.0), (900, 41.0), (1_500, 39.0)]
    return Example(
        {"telemetry": [reading(seconds=t, battery_soc=soc) for t, soc in soc_samples]},
        "slot_start readings source_time battery_soc",
        [
            (at(-300), 2, at(-1), None),
            (at(0), 0, at(-1), None),
            (at(300), 0, at(-1), None),
            (at(900), 1, at(900), 41.0),
            (at(1_200), 0, at(900), 41.0),
            (at(1_500), 1, at(1_500), 39.0),
            (at(1_800), 0, at(1_500), 39.0),
            (at(2_100), 0, at(1_500), 39.0),
        ],
    )


def efficiency_ranking() -> Example:
    powers = [
        ("a", 12.0),
        ("b", 12.001),
        ("c", 12.0),
        ("c", -3.0),
        ("c", None),
        ("new", 0.002),
    ]
    return Example(
        {
            "telemetry": [
                plugged("d"),
                *(reading(v, power_consumption=kw) for v, kw in powers),
            ],
            "vehicle_registry": [
                make_registry_record(n, v, model="Van") for n, v in enumerate("abcd")
            ],
        },
        "vehicle_id model distance_km kwh_per_100km model_rank",
        [
            ("a", "Van", 40 / 12, 30.0, 1),
            ("b", "Van", 40 / 12, 30.0, 1),
            ("c", "Van", 80 / 12, 15.0, 3),
            ("new", None, 40 / 12, 0.01, 1),
        ],
    )


def fleet_rollup() -> Example:
    readings = [
        *[reading()] * 2,
        reading(seconds=-1, battery_temperature=36.0),
        plugged("spare", power_consumption=-6.0, battery_temperature=None),
    ]
    return Example(
        {"telemetry": readings},
        "level event_date model manufacture_year readings vehicles energy_kwh avg_batt_temp",
        [
            (3, YESTERDAY, "Model B", 2020, 1, 1, 1.0, 36.0),
            (3, TODAY, "Model B", 2020, 2, 1, 2.0, 30.0),
            (3, TODAY, None, None, 1, 1, 0.0, None),
            (2, YESTERDAY, "Model B", None, 1, 1, 1.0, 36.0),
            (2, TODAY, "Model B", None, 2, 1, 2.0, 30.0),
            (2, TODAY, None, None, 1, 1, 0.0, None),
            (1, YESTERDAY, None, None, 1, 1, 1.0, 36.0),
            (1, TODAY, None, None, 3, 2, 2.0, 30.0),
            (0, None, None, None, 4, 2, 3.0, 32.0),
        ],
    )


def feature_drift() -> Example:
    baseline = [
        reading(f"EV-{n}", -DAY, speed=kmh)
        for n, kmh in enumerate([1.0, 2.0, 2.0, 3.0])
    ]
    current = [
        reading(f"EV-{n}", speed=speed, motor_temperature=None)
        for n, speed in enumerate([2.0, 5.0, None])
    ]
    stable_features = {"soc": 60.0, "batt_temp": 30.0, "voltage": 404.0, "power": 12.0}
    stable_features = {
        f"avg_{name}": value for name, value in stable_features.items()
    } | {"min_soc": 60.0}
    stable_features |= {
        "max_batt_temp": 30.0,
        "daily_energy_kwh": 1.0,
        "charging_intervals": 0.0,
    }
    return Example(
        {"telemetry": [*baseline, *current, reading(seconds=DAY, speed=99.0)]},
        "feature baseline_rows current_rows baseline_mean current_mean ks_distance",
        [
            ("avg_speed", 4, 2, 2.0, 3.5, 0.5),
            ("avg_motor_temp", 4, 0, 50.0, None, None),
            ("voltage_stddev", 0, 0, None, None, None),
            *[
                (name, 4, 3, value, value, 0.0)
                for name, value in stable_features.items()
            ],
        ],
    )


def health_trend() -> Example:
    temps = [(-20, None), (-7, 20.0), (-7, 20.0), (-1, 50.0), (0, 110.0)]
    return Example(
        {
            "telemetry": [
                reading(seconds=d * DAY, battery_temperature=temp) for d, temp in temps
            ]
        },
        "event_date readings_7d avg_batt_temp_7d health_score_7d score_change",
        [
            (day(-20), 0, None, None, None),
            (day(-7), 2, 20.0, 110.0, None),
            (day(-1), 3, 30.0, 90.0, -20.0),
            (TODAY, 2, 80.0, 0.0, -90.0),
        ],
    )


def hot_day_streaks() -> Example:
    # The 95th percentile of the 100 daily peaks is 35 degrees. The threshold is exclusive.
    peaks = {-8: 41.0, -6: 42.0, -5: None, -4: 43.0, -3: 35.0, -2: 45.0, -1: 44.0}
    hot_readings = [
        reading("hot", d * DAY, battery_temperature=peak) for d, peak in peaks.items()
    ]
    return Example(
        {"telemetry": [*hot_readings, *(reading(f"EV-{n}") for n in range(94))]},
        "vehicle_id first_day last_day hot_days max_batt_temp threshold",
        [("hot", day(-2), day(-1), 2, 45.0, 35.0)],
    )


def registry_history() -> Example:
    records = [
        make_registry_record(1, "a", 0, fleet="city"),
        make_registry_record(2, "a", 10, fleet="city", retired=False),
        make_registry_record(4, "a", 20, fleet="City"),
        make_registry_record(3, "a", 20, fleet="overruled"),
        make_registry_record(6, "a", 30, fleet="city"),
        make_registry_record(5, "a", 40, fleet="city", retired=True),
    ]
    return Example(
        {"vehicle_registry": records},
        "version fleet retired valid_from valid_to",
        [
            (1, "city", False, at(0), at(20)),
            (2, "City", False, at(20), at(30)),
            (3, "city", False, at(30), at(40)),
            (4, "city", True, at(40), None),
        ],
    )


def pack_survival() -> Example:
    # (install day, removal day, reason). The observation cutoff is the start of day 1.
    lifetimes = [
        *[(-9, -8, "worn"), (-9, -7.5, "damage"), (-9, -6, "fault"), (-9, None, None)],
        *[(-9, 1, "worn"), (-9, -10, "worn"), (1, None, None)],
    ]
    packs = [
        {
            "pack_id": n,
            "installed_at": at(start * DAY),
            "removed_at": end and at(end * DAY),
        }
        | {"removal_reason": reason}
        for n, (start, end, reason) in enumerate(lifetimes)
    ]
    return Example(
        {"battery_packs": packs},
        "model age_days at_risk failures censored survival",
        [
            (None, 1, 5, 1, 1, 4 / 5),
            (None, 3, 3, 1, 0, 8 / 15),
            (None, 10, 2, 0, 2, 8 / 15),
        ],
    )


def battery_degradation_curves() -> Example:
    packs = [
        {"pack_id": n, "vehicle_id": "a", "rated_kwh": 100.0, "installed_at": at(0)}
        for n in (1, 2)
    ]
    measurements = [
        (1, 0, 110.0, 10, [49.0, 51.0, math.nan]),
        (1, 1, 100.0, None, [50.0]),
        (1, 90 * DAY - 1, 90.0, 20, None),
        (2, 0, 50.0, None, [50.0, 50.0]),
        (2, 90 * DAY, 80.0, None, []),
        (2, 0, 49.0, 999, None),
        (2, -1, 80.0, 999, None),
        (3, 0, 80.0, 999, None),
    ]
    battery_tests = [
        {
            "test_id": n,
            "pack_id": pack_id,
            "tested_at": at(seconds),
            "capacity_kwh": kwh,
        }
        | {"cycle_count": cycles, "module_voltages": voltages}
        for n, (pack_id, seconds, kwh, cycles, voltages) in enumerate(measurements)
    ]
    records = [make_registry_record(1, "a", model="Van")]
    return Example(
        {
            "battery_packs": packs,
            "battery_tests": battery_tests,
            "vehicle_registry": records,
        },
        "model age_period tests packs p10_health p50_health avg_cycles avg_voltage_variance",
        [
            ("Van", 0, 4, 2, 0.55, 0.75, 15.0, 1.0),
            ("Van", 1, 1, 1, 0.8, 0.8, None, None),
        ],
    )


EXAMPLES = {
    name: factory() for name, factory in dict(globals()).items() if name in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](
            spark, write_inputs(root / name, EXAMPLES[name].inputs)
        ).toArrow()

    yield from run_jobs_concurrently(request, "name", run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(name, results):
    _, columns, expected = EXAMPLES[name]
    assert_same_rows(
        results[name].result(), pa.table(list(zip(*expected)), columns.split())
    )
