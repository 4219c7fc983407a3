"""Synthetic test data that packs many edge cases into a small dataset.

Values fall on and around every threshold, and timestamps on and around every slot, gap and day
boundary. The readings are skewed toward one vehicle. Malformed payloads are intentional.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta, timezone

from tests.support import DAY, HOUR, Record, at, make_message, reading

BUSY, STUCK = "EV-9000", "EV-9001"
VEHICLE_IDS = [
    *[BUSY] * 6,
    STUCK,
    "EV-9002",
    "ev-9002",
    "EV-9002 ",
    "EV-9003\n",
    "EV-９００４",
    "EV-" + "0" * 30 + "7",
    "EV-9223372036854775807",
    "EV-9223372036854775808",
    "spare",
    "",
    None,
]
MEASUREMENT_VALUES = {
    "battery_soc": [-1.0, 0.0, 5.0, 14.99, 15.0, 50.005, 80.0, 100.0, 100.01],
    "battery_voltage": [0.0, 385.996, 386.0105, 400.002, 412.0, 655.35],
    "battery_temperature": [-40.01, -40.0, 25.0, 30.005, 38.0, 38.01, 45.0, 120.0],
    "motor_temperature": [-0.005, 40.0, 70.0, 70.01],
    "speed": [-1.0, 0.0, 0.01, 35.5, 35.5, 90.0],
    "odometer": [-1.0, 0.0, 100.0, 100.5, 2000.0],
    "power_consumption": [-60.0, -7.2, -0.0, 0.0, 0.06, 25.0],
}
# Coordinates near and between the stations below, on the service area boundary, and out of range.
POSITIONS = [
    (12.0, 77.0),
    (12.0017, 77.0),
    (11.9981, 77.0),
    (12.011, 77.011),
    (12.021, 77.001),
    (8.0, 72.0),
    (28.0, 88.0),
    (28.001, 88.0),
    (0.0, 0.0),
    (0.0, -179.9995),
    (89.9995, 10.0),
    (91.0, 77.0),
]
STATIONS = [
    (12.0, 77.0),
    (12.0, 77.0),
    (12.003, 77.0),
    (0.0, 179.9995),
    (89.9995, -170.0),
    (91.0, 77.0),
    (None, 77.0),
]
DAY_OFFSETS = [-1981, -9, -8, -6, -4, -2, -1, -1, 0, 0, 1]
MALFORMED_PAYLOADS = [
    b"",
    b"\xff\xfe{",
    b"{}",
    b"null",
    b"[{}]",
    b"{'vehicle_id': 'EV-9001'}",
    b'{"vehicle_id": "EV-9001", "timestamp": "2025-06-04T00:00:00Z"} junk',
    b'{"vehicle_id": "EV-9001", "timestamp": "2025-02-30T00:00:00Z"}',
    b'{"vehicle_id": "EV-9001", "timestamp": "2025-06-04T00:00:00", "speed": "3", "x": [1]}',
    b'{"vehicle_id": 0, "vehicle_id": 17, "timestamp": "2025-06-04T00:00:00.5-03:30"}',
]


def generate_edge_case_tables(
    seed: int = 1, num_readings: int = 1_500
) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    readings = _add_duplicates(rng, [_random_reading(rng) for _ in range(num_readings)])
    recent_readings = [
        row for row in readings if (row["timestamp"] or at(0)) >= at(-3 * DAY)
    ]
    sent_readings = rng.sample(recent_readings, num_readings // 3) + rng.sample(
        readings, 20
    )
    payloads = [
        _with_random_timezone(rng, row) for row in _add_duplicates(rng, sent_readings)
    ] + MALFORMED_PAYLOADS
    rng.shuffle(payloads)
    messages = [
        make_message(n, payload, rng.randrange(-6, 6) * 1_500)
        for n, payload in enumerate(payloads)
    ]
    late_readings = _add_duplicates(
        rng, rng.sample(recent_readings, 60) + [_random_reading(rng) for _ in range(10)]
    )
    return {
        "telemetry": readings
        + _generate_skewed_day(rng)
        + _generate_stuck_clock_readings(rng)
        + _generate_faulty_vehicle_readings(),
        "telemetry_late": [_with_upload_metadata(rng, row) for row in late_readings],
        "telemetry_messages": messages + rng.choices(messages, k=num_readings // 10),
        "vehicle_registry": [
            _random_registry_record(rng, 10**9 + n) for n in range(80)
        ],
        "charging_stations": [
            {
                "station_id": 10**9 - n,
                "station_name": "Depot",
                "latitude": lat,
                "longitude": lon,
            }
            for n, (lat, lon) in enumerate(STATIONS)
        ],
        "battery_packs": [_random_battery_pack(rng, 10**9 + n) for n in range(200)],
        "battery_tests": [_random_battery_test(rng, 10**9 + n) for n in range(3_000)],
    }


def _random_offset_seconds(rng: random.Random) -> float:
    seconds_from_midnight = rng.randrange(-12, 18) * 300 + rng.choice(
        [0, 0, 0, 1e-6, -1e-6, 150]
    )
    return rng.choice(DAY_OFFSETS) * DAY + seconds_from_midnight


def _random_reading(rng: random.Random) -> Record:
    row = {name: rng.choice(values) for name, values in MEASUREMENT_VALUES.items()}
    row["latitude"], row["longitude"] = rng.choice(POSITIONS)
    if rng.random() < 0.05:
        row["battery_temperature"] = round(rng.uniform(120, 150), 2)
    for name in row:
        if rng.random() < 0.1:
            row[name] = rng.choice([None, None, math.nan, math.inf, -math.inf])
    return {
        **row,
        "vehicle_id": rng.choice(VEHICLE_IDS),
        "timestamp": None if rng.random() < 0.02 else at(_random_offset_seconds(rng)),
        "charging_status": rng.choice([True, True, False, False, None]),
    }


def _generate_skewed_day(rng: random.Random) -> list[Record]:
    """Generate enough runs of constant readings for one vehicle's day to be split across tasks."""
    rows = []
    for run_index in range(150):
        template = {**_random_reading(rng), "vehicle_id": BUSY}
        rows += [
            {**template, "timestamp": at(run_index * 500 + 60 * step)}
            for step in range(8)
        ]
    return rows


def _generate_stuck_clock_readings(rng: random.Random) -> list[Record]:
    """Generate a skewed day of conflicting readings that all share one timestamp."""
    return [
        {**_random_reading(rng), "vehicle_id": STUCK, "timestamp": at(1_200)}
        for _ in range(1_800)
    ]


def _generate_faulty_vehicle_readings() -> list[Record]:
    """Simulate constant pack overheating and a voltage sensor that fails, recovers and fails again."""
    voltage_by_day = {-6: None, -5: 404.0, -4: math.nan, -2: None, -1: None}
    return [
        reading(
            "EV-9100",
            day * DAY + n * 300,
            battery_voltage=voltage,
            battery_temperature=199.0,
        )
        for day, voltage in voltage_by_day.items()
        for n in range(10)
    ]


def _add_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    """Return ``rows`` shuffled with exact duplicates, near duplicates and same-key conflicts."""
    sample_size = len(rows) // 8
    conflicting_rows = [
        {
            **_random_reading(rng),
            "vehicle_id": row["vehicle_id"],
            "timestamp": row["timestamp"],
        }
        for row in rng.choices(rows, k=sample_size)
    ]
    near_duplicates = [
        {**row, "power_consumption": None} for row in rng.choices(rows, k=sample_size)
    ]
    all_rows = (
        rows + rng.choices(rows, k=sample_size) + conflicting_rows + near_duplicates
    )
    rng.shuffle(all_rows)
    return all_rows


def _with_random_timezone(rng: random.Random, row: Record) -> Record:
    tz = timezone(timedelta(seconds=rng.choice([0, 0, 5.5 * HOUR, -8 * HOUR])))
    return {**row, "timestamp": row["timestamp"] and row["timestamp"].astimezone(tz)}


def _with_upload_metadata(rng: random.Random, row: Record) -> Record:
    return {
        **row,
        "upload_id": rng.randrange(3),
        "received_at": at(rng.choice([1, 2]) * DAY),
    }


def _random_registry_record(rng: random.Random, record_id: int) -> Record:
    return {
        "record_id": record_id,
        "vehicle_id": rng.choice(
            [*[BUSY] * 3, STUCK, "EV-9002", "", "EV-9500", "EV-9501"]
        ),
        "model": rng.choice(["Van", "Van", "Van", "van ", None]),
        "manufacture_year": 2021,
        "battery_capacity_kwh": rng.choice([50.0, 50.0, 50.0, 0.0, None]),
        "fleet": rng.choice(["city", "city", "City", None]),
        "region": "Coast",
        "retired": rng.choice([False, False, None, True]),
        "updated_at": at(rng.choice([-DAY, 0]) + rng.randrange(-12, 18) * 300),
    }


def _random_battery_pack(rng: random.Random, pack_id: int) -> Record:
    timestamps = [
        None,
        *map(at, [-180 * DAY, -90 * DAY, -90 * DAY + 1e-6, 0, DAY, 2 * DAY]),
    ]
    return {
        "pack_id": pack_id,
        "vehicle_id": rng.choice(VEHICLE_IDS),
        "rated_kwh": rng.choice([*[50.0] * 8, 0.0, -50.0, None, math.nan, math.inf]),
        "installed_at": rng.choice(timestamps),
        "removed_at": rng.choice([None, *timestamps]),
        "removal_reason": rng.choice(["worn", "fault", "damage", "Worn", None]),
    }


def _random_battery_test(rng: random.Random, test_id: int) -> Record:
    voltages = rng.choices([49.9, 50.0, 50.25, 0.0, None, math.nan], k=rng.randrange(5))
    return {
        "test_id": test_id,
        "pack_id": rng.choice([None, *[10**9 + rng.randrange(210)] * 9]),
        "tested_at": rng.choice([None, at(-90 * DAY), at(-1e-6), at(0), at(DAY)]),
        "capacity_kwh": rng.choice(
            [24.99, 25.0, 41.0, 47.5, 55.0, 55.01, -40.0, None, math.nan]
        ),
        "cycle_count": rng.choice([0, 310, 65_535, None]),
        "battery_temperature": 25.0,
        "module_voltages": rng.choice([voltages, voltages, None]),
    }
