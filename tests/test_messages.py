"""Tests for message decoding (against Python's JSON parser) and encoding (by round trip).

All payloads are synthetic, and most are deliberately malformed.
"""

from __future__ import annotations

import json
import math
import random
import re
import time
from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.support import (
    at,
    make_df,
    make_message,
    reading,
    collect_records,
    collect_sorted_tuples,
    values,
    write_inputs,
)
from voltrail import schemas
from voltrail.operators import messages
from voltrail.plans.messages import publish, quarantine_rejects
from voltrail.queries.messages import publish_capped
from voltrail.sources.topic import Topic, from_kafka

REQUIRED_FIELDS_JSON = '"vehicle_id": "EV-1", "timestamp": "2025-06-04T00:00:00Z"'
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
COLUMN_TYPES = {
    "vehicle_id": "string",
    "timestamp": "string",
    "charging_status": "boolean",
    **dict.fromkeys(schemas.MEASURES, "number"),
}

JSON_VALUE_CASES = [
    *[
        "null",
        "true",
        "false",
        "0",
        "-0",
        "7",
        "-7",
        "7.0",
        "1e2",
        "1e999",
        "007",
        "+1",
        ".5",
    ],
    *[
        "1" * 25,
        "0.1234567890123456789012",
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "+INF",
    ],
    *[
        '""',
        '" "',
        '"7"',
        '"true"',
        '"NaN"',
        '"\'"',
        '"a,b"',
        r'"\"\\\u00e9"',
        '"INF"',
        "'x'",
    ],
    *["[]", "[1]", '{"speed": 9}', f'"{"x" * 60_000}"', json.dumps('"' * 30_000)],
]
TIMESTAMP_CASES = [
    *[
        "2025-06-04T05:30:00+05:30",
        "2025-06-04T00:00:00.1",
        "2025-06-04T00:00:00-23:59",
    ],
    *["2024-02-29T23:59:59.999999Z", "1969-12-31T23:59:59.5Z", "1500-01-01T00:00:00Z"],
    *[
        "2025-06-04",
        "2025-06-04 00:00:00",
        "2025-02-29T00:00:00",
        "2025-06-04T00:00:60Z",
        "epoch",
    ],
    *[
        "2025-06-04T00:00:00.1234567Z",
        "2025-06-04T00:00:00+0530",
        "2025-06-04T00:00:00Z\\n",
    ],
]
PAYLOAD_TEMPLATES = [
    *[
        " %s\r\n",
        "%s x",
        "%s%%s",
        "%s,{}",
        "[%s]",
        "%s]",
        "\ufeff%s",
        "%s // c",
        "%s\0",
    ],
    *['%s, {"end": 0}]}', '%s], "elements": [{}', '%s], "fault": ['],
]
# Each field exceeds one of the limits of Spark's JSON parser.
OVERSIZE_FIELDS = [
    f'"{"n" * 60_000}": 1',
    f'"deep": {"[" * 1_100}{"]" * 1_100}',
    f'"long": {"7" * 1_100}',
]


def generate_payloads() -> list[bytes]:
    minimal_json = f"{{{REQUIRED_FIELDS_JSON}}}"
    edge_cases = [
        *[
            "",
            " ",
            "{}",
            *JSON_VALUE_CASES,
            f'{{{REQUIRED_FIELDS_JSON}, "end": 1, "fault": 2, "\'speed": 3, "Speed": 4}}',
        ],
        *[
            (template % minimal_json).replace("%s", minimal_json)
            for template in PAYLOAD_TEMPLATES
        ],
        *[
            f'{{{REQUIRED_FIELDS_JSON}, "timestamp": "{timestamp}"}}'
            for timestamp in TIMESTAMP_CASES
        ],
        *[
            f'{{{REQUIRED_FIELDS_JSON}, "speed": 1, "{name}": {value}}}'
            for name in (
                "vehicle_id",
                "timestamp",
                r"sp\u0065ed",
                "charging_status",
                "other",
            )
            for value in JSON_VALUE_CASES
        ],
    ]
    valid_payload = make_message(0, reading(seconds=0.25, odometer=None))["payload"]
    rng = random.Random(3)
    fuzzed_payloads = []
    for _ in range(3_000):
        start = rng.randrange(len(valid_payload) + 1)
        inserted = bytes(
            rng.choices(b"\"'\\,:{}[] \n0-.e9Z\xff\xc3\xa9", k=rng.randrange(3))
        )
        fuzzed_payloads.append(
            valid_payload[:start]
            + inserted
            + valid_payload[start + rng.choice([0, 1, 1, 20]) :]
        )
    base_payloads = [text.encode() for text in edge_cases] + fuzzed_payloads
    # Repeat each payload with an oversize field that only the fallback parser can handle.
    oversize_payloads = [
        payload.replace(b"{", b"{%b, " % OVERSIZE_FIELDS[2].encode(), 1)
        for payload in base_payloads
    ]
    parser_limit_cases = [
        *(f"{{{REQUIRED_FIELDS_JSON}, {field}}}" for field in OVERSIZE_FIELDS),
        "[" * 1_100 + "]" * 1_100,
    ]
    return (
        base_payloads
        + oversize_payloads
        + [text.encode() for text in parser_limit_cases]
    )


def parse(payload: bytes) -> dict | str:
    """Parse ``payload`` as a JSON object, or return the fault code if it isn't one."""
    try:
        value = json.loads(payload.decode())
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_json"
    return value if isinstance(value, dict) else "not_object"


def reference_parse_timestamp(text: object) -> datetime | None:
    if not isinstance(text, str) or not TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def expected_reading(fields: dict) -> dict:
    valid_fields = {
        n: v for n, v in fields.items() if JSON_TYPES[type(v)] == COLUMN_TYPES.get(n)
    }
    row = {name: valid_fields.get(name) for name in COLUMN_TYPES}
    for name in valid_fields.keys() & schemas.MEASURES:
        row[name] = float(row[name]) if math.isfinite(row[name]) else None
    if type(fields.get("vehicle_id")) is int and fields["vehicle_id"]:
        row["vehicle_id"] = str(fields["vehicle_id"])
    return {**row, "timestamp": reference_parse_timestamp(row["timestamp"])}


@pytest.fixture(scope="module")
def sent(spark):
    return make_df(
        spark,
        [
            make_message(*indexed_payload)
            for indexed_payload in enumerate(generate_payloads())
        ],
        schemas.MESSAGE,
    )


def test_decode_matches_strict_reference_parser(sent):
    fault_counts = Counter()
    for row in collect_records(messages.decode(sent)):
        expected = parse(row["payload"])
        if isinstance(expected, dict):
            expected_row = expected_reading(expected)
            assert {name: row[name] for name in expected_row} == expected_row, row[
                "payload"
            ]
            expected = None if expected_row["timestamp"] else "bad_timestamp"
            expected = expected if expected_row["vehicle_id"] else "bad_vehicle_id"
        assert row["fault"] == expected, row["payload"]
        fault_counts[expected] += 1
    assert len(fault_counts) == 6


def test_oversize_unknown_or_mistyped_fields_do_not_invalidate_message(spark):
    fields = [
        *OVERSIZE_FIELDS,
        f'"speed": {"[" * 30_000}{"]" * 30_000}',
        f'"speed": 1.{"0" * 2_000}',
    ]
    rows = [
        make_message(n, f"{{{REQUIRED_FIELDS_JSON}, {field}}}")
        for n, field in enumerate(fields)
    ]
    valid_df = messages.parse_valid_readings(make_df(spark, rows, schemas.MESSAGE))
    assert collect_sorted_tuples(valid_df, "message_id", "speed") == [
        *((n, None) for n in range(4)),
        (4, 1.0),
    ]


def test_truncated_payload_with_escaped_quotes_decodes_in_linear_time(spark):
    # In quadratic time, the longer payload would take about an hour.
    truncated_payloads = [
        f'{{{REQUIRED_FIELDS_JSON}, "note": "' + '\\"' * num_quotes
        for num_quotes in (30_000, 300_000)
    ]
    messages_df = make_df(
        spark,
        [
            make_message(*indexed_payload)
            for indexed_payload in enumerate(truncated_payloads)
        ],
        schemas.MESSAGE,
    )
    start_time = time.monotonic()
    assert values(messages.decode(messages_df), "fault") == ["not_json"] * 2
    assert time.monotonic() - start_time < 20


def test_decode_for_raw_table_flags_type_mismatches(sent):
    for row in collect_records(messages.decode_for_raw_table(sent)):
        expected = fields = parse(row["payload"])
        if isinstance(fields, dict):
            field_types = {
                name: JSON_TYPES[type(fields.get(name))] for name in COLUMN_TYPES
            }
            has_wrong_type = any(
                json_type not in ("null", COLUMN_TYPES[n])
                for n, json_type in field_types.items()
            )
            has_bad_timestamp = field_types[
                "timestamp"
            ] == "string" and not reference_parse_timestamp(fields["timestamp"])
            expected = (
                "wrong_type"
                if has_wrong_type
                else "bad_timestamp" if has_bad_timestamp else None
            )
        assert row["fault"] == expected, row["payload"]


def test_field_profile_counts_each_message_once(sent):
    objects = [
        fields for fields in map(parse, generate_payloads()) if isinstance(fields, dict)
    ]
    counts = Counter(
        (n, JSON_TYPES[type(v)]) for fields in objects for n, v in fields.items()
    )
    profile_df = messages.profile_fields(sent.union(sent))
    assert collect_sorted_tuples(
        profile_df, "field", "json_type", "known", "messages"
    ) == sorted(
        (name, json_type, name in COLUMN_TYPES, count)
        for (name, json_type), count in counts.items()
    )


def test_published_readings_round_trip_exactly(spark, tmp_path):
    edge_cases = [
        reading(
            'EV-"1"\n\\é🔋', 0.000001, speed=1e-7, odometer=0.1 + 0.2, latitude=1e300
        ),
        reading(
            "EV-2", -60 * 365 * 86_400 + 0.5, charging_status=None, battery_soc=None
        ),
        reading("ev-3 ", 1),
    ]
    topic = Topic(spark, str(tmp_path / "topic"))
    assert publish(make_df(spark, [*edge_cases, reading(seconds=None)]), topic) == 3
    decoded_df = messages.parse_valid_readings(topic.read()).select(
        schemas.READING.names
    )
    assert collect_records(decoded_df.orderBy("vehicle_id")) == edge_cases


def test_payload_has_all_fields_in_schema_order_with_nulls_and_utc_timestamps(
    spark, tmp_path
):
    topic = Topic(spark, str(tmp_path / "topic"))
    publish(
        make_df(spark, [reading(None, 1, speed=math.nan), reading("EV-1", 1.5)]), topic
    )
    payload_with_id, payload_without_id = map(
        json.loads, values(topic.read(), "payload")
    )
    assert list(payload_without_id) == schemas.READING.names
    assert (payload_without_id["vehicle_id"], payload_without_id["speed"]) == (
        None,
        None,
    )
    assert payload_without_id["timestamp"] == "2025-06-04T00:00:01+00:00"
    assert payload_with_id["timestamp"] == "2025-06-04T00:00:01.500000+00:00"


def test_message_ids_are_unique_across_batches(spark, tmp_path):
    topic = Topic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        publish(make_df(spark, [reading()] * 20), topic)
    assert len(set(values(topic.read(), "message_id"))) == 40


@pytest.mark.parametrize("limit", [0, 50, 500])
def test_publish_capped_selects_first_readings_by_vehicle_and_timestamp(
    spark, tmp_path, limit
):
    sorted_keys = [
        (vehicle, n // 2) for vehicle in ("", "EV-2", "ev-1", None) for n in range(30)
    ]
    rows = [
        reading(*key) for key in random.Random(1).sample(sorted_keys, len(sorted_keys))
    ]
    published_df = publish_capped(
        spark, write_inputs(tmp_path, {"telemetry": rows}), limit
    )
    assert collect_sorted_tuples(
        published_df, "position", "vehicle_id", "timestamp"
    ) == [
        (position, vehicle, at(n))
        for position, (vehicle, n) in enumerate(sorted_keys[:limit], 1)
    ]


@pytest.mark.parametrize("limit", [1_234, 5_000])
def test_limit_spanning_multiple_tasks_selects_first_readings(spark, tmp_path, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = Topic(session, str(tmp_path / "topic"))
    rows = [reading(seconds=n) for n in random.Random(1).sample(range(3_000), 3_000)]
    assert publish(make_df(session, rows), topic, limit) == min(limit, 3_000)
    published_rows = collect_sorted_tuples(
        messages.parse_valid_readings(topic.read()), "message_id", "timestamp"
    )
    assert [timestamp for _, timestamp in published_rows] == [
        at(n) for n in range(min(limit, 3_000))
    ]
    assert len(topic.read().inputFiles()) > 1


def test_quarantine_preserves_payloads_and_is_idempotent(spark, warehouse):
    malformed = make_message(1, b"\xff{")
    deliveries_df = make_df(
        spark, [malformed, malformed, make_message(2, reading())], schemas.MESSAGE
    )
    for _ in range(2):
        quarantine_rejects(deliveries_df, warehouse.rejected_messages)
    quarantined_rows = collect_sorted_tuples(
        warehouse.rejected_messages.read(), "payload", "reason", "deliveries"
    )
    assert quarantined_rows == [(b"\xff{", "not_utf8", 2)]


def test_kafka_records_get_unique_message_ids(spark):
    rows = [(0, 5, at(0), b"{}"), (1, 5, at(0), None)]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    kafka_df = spark.createDataFrame(rows, schema)
    assert collect_sorted_tuples(from_kafka(kafka_df), "message_id", "payload") == [
        (5, b"{}"),
        (2**48 + 5, b""),
    ]
