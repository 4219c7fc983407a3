"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_query_plan
from voltrail import session as sessions
from voltrail.operators.messages import decode_for_raw_table
from voltrail.operators.skew import ROWS_PER_TASK_SETTING
from voltrail.queries.catalogue import QUERIES
from voltrail.sources.inputs import Inputs

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000

TIME_SERIES_QUERIES = [
    "charge_starts",
    "charging_sessions",
    "driving_trips",
    "anomaly_episodes",
    "time_weighted_energy",
    "battery_cycles",
    "battery_capacity_estimate",
    "standstill_drain",
    "fleet_energy_as_of",
    "station_usage",
    "dq_odometer",
    "dq_reporting_gaps",
    "dq_position_jumps",
]


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with auto-broadcast and AQE disabled, for static large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_max_method_size(df) -> int:
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


def test_fleet_report_prunes_columns_and_aggregates_before_shuffle(
    at_scale, sample_dir
):
    plan = get_query_plan(QUERIES["top_energy_vehicles"](at_scale, sample_dir))
    assert (
        "struct<vehicle_id:string,timestamp:timestamp,power_consumption:double>" in plan
    )
    assert "IsNotNull(vehicle_id)" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


@pytest.mark.parametrize("rows_per_task", ["10", "1000000"])
@pytest.mark.parametrize("name", TIME_SERIES_QUERIES)
def test_time_series_queries_shuffle_by_slice_without_forced_broadcast(
    at_scale, sample_dir, name, rows_per_task
):
    with sessions.configured(at_scale, ROWS_PER_TASK_SETTING, rows_per_task):
        df = QUERIES[name](at_scale, sample_dir)
    plan = get_query_plan(df, "simple")
    assert (
        len(re.findall(r"hashpartitioning\(vehicle_id#\d+, slice#\w+, \d", plan)) == 1
    )
    assert "Broadcast" not in plan and ("vehicle_key" in plan) == (
        rows_per_task == "10"
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert get_max_method_size(df) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("label_balance", 1),
        ("temperature_distribution", 1),
        ("feature_drift", 1),
        ("abnormal_temperature_vehicles", 2),
    ],
)
def test_percentile_queries_avoid_redundant_scans(
    at_scale, sample_dir, monkeypatch, name, scans
):
    plans = []
    original_write_and_read = sessions._write_and_read

    def record_plan_and_write(df, path):
        plans.append(get_query_plan(df))
        return original_write_and_read(df, path)

    monkeypatch.setattr(sessions, "_write_and_read", record_plan_and_write)
    plans.append(get_query_plan(QUERIES[name](at_scale, sample_dir)))
    assert "".join(plans).count("telemetry.parquet") == scans


def test_decode_parses_once_and_stays_within_jit_limit(at_scale, sample_dir):
    raw_df = decode_for_raw_table(Inputs(at_scale, sample_dir).topic().read())
    for df in (raw_df, QUERIES["parse_messages"](at_scale, sample_dir)):
        assert get_query_plan(df, "simple").count("(?s)^") == 1
        assert get_max_method_size(df) <= JIT_METHOD_SIZE_LIMIT
