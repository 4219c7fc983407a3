"""Boundary tests for column functions, with hand-computed expected values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    DAY,
    TODAY,
    YESTERDAY,
    make_fact_df,
    reading,
    collect_sorted_tuples,
    values,
)
from voltrail.functions import battery, clock, vehicles
from voltrail.functions.numbers import finite, round_half_away_from_zero
from voltrail.functions.rules import Limits
from voltrail.operators.anomalies import with_anomaly_flags
from voltrail.operators.vehicles import vehicle_dimension


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    results = spark.range(1).select([column_fn(lit(value)) for value in cases]).first()
    assert dict(zip(cases, results)) == cases


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125: 0.13,
        2.675: 2.68,
        1.00499999: 1.0,
        -0.001: 0.0,
    }
    assert_function_outputs(
        spark, lambda value: round_half_away_from_zero(value, 2), cases
    )


def test_rounds_large_values_without_overflow(spark):
    cases = {
        33554432.125: 33554432.13,
        -33554432.125: -33554432.13,
        1e307: 1e307,
        None: None,
    }
    assert_function_outputs(
        spark, lambda value: round_half_away_from_zero(value.cast("double"), 2), cases
    )


def test_non_finite_values_become_null(spark):
    assert_function_outputs(
        spark, finite, {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308}
    )


def test_health_score_has_a_floor_but_no_cap(spark):
    assert_function_outputs(
        spark, battery.health_score, {20.0: 110.0, 30.03: 89.9, 80.0: 0.0, None: None}
    )


def test_dates_use_utc_regardless_of_session_timezone(spark):
    before_epoch = -(TODAY - date(1970, 1, 1)).days * DAY - 0.5
    fact_df = make_fact_df(
        spark, [reading(seconds=s) for s in (before_epoch, -1e-6, 0, DAY - 1e-6)]
    )
    assert values(fact_df, "event_date") == [
        date(1969, 12, 31),
        YESTERDAY,
        TODAY,
        TODAY,
    ]
    assert fact_df.filter(clock.is_on_utc_date("timestamp", TODAY)).count() == 2


@pytest.mark.parametrize("seconds", [0, -300, 7_000])
def test_bucket_interval_must_evenly_divide_a_day(seconds):
    with pytest.raises(ValueError, match="divide"):
        clock.time_buckets_per_day(seconds)


def test_vehicle_attributes_are_derived_from_numeric_id_suffix(spark):
    null_attributes = (None,) * 5
    expected = {
        "EV-0000": ("Model A", 2019, 40.0, "north", "Maharashtra"),
        "EV-0042": ("Model C", 2019, 75.0, "east", "Tamil Nadu"),
        "7-" + "0" * 30 + "5": ("Model B", 2024, 60.0, "south", "Karnataka"),
        f"EV-{2**63 - 1}": ("Model D", 2020, 90.0, "west", "Gujarat"),
        **dict.fromkeys(
            [f"EV-{2**63}", "EV-1\n", "EV-1 ", "EV-１", "spare", "", None],
            null_attributes,
        ),
    }
    dimension_df = vehicle_dimension(
        make_fact_df(spark, [reading(vehicle_id) for vehicle_id in expected] * 2)
    )
    assert {row[0]: row[1:] for row in collect_sorted_tuples(dimension_df)} == expected


def test_normalises_malformed_vehicle_ids(spark):
    resolvable = dict.fromkeys(
        ["EV-0042", "ev-42", " EV-0042\n", "EV-００４２"], "EV-0042"
    )
    unresolvable = dict.fromkeys(["", "EV-", "bus-42", "EV-" + "9" * 20])
    assert_function_outputs(
        spark,
        vehicles.intended_id,
        {**resolvable, **unresolvable, "ev-12345": "EV-12345"},
    )


ALL_REASONS = "battery_temp_high,motor_temp_high,low_soc_while_driving"


@pytest.mark.parametrize(
    ("changes", "live", "nightly"),
    [
        (
            dict(battery_temperature=38.0, motor_temperature=70.0),
            (False, None),
            (False, ""),
        ),
        (dict(battery_soc=15.0), (False, None), (False, "")),
        (dict(battery_soc=10.0, speed=0.0), (False, None), (False, "")),
        (dict(battery_soc=10.0, charging_status=True), (False, None), (False, "")),
        (dict(battery_temperature=math.nan), (False, None), (None, "")),
        (
            dict(battery_soc=10.0, charging_status=None),
            (True, "low_soc_while_driving"),
            (None, ""),
        ),
        (
            dict(battery_temperature=38.01, motor_temperature=70.01, battery_soc=14.99),
            (True, ALL_REASONS),
            (True, ALL_REASONS),
        ),
    ],
)
def test_anomaly_flags_for_live_and_nightly_rules(spark, changes, live, nightly):
    fact_df = make_fact_df(spark, [reading(**changes)])
    flag_columns = ("is_anomaly", "anomaly_reason")
    assert collect_sorted_tuples(with_anomaly_flags(fact_df), *flag_columns) == [live]
    assert collect_sorted_tuples(
        with_anomaly_flags(fact_df, keep_unknown=True), *flag_columns
    ) == [nightly]


def test_anomaly_thresholds_are_configurable(spark):
    flagged_df = with_anomaly_flags(
        make_fact_df(spark, [reading()]), Limits(29.0, 49.0, 61.0)
    )
    assert values(flagged_df, "anomaly_reason") == [ALL_REASONS]
