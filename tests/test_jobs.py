"""Tests that batch jobs on stored tables preserve unaffected data and are idempotent."""

from __future__ import annotations

import logging

import pytest

from tests.support import (
    DAY,
    TODAY,
    YESTERDAY,
    assert_same_rows,
    at,
    list_data_files,
    make_fact_df,
    run_with_step_limit,
    make_df,
    reading,
    collect_records,
    collect_sorted_tuples,
    values,
)
from voltrail import schemas
from voltrail.models.logistic import LogisticModel, SingleClassError
from voltrail.operators.health import battery_health
from voltrail.operators.registry import filter_in_service
from voltrail.plans import enrichment, health, late, scoring
from voltrail.plans.lake import ingest
from voltrail.plans.nightly import STEPS, NightlyRun
from voltrail.plans.restatement import restate
from voltrail.plans.warehouse import curate, load_registry, refresh
from voltrail.sources.inputs import Inputs
from voltrail.sources.tables import Table
from voltrail.sources.warehouse import Warehouse


def make_uploads_df(spark, upload_id: int, *readings):
    rows = [
        {**row, "upload_id": upload_id, "received_at": at(upload_id * DAY)}
        for row in readings
    ]
    return make_df(spark, rows, schemas.LATE_READING)


def test_nightly_rerun_produces_same_counts(spark, lake, warehouse, sample_dir, caplog):
    job = NightlyRun(Inputs(spark, sample_dir).readings(), lake, warehouse, TODAY)
    with caplog.at_level(logging.INFO, "voltrail"):
        (first_summary,) = collect_records(job.run())
    assert all(f"finished {step}" in caplog.text for step in STEPS)
    assert (
        first_summary["lake_rows"] + first_summary["rejected_rows"]
        == job.readings.count()
    )
    assert collect_records(job.run()) == [first_summary]


def test_failed_step_aborts_nightly_run(spark, lake, warehouse):
    with pytest.raises(SingleClassError):
        NightlyRun(make_df(spark, [reading()]), lake, warehouse, TODAY).run()
    assert values(warehouse.features.read(), "health_score") == [100.0]
    assert warehouse.anomaly_model.is_empty() and warehouse.predictions.is_empty()


def test_refresh_removes_rows_missing_from_lake(spark, lake, warehouse):
    for table in (warehouse.raw, warehouse.fact):
        table.replace(make_fact_df(spark, [reading("gone", -DAY)]))
    ingest(make_df(spark, [reading()]), lake)
    refresh(lake, warehouse)
    for table in (warehouse.raw, warehouse.fact, warehouse.vehicles):
        assert values(table.read(), "vehicle_id") == ["EV-0001"]


def test_enrich_day_clears_partition_when_day_has_no_readings(spark, warehouse):
    history_df = make_fact_df(spark, [reading(seconds=-DAY), reading(seconds=0)])
    enrichment.enrich_history(history_df, warehouse.enriched)
    warehouse.fact.replace(make_fact_df(spark, [reading(seconds=-DAY)]))
    enrichment.enrich_day(warehouse, TODAY)
    assert values(warehouse.enriched.read(), "event_date") == [YESTERDAY]


def test_refresh_health_returns_row_counts_and_writes_configured_format(
    spark, lake, tmp_path
):
    rows = [
        reading(),
        reading(power_consumption=-24.0, charging_status=True),
        reading(None),
    ]
    ingest(make_df(spark, rows), lake)
    table = Table(spark, str(tmp_path / "health"), schemas.HEALTH, format="json")
    assert health.refresh_health(lake, table) == (3, 2)
    columns = ["vehicle_id", "total_energy_kwh", "total_charged_kwh", "charging_hours"]
    assert collect_sorted_tuples(table.read(), *columns) == [
        (None, 1.0, 0.0, 0.0),
        ("EV-0001", 1.0, 2.0, 0.08),
    ]


def test_incremental_health_matches_full_recompute(spark, warehouse):
    history_rows = [
        reading("quiet"),
        reading(None),
        reading(battery_temperature=30.004),
    ]
    new_rows = [
        reading(None),
        reading(battery_temperature=30.007),
        reading("new", speed=None),
    ]
    health.add_batch(make_df(spark, history_rows), "history", warehouse)
    for _ in range(2):
        health.add_uploads(make_uploads_df(spark, 1, *new_rows), warehouse)
    assert_same_rows(
        warehouse.health.read(),
        battery_health(make_fact_df(spark, history_rows + new_rows)),
    )


def test_health_update_after_full_refresh_matches_full_recompute(
    spark, lake, warehouse
):
    history_rows = [reading(seconds=n) for n in range(5)]
    new_rows = [reading(power_consumption=60.0)]
    ingest(make_df(spark, history_rows), lake)
    health.refresh_health(lake, warehouse.health)
    health.add_uploads(make_uploads_df(spark, 1, *new_rows), warehouse)
    assert collect_sorted_tuples(
        warehouse.health.read(), "total_readings", "total_energy_kwh"
    ) == [(6, 10.0)]


def test_health_update_raises_when_totals_are_missing(spark, warehouse):
    warehouse.health.replace(battery_health(make_fact_df(spark, [reading()] * 5)))
    with pytest.raises(health.MissingTotalsError):
        health.add_batch(make_df(spark, [reading()]), "batch", warehouse)
    assert values(warehouse.health.read(), "total_readings") == [5]


def test_same_day_uploads_are_counted_exactly_once_after_crashes(spark, warehouse):
    first_upload_df = make_uploads_df(spark, 1, reading())
    both_uploads_df = first_upload_df.union(
        first_upload_df.withColumn("upload_id", first_upload_df.upload_id + 1)
    )
    health.add_uploads(first_upload_df, warehouse)
    for max_steps in (5, 7):
        assert not run_with_step_limit(
            max_steps, lambda: health.add_uploads(both_uploads_df, warehouse)
        )
    health.add_uploads(both_uploads_df, warehouse)
    assert values(warehouse.health.read(), "total_readings") == [2]


def make_scored_warehouse(spark, root: str, readings: list) -> Warehouse:
    """Build a warehouse scored by a model that predicts 0.5 at 40 degrees and higher above that."""
    warehouse = Warehouse(spark, root)
    warehouse.fact.replace(make_fact_df(spark, readings))
    enrichment.enrich_history(
        warehouse.fact.read(), warehouse.enriched, keep_unknown=True
    )
    scoring.refresh_features(scoring.summarise_days(warehouse.fact.read()), warehouse)
    LogisticModel({"max_batt_temp": 1.0}, {"max_batt_temp": 0.0}, -40.0).save(
        warehouse.anomaly_model
    )
    scoring.refresh_predictions(warehouse)
    return warehouse


def test_restatement_matches_rebuild_and_is_idempotent_after_crash(spark, tmp_path):
    def make_reading(vehicle_id: str, temperature: float, seconds: float = 0):
        return reading(vehicle_id, seconds, battery_temperature=temperature)

    unchanged_rows = [make_reading("earlier", 39.0, -DAY), make_reading("same", 40.0)]
    late_rows = [
        make_reading("cooled", 30.0),
        make_reading("heated", 42.0),
        make_reading("new", 41.0),
    ]
    initial_rows = [
        *unchanged_rows,
        *[make_reading("cooled", 60.0)] * 2,
        make_reading("heated", 30.0),
    ]
    warehouse = make_scored_warehouse(spark, f"{tmp_path}/restated", initial_rows)
    partitioned_tables = warehouse.fact, warehouse.enriched, warehouse.predictions
    unaffected_files = [
        list_data_files(table, YESTERDAY) for table in partitioned_tables
    ]

    late_df = make_uploads_df(spark, 1, *late_rows)
    assert not run_with_step_limit(17, lambda: restate(late_df, warehouse))
    for _ in range(2):
        restate(late_df, warehouse)
        assert collect_sorted_tuples(warehouse.restatement.read()) == [
            ("cooled", TODAY, True, 1, 2, 0, 30.0, 1.0, 0.0, "withdrawn"),
            ("earlier", YESTERDAY, False, 1, 1, 1, 39.0, 0.2689, 0.2689, None),
            ("heated", TODAY, True, 1, 0, 1, 42.0, 0.0, 0.8808, "raised"),
            ("new", TODAY, True, 1, 0, 1, 41.0, None, 0.7311, "raised"),
            ("same", TODAY, False, 1, 1, 1, 40.0, 0.5, 0.5, None),
        ]
    assert [
        list_data_files(table, YESTERDAY) for table in partitioned_tables
    ] == unaffected_files
    rebuilt_warehouse = make_scored_warehouse(
        spark, f"{tmp_path}/rebuilt", unchanged_rows + late_rows
    )
    for name in ("enriched", "features", "predictions"):
        expected_df = (
            getattr(rebuilt_warehouse, name).read().drop("processed_at", "refreshed_at")
        )
        assert_same_rows(getattr(warehouse, name).read(), expected_df)


def test_merge_keeps_latest_upload_regardless_of_merge_order(spark, warehouse):
    warehouse.fact.replace(
        make_fact_df(spark, [reading(seconds=-DAY), reading(), reading()])
    )
    unaffected_files = list_data_files(warehouse.fact, YESTERDAY)
    latest_upload_df = make_uploads_df(spark, 2, reading(speed=None), reading(None))
    for upload_df in (
        latest_upload_df,
        make_uploads_df(spark, 1, reading(speed=99.0)),
        latest_upload_df,
    ):
        late.merge_late_readings(upload_df, warehouse)
    actual_rows = collect_sorted_tuples(
        warehouse.corrected_fact.read(), "event_date", "speed", "upload_id"
    )
    assert actual_rows == [(YESTERDAY, 40.0, None), (TODAY, None, 2)]
    assert list_data_files(warehouse.fact, YESTERDAY) == unaffected_files
    assert warehouse.keyless_uploads.read().count() == 1


def test_correction_lowers_daily_maximum(spark, warehouse):
    warehouse.fact.replace(
        make_fact_df(spark, [reading(battery_temperature=99.0), reading("other")])
    )
    late.rebuild_daily_measures(warehouse)
    correction_df = make_uploads_df(spark, 1, reading(battery_temperature=31.0))
    for _ in range(2):
        late.merge_late_readings(correction_df, warehouse)
        late.recompute_affected_days(correction_df, warehouse)
    actual_rows = collect_sorted_tuples(
        warehouse.daily.read(), "vehicle_id", "max_batt_temp", "recomputed"
    )
    assert actual_rows == [("EV-0001", 31.0, True), ("other", 30.0, False)]


def test_curation_accounts_for_every_row(spark, warehouse):
    retained_row = reading(speed=50.0)
    rows = [
        retained_row,
        retained_row,
        retained_row,
        reading(),
        reading(speed=-1.0, battery_soc=101.0),
        reading("", None),
    ]
    curate(make_df(spark, rows), warehouse)
    assert collect_records(warehouse.curated.read()) == [
        {**retained_row, "event_date": TODAY}
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_readings.read(), "reasons", "speed"
    ) == [
        ("no_vehicle_id,no_timestamp", 40.0),
        ("repeat", 40.0),
        ("repeat", 50.0),
        ("repeat", 50.0),
        ("soc_range,speed_nonnegative", -1.0),
    ]


def test_stale_record_does_not_reactivate_retired_vehicle(spark, warehouse):
    retirement_record = {
        "record_id": 1,
        "vehicle_id": "a",
        "retired": True,
        "updated_at": at(9),
    }
    stale_record = {
        "record_id": 2,
        "vehicle_id": "a",
        "retired": False,
        "updated_at": at(0),
    }
    other_record = {"record_id": 3, "vehicle_id": "b", "updated_at": at(0)}
    for batch in (
        [retirement_record],
        [stale_record, other_record],
        [stale_record, other_record],
    ):
        load_registry(make_df(spark, batch, schemas.REGISTRY_RECORD), warehouse)
    assert values(filter_in_service(warehouse.registry.read()), "vehicle_id") == ["b"]
