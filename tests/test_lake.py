"""Tests for data lake ingestion, partition pruning, compaction and file schema validation."""

from __future__ import annotations

import math
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    ROWS_PER_TASK,
    TODAY,
    YESTERDAY,
    make_arrow_table,
    list_data_files,
    make_fact_df,
    run_with_step_limit,
    make_df,
    reading,
    collect_sorted_tuples,
    values,
)
from voltrail import schemas
from voltrail.plans import lake as jobs
from voltrail.plans.warehouse import refresh
from voltrail.sources.lake import Lake
from voltrail.sources.tables import SchemaMismatchError, Table
from voltrail.sources.warehouse import Warehouse

READINGS = [
    reading(seconds=-1e-6),
    reading("", 0, speed=math.nan),
    *[reading(None, 1)] * 2,
]
NULL_TIMESTAMP_READINGS = [reading(seconds=None)] * 2


def test_ingest_writes_declared_schema_partitioned_by_utc_date(spark, lake, tmp_path):
    assert jobs.ingest(make_df(spark, READINGS + NULL_TIMESTAMP_READINGS), lake) == 2
    files = list_data_files(lake.readings)
    assert [file.parent for file in files] == [
        tmp_path / f"lake/raw/telemetry/date={day}" for day in (YESTERDAY, TODAY)
    ]
    for file in files:
        assert pq.read_schema(file) == make_arrow_table([], schemas.READING).schema
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert values(lake.readings.read(), "speed") == [None, 40.0, 40.0, 40.0]
    assert lake.undated.read().count() == len(NULL_TIMESTAMP_READINGS)


def test_reingest_appends_only_new_rows(spark, lake):
    jobs.ingest(make_df(spark, READINGS + NULL_TIMESTAMP_READINGS), lake)
    assert jobs.ingest(make_df(spark, READINGS + NULL_TIMESTAMP_READINGS), lake) == 0
    next_batch = [
        READINGS[0],
        *[reading("straggler", -5)] * 2,
        reading("tomorrow", DAY),
    ]
    assert jobs.ingest(make_df(spark, next_batch), lake) == 2
    assert (lake.readings.read().count(), lake.undated.read().count()) == (7, 2)


@pytest.mark.parametrize("copies", [3, 3 * ROWS_PER_TASK + 2])
def test_reingest_appends_only_additional_duplicates(spark, lake, copies):
    for rows in ([reading("r")], [*[reading("r")] * copies, reading("s")]):
        jobs.ingest(
            make_df(spark, rows + [{**row, "timestamp": None} for row in rows]), lake
        )
    for table in (lake.readings, lake.undated):
        assert values(table.read(), "vehicle_id") == [*["r"] * copies, "s"]


def test_ingest_rejects_schema_mismatch(spark, lake):
    df = make_df(spark, READINGS)
    for drifted_df in (
        df.drop("odometer"),
        df.withColumn("speed", df.speed.cast("float")),
    ):
        with pytest.raises(SchemaMismatchError):
            jobs.ingest(drifted_df, lake)
    assert lake.readings.is_empty()


def test_date_range_read_prunes_partitions(spark, lake):
    jobs.ingest(make_df(spark, READINGS), lake)
    list_data_files(lake.readings, YESTERDAY)[0].write_bytes(b"spoiled for the test")
    assert jobs.read_as_fact(lake, TODAY, "2025-06-09").count() == 3
    assert jobs.read_as_fact(lake, "2030-01-01", None).count() == 0


@pytest.fixture
def fragmented(spark, lake):
    duplicates = [reading()] * 300
    for upload in range(4):
        rows = [
            reading(f"EV-{n % 5}", (upload - n) * 7) for n in range(40)
        ] + duplicates
        jobs.append_upload(make_df(spark, rows), lake, f"upload-{upload}")
    return lake


def test_compaction_writes_one_sorted_file_per_small_partition(fragmented):
    rows_before = collect_sorted_tuples(fragmented.readings.read())
    assert jobs.compact(fragmented, last=YESTERDAY) == [("2025-06-03", 4, 1)]
    assert jobs.compact(fragmented) == [("2025-06-03", 1, 1), ("2025-06-04", 4, 1)]
    assert collect_sorted_tuples(fragmented.readings.read()) == rows_before
    for file in list_data_files(fragmented.readings):
        keys = [
            (row["vehicle_id"], row["timestamp"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)


def test_compaction_balances_duplicate_rows_across_files_in_large_partition(fragmented):
    partition_bytes = sum(
        file.stat().st_size for file in list_data_files(fragmented.readings, TODAY)
    )
    jobs.compact(fragmented, TODAY, target_bytes=partition_bytes // 2 + 1)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(fragmented.readings, TODAY)
    ]
    assert len(row_counts) == 2 and min(row_counts) > 0.4 * sum(row_counts)


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    files = list_data_files(fragmented.readings)
    monkeypatch.setattr(
        jobs, "_spread_over_files", lambda df, file_counts: df.distinct()
    )
    with pytest.raises(RuntimeError, match="rows per day"):
        jobs.compact(fragmented)
    assert list_data_files(fragmented.readings) == files


def test_schema_check_detects_drift_in_a_single_file(lake):
    valid_table = make_arrow_table([reading()], schemas.READING)
    drift_cases = {
        (None, None): valid_table,
        ("missing_column", "speed"): valid_table.rename_columns({"speed": "Speed"}),
        ("extra_column", "firmware"): valid_table.append_column(
            "firmware", pa.array(["1"])
        ),
        ("wrong_type", "speed"): valid_table.set_column(
            8, "speed", pa.array([1.0], pa.float32())
        ),
        ("wrong_order", "latitude"): valid_table.select([0, 1, 3, 2, *range(4, 12)]),
    }
    for day, drifted_table in enumerate(drift_cases.values(), start=1):
        partition_dir = Path(lake.readings.day_folder(f"2025-06-0{day}").path)
        partition_dir.mkdir(parents=True)
        pq.write_table(valid_table, partition_dir / "a.parquet")
        pq.write_table(drifted_table, partition_dir / "b c.parquet")
    actual = collect_sorted_tuples(jobs.check_schemas(lake))
    assert [row[1:] for row in actual] == [(2, *finding) for finding in drift_cases]


def test_schema_check_compares_parquet_types_and_reports_corrupt_files(lake):
    valid_table = make_arrow_table([reading()], schemas.READING)
    partition_dirs = [
        Path(lake.readings.day_folder(f"2025-06-0{day}").path) for day in (1, 2, 3)
    ]
    for partition_dir in partition_dirs:
        partition_dir.mkdir(parents=True)
        large_string_table = valid_table.set_column(
            0, "vehicle_id", valid_table["vehicle_id"].cast(pa.large_string())
        )
        pq.write_table(
            large_string_table,
            partition_dir / "a.parquet",
            use_deprecated_int96_timestamps=True,
        )
    (partition_dirs[1] / "b.parquet").write_bytes(b"spoiled for the test")
    pq.write_table(
        valid_table.set_column(8, "speed", pa.array([[1.0]])),
        partition_dirs[2] / "b.parquet",
    )
    assert [row[1:] for row in collect_sorted_tuples(jobs.check_schemas(lake))] == [
        (1, None, None),
        (1, "unreadable_file", None),
        (2, "wrong_type", "speed"),
    ]


OLD_READINGS = [
    *[reading(None, -DAY, speed=None)] * 3,
    reading("only in the lake", -2 * DAY),
]


def test_expiry_archives_each_reading_exactly_once_after_interrupted_run(
    spark, tmp_path
):
    for step_limit in count(2, 2):
        root = f"{tmp_path}/{step_limit}"
        lake, fact = Lake(spark, root), Warehouse(spark, root).fact
        jobs.ingest(make_df(spark, [*OLD_READINGS, reading("recent")]), lake)
        fact.replace(make_fact_df(spark, OLD_READINGS[:1]))
        finished = run_with_step_limit(
            step_limit, lambda: jobs.expire_partitions(lake, fact, TODAY, 1)
        )
        jobs.expire_partitions(lake, fact, TODAY, 1)
        assert values(lake.readings.read(), "vehicle_id") == ["recent"]
        assert collect_sorted_tuples(fact.read()) == collect_sorted_tuples(
            make_fact_df(spark, OLD_READINGS), *schemas.FACT.names
        )
        if finished:
            break


def test_expiry_keeps_partition_if_archiving_fails(spark, lake, warehouse, monkeypatch):
    jobs.ingest(make_df(spark, OLD_READINGS), lake)
    monkeypatch.setattr(Table, "append", lambda *args: 0)
    with pytest.raises(RuntimeError, match="still lacks"):
        jobs.expire_partitions(lake, warehouse.fact, TODAY, 1)
    assert lake.readings.read().count() == len(OLD_READINGS)


def test_refresh_preserves_expired_partitions_and_adds_late_arriving_rows(
    spark, lake, warehouse
):
    jobs.ingest(make_df(spark, [*OLD_READINGS, reading("recent")]), lake)
    warehouse.fact.replace(make_fact_df(spark, [reading("gone", DAY)]))
    assert jobs.expire_partitions(lake, warehouse.fact, TODAY, 1) == {
        "2025-06-02": 1,
        "2025-06-03": 3,
    }
    jobs.ingest(make_df(spark, [reading("straggler", -DAY)]), lake)
    for _ in range(2):
        refresh(lake, warehouse)
    vehicle_ids = ["only in the lake", "recent", "straggler"]
    assert values(warehouse.fact.read(), "vehicle_id") == [None] * 3 + vehicle_ids
    assert values(warehouse.vehicles.read(), "vehicle_id") == [None, *vehicle_ids]
