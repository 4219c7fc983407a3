"""Table layout and crash recovery: an interrupted write must never lose or duplicate rows."""

from __future__ import annotations

import dataclasses
import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.support import (
    DAY,
    TODAY,
    YESTERDAY,
    list_data_files,
    make_fact_df,
    run_with_step_limit,
    reading,
    collect_sorted_tuples,
    values,
)
from voltrail import schemas
from voltrail.schemas import READING_KEY, VEHICLE_DAY
from voltrail.sources import lease
from voltrail.sources.tables import SchemaMismatchError, Table

EXISTING_ROWS = [reading("kept", -DAY), reading("kept", 0), reading(None, 0, speed=1.0)]
INCOMING_ROWS = [reading(None, 0, speed=2.0), reading("new", DAY)]


@pytest.fixture
def table(spark, warehouse):
    warehouse.fact.replace(make_fact_df(spark, EXISTING_ROWS))
    return warehouse.fact


def test_date_partition_files_are_sorted_by_vehicle_and_timestamp(spark, warehouse):
    rows = [reading(f"EV-{n % 7}", -n * 400) for n in range(400)]
    warehouse.fact.replace(make_fact_df(spark, rows))
    assert warehouse.fact.days() == ["2025-06-02", "2025-06-03", "2025-06-04"]
    for file in list_data_files(warehouse.fact):
        keys = [
            tuple(row.values())
            for row in pq.read_table(file, columns=READING_KEY).to_pylist()
        ]
        assert keys == sorted(keys)


def test_replace_removes_existing_partitions(spark, table):
    table.replace(make_fact_df(spark, [reading("new", 0)]))
    assert collect_sorted_tuples(table.read(), *VEHICLE_DAY) == [("new", TODAY)]


@pytest.mark.parametrize("new", [[], ["new"]])
def test_replace_day_overwrites_only_target_partition(spark, table, new):
    other_files = list_data_files(table, YESTERDAY)
    table.replace_day(
        make_fact_df(spark, [*map(reading, new), reading("stray", -DAY)]), TODAY
    )
    assert values(table.read_days([TODAY]), "vehicle_id") == new
    assert list_data_files(table, YESTERDAY) == other_files


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, table):
    other_files = list_data_files(table, YESTERDAY)
    table.upsert(make_fact_df(spark, INCOMING_ROWS), READING_KEY)
    assert values(table.read(), "speed") == [2.0, 40.0, 40.0, 40.0]
    assert list_data_files(table, YESTERDAY) == other_files


def test_replace_groups_can_empty_a_partition(spark, table):
    table.replace_groups(
        make_fact_df(spark, EXISTING_ROWS[:2]).select(VEHICLE_DAY),
        make_fact_df(spark, []),
    )
    assert collect_sorted_tuples(table.read(), *VEHICLE_DAY) == [(None, TODAY)]


def test_append_rejects_column_type_mismatch(spark, table):
    df = make_fact_df(spark, INCOMING_ROWS)
    with pytest.raises(SchemaMismatchError):
        table.append(df.withColumn("speed", df.speed.cast("string")))
    assert table.read().count() == len(EXISTING_ROWS)


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_load_name_must_be_a_valid_filename(spark, warehouse, name):
    with pytest.raises(ValueError, match="name a load"):
        warehouse.fact.append(make_fact_df(spark, INCOMING_ROWS), name)


def test_retried_tasks_write_each_row_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Failure made up for the test")

    df = spark.range(50_000, numPartitions=2)
    table = Table(spark, str(tmp_path / "numbers"), df.schema)
    table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert values(table.read(), "id") == list(range(50_000))


def test_table_supports_orc_format(spark, tmp_path):
    table = Table(spark, str(tmp_path / "raw"), schemas.RAW, "event_date", format="orc")
    table.append(make_fact_df(spark, EXISTING_ROWS))
    assert {file.suffix for file in list_data_files(table)} == {".orc"}
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_fact_df(spark, EXISTING_ROWS)
    )


@pytest.mark.parametrize(
    "day, buckets", [("event_date", None), ("event_date", 3), (None, None)]
)
@pytest.mark.parametrize("merging", [False, True])
def test_load_is_idempotent_after_failure_at_any_step(
    spark, tmp_path, day, buckets, merging
):
    def load(table: Table) -> None:
        if merging:
            table.merge(
                make_fact_df(spark, INCOMING_ROWS),
                lambda old, new: old.unionByName(new),
                "load",
            )
        else:
            table.append(make_fact_df(spark, INCOMING_ROWS), "load")

    for step_limit in count():
        table = Table(
            spark, f"{tmp_path}/table-{step_limit}", schemas.RAW, day, buckets=buckets
        )
        table.replace(make_fact_df(spark, EXISTING_ROWS))
        finished = run_with_step_limit(step_limit, lambda: load(table))
        load(table)
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
            make_fact_df(spark, EXISTING_ROWS + INCOMING_ROWS)
        )
        if finished:
            break
    assert step_limit >= 3


def test_merge_writes_once_and_retires_old_files(spark, table, monkeypatch):
    old_files = list_data_files(table, TODAY)
    writes = []
    original_overwrite = Table._overwrite
    monkeypatch.setattr(
        Table, "_overwrite", lambda *args: writes.append(original_overwrite(*args))
    )
    table.upsert(make_fact_df(spark, INCOMING_ROWS), READING_KEY)
    retired_files = Path(table.path).parent.glob("_changes/*/retired/*/*/part-*")
    assert len(writes) == 1 and [file.name for file in retired_files] == [
        file.name for file in old_files
    ]


def test_concurrent_writer_is_rejected(spark, table, monkeypatch):
    monkeypatch.setattr(lease, "PULSE_SECONDS", 0.2)
    with ThreadPoolExecutor(1) as executor:
        with table.turn(), pytest.raises(lease.TableBusyError):
            executor.submit(table.replace_day, make_fact_df(spark, []), TODAY).result()
        assert table.read().count() == len(EXISTING_ROWS)
        executor.submit(table.append, make_fact_df(spark, INCOMING_ROWS)).result()


def test_lease_expires_when_writer_heartbeat_is_stale(spark, table):
    heartbeat = (
        Path(table.path).parent / "_changes/fact_telemetry/writers/writer.dead/pulse"
    )
    heartbeat.parent.mkdir()
    heartbeat.touch()
    os.utime(heartbeat, (0, heartbeat.stat().st_mtime - lease.STALE_SECONDS))
    assert table.append(make_fact_df(spark, INCOMING_ROWS)) == 2


def test_bucket_count_mismatch_is_rejected(spark, tmp_path):
    table = Table(spark, str(tmp_path / "raw"), schemas.RAW, "event_date", buckets=4)
    table.append(make_fact_df(spark, EXISTING_ROWS))
    with pytest.raises(SchemaMismatchError, match="buckets"):
        dataclasses.replace(table, buckets=5).upsert(
            make_fact_df(spark, INCOMING_ROWS), READING_KEY
        )


def test_options_are_passed_to_writer_and_reader(spark, tmp_path):
    options = {"sep": "|", "header": "true", "compression": "gzip"}
    table = Table(
        spark, str(tmp_path / "raw"), schemas.RAW, format="csv", options=options
    )
    table.replace(make_fact_df(spark, EXISTING_ROWS))
    assert {file.suffix for file in list_data_files(table)} == {".gz"}
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_fact_df(spark, EXISTING_ROWS)
    )


def test_write_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    Table(session, str(tmp_path / "raw"), schemas.RAW).replace(
        make_fact_df(session, EXISTING_ROWS)
    )
    assert session.conf.get(config_key) == "INT96"
