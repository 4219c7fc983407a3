"""Streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    TODAY,
    YESTERDAY,
    Record,
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    make_message,
    read_input,
    reading,
    run_jobs_concurrently,
    count_rows_by_file,
    collect_sorted_tuples,
    values,
)
from voltrail import schemas
from voltrail.models import anomaly
from voltrail.models.logistic import LogisticModel
from voltrail.operators import features
from voltrail.operators.messages import parse_valid_readings
from voltrail.operators.presence import join_periods
from voltrail.plans.lake import append_upload, compact
from voltrail.plans.messages import publish
from voltrail.plans.warehouse import compact_counts, load_registry
from voltrail.queries.workspace import empty_warehouse, warehouse_with_model
from voltrail.sources.files import Location
from voltrail.sources.inputs import Inputs
from voltrail.sources.tables import SchemaMismatchError, Table
from voltrail.sources.topic import Topic
from voltrail.sources.warehouse import Warehouse
from voltrail.streaming import charging, loading, monitoring, risk
from voltrail.streaming.backlog import drain_backlog
from voltrail.streaming.subscription import Subscription


def start_enrichment(subscription: Subscription, warehouse: Warehouse):
    warehouse.enriched.create()
    return loading.start_enrichment(subscription, warehouse.enriched)


# Maps each SQL statement name to the functions that start the stream and read its output.
STREAMS = {
    "stream_enrich": (start_enrichment, lambda w: w.enriched.read()),
    "stream_land": (loading.start_landing, lambda w: w.landed.read()),
    "stream_dedup": (loading.start_deduplication, lambda w: w.unique_readings.read()),
    "stream_vehicle_state": (
        monitoring.start_vehicle_state,
        lambda w: w.vehicle_state.read(),
    ),
    "stream_fleet_alerts": (monitoring.start_fleet_alerts, lambda w: w.alerts.read()),
    "stream_charge_starts": (
        charging.start_charge_starts,
        lambda w: w.charge_starts.read(),
    ),
    "stream_daily_features": (risk.start_daily_features, lambda w: w.live_daily.read()),
    "stream_low_charge_followup": (
        charging.start_low_charge_followup,
        lambda w: w.followups.read(),
    ),
    "stream_delivery_health": (
        monitoring.start_delivery_health,
        lambda w: w.delivery_health.read(),
    ),
    "stream_anomaly_windows": (
        monitoring.start_anomaly_windows,
        lambda w: w.anomaly_windows.read().filter("anomalies > 0"),
    ),
    "stream_online_periods": (
        monitoring.start_online_periods,
        lambda w: join_periods(w.online_periods.read()),
    ),
}


class StreamHarness:
    """Runs a streaming query against a dedicated topic."""

    def __init__(self, start: Callable, warehouse: Warehouse):
        self.start, self.warehouse = start, warehouse
        self.topic = Path(warehouse.root, "topic")
        self.topic.mkdir(parents=True)
        self.progress = Path(warehouse.progress_folder("test"))

    def deliver(self, messages: list[Record]) -> None:
        file = self.topic / f"{len(list(self.topic.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(messages, schemas.MESSAGE), file)
        self.drain()

    def drain(self) -> None:
        topic = Topic(self.warehouse.spark, str(self.topic))
        self.start(
            Subscription(topic, str(self.progress)), self.warehouse
        ).awaitTermination()

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just before the batch commits."""
        commits_dir = self.progress / "checkpoint/commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


@pytest.fixture(scope="module")
def instalments(awkward_dir):
    messages = read_input(awkward_dir, "telemetry_messages")
    random.Random(2).shuffle(messages)
    return messages[:700], messages[700:-15], messages[-15:]


@pytest.fixture(scope="module")
def failing_roots():
    """Map root directories to their failed tables. Each table fails once, before it is modified."""
    failures_by_root: dict[str, set[str]] = {}
    original_touch = Location.touch

    def flaky_touch(marker: Location) -> None:
        table_path, is_staged, _ = marker.path.partition("/staged/")
        for root, failed_tables in list(failures_by_root.items()):
            if (
                is_staged
                and table_path.startswith(root)
                and table_path not in failed_tables
            ):
                failed_tables.add(table_path)
                raise OSError("Failure made up for the test")
        original_touch(marker)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "touch", flaky_touch)
        yield failures_by_root


@pytest.fixture(scope="module")
def after_a_rough_ride(request, spark, awkward_dir, instalments, failing_roots):
    def run_with_failures(name: str):
        start, read_output = STREAMS[name]
        warehouse = empty_warehouse(spark)
        load_registry(Inputs(spark, awkward_dir).registry(), warehouse)
        harness = StreamHarness(start, warehouse)
        harness.deliver(instalments[0])

        failing_roots[warehouse.root] = set()
        with pytest.raises(StreamingQueryException, match="made up"):
            harness.deliver(instalments[1])
        while True:
            try:
                harness.drain()
                break
            except StreamingQueryException as error:
                assert "made up" in str(error)
        del failing_roots[warehouse.root]

        harness.forget_last_batch()
        harness.deliver(instalments[2])
        return read_output(warehouse).toArrow()

    yield from run_jobs_concurrently(request, "name", run_with_failures)


def test_streaming_scores_match_batch_scores(spark, awkward_dir, instalments):
    warehouse = warehouse_with_model(spark, awkward_dir)
    harness = StreamHarness(risk.start_risk_scores, warehouse)
    for batch in instalments:
        harness.deliver(batch)

    readings = parse_valid_readings(
        Inputs(spark, awkward_dir).topic().read()
    ).distinct()
    daily_df = features.daily_measures(readings)
    features_df = features.with_lifetime_health(daily_df, warehouse.health.read())
    scored_df = anomaly.score(features_df, LogisticModel.load(warehouse.anomaly_model))
    expected = scored_df.select(*schemas.VEHICLE_DAY, "anomaly_probability")
    assert_same_rows(warehouse.live_scores.read(), expected)
    predictions = collect_sorted_tuples(
        warehouse.live_scores.read(), "anomaly_probability", "high_risk"
    )
    assert {(score > 0.6, high_risk) for score, high_risk in predictions} == {
        (True, True),
        (False, False),
    }


@pytest.fixture(scope="module")
def cost_of_one_message(request, spark):
    """Count the rows a stream stores for a full day, then reads and writes for one more message."""
    low_soc = {"battery_soc": 10.0}
    day_readings = [
        reading(
            f"EV-{vehicle}",
            interval * 1_200,
            **low_soc,
            charging_status=interval % 4 == 3,
        )
        for vehicle in range(128)
        for interval in range(36)
    ]
    scanned_files, original_scan = [], Table._scan

    def spy_scan(*args, **kwargs):
        df = original_scan(*args, **kwargs)
        scanned_files.extend(
            Path(file.removeprefix("file://")) for file in df.inputFiles()
        )
        return df

    def measure_io(name: str):
        warehouse = empty_warehouse(spark)
        LogisticModel.certain(False).save(warehouse.anomaly_model)
        harness = StreamHarness(
            STREAMS.get(name, [risk.start_risk_scores])[0], warehouse
        )
        harness.deliver(
            [make_message(*indexed_row) for indexed_row in enumerate(day_readings)]
        )
        counts_before = count_rows_by_file(warehouse.root)
        scan_offset = len(scanned_files)
        harness.deliver(
            [
                make_message(
                    len(day_readings), reading("EV-7", 20_000, **low_soc), published=DAY
                )
            ]
        )
        counts_after = count_rows_by_file(warehouse.root)
        rows_read = sum(
            counts_before.get(file, 0) for file in set(scanned_files[scan_offset:])
        )
        rows_stored = sum(
            n for file, n in counts_before.items() if "seen_messages" not in file.parts
        )
        return (
            rows_stored,
            rows_read,
            sum(n for file, n in counts_after.items() if file not in counts_before),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_scan", spy_scan)
        yield from run_jobs_concurrently(request, "name", measure_io)


@pytest.mark.parametrize(
    "name", sorted({*STREAMS, "stream_risk_scores"} - {"stream_delivery_health"})
)
def test_single_message_has_bounded_read_and_write_amplification(
    name, cost_of_one_message
):
    rows_stored, rows_read, rows_written = cost_of_one_message[name].result()
    assert rows_read < rows_stored / 8 and 0 < rows_written < rows_stored / 8


def test_compacting_appended_counts_preserves_results(warehouse):
    harness = StreamHarness(monitoring.start_anomaly_windows, warehouse)
    for i in range(2):
        harness.deliver([make_message(i, reading(seconds=i))])
    table = warehouse.anomaly_windows
    before = collect_sorted_tuples(table.read())
    compact_counts(warehouse)
    assert (
        collect_sorted_tuples(table.read()) == before
        and values(table.read(), "messages") == [2] * 4
    )
    assert sum(count_rows_by_file(table.path).values()) == 4


def test_interrupted_drain_resumes_with_same_run_number(spark, warehouse, monkeypatch):
    topic = Topic(spark, f"{warehouse.root}/topic", options={"maxFilesPerTrigger": "1"})
    for batch in (
        [make_message(1, reading(), -DAY)] * 2,
        [make_message(2, "junk", 1e-6)],
    ):
        topic.files.append(make_df(spark, batch, schemas.MESSAGE).coalesce(1))
    warehouse.enriched.create()
    drain_args = (
        Subscription(topic, f"{warehouse.root}/progress"),
        warehouse.enriched,
        warehouse.drains,
    )

    countdown = iter(range(3, -1, -1))
    original_append = Table.append

    def fail_fourth_append(*args, **kwargs):
        if not next(countdown, True):
            raise OSError("Failure made up for the test")
        return original_append(*args, **kwargs)

    monkeypatch.setattr(Table, "append", fail_fourth_append)
    with pytest.raises(StreamingQueryException, match="made up"):
        drain_backlog(*drain_args)
    for _ in range(2):
        drain_backlog(*drain_args)
    assert warehouse.enriched.read().count() == 2
    assert collect_sorted_tuples(warehouse.drains.read()) == [
        (1, 3, 2, 1, at(-DAY), at(1e-6), False, True),
        (2, 0, 0, 0, None, None, False, False),
    ]


def test_kafka_starting_offsets_default_to_earliest_unless_overridden(spark):
    assert Topic(spark, "live", "kafka").stream_options() == {
        "startingOffsets": "earliest",
        "subscribe": "live",
    }
    configured_topic = Topic(spark, "live", "kafka", {"startingOffsets": "latest"})
    assert configured_topic.stream_options()["startingOffsets"] == "latest"


def test_late_readings_update_and_retract_charge_starts_on_other_days(warehouse):
    harness = StreamHarness(charging.start_charge_starts, warehouse)
    steps = [(0, True, [0]), (-5, True, [-5]), (-2, False, [-5, 0]), (-5, None, [0])]
    for i, (day, is_charging, expected_days) in enumerate(steps):
        harness.deliver(
            [make_message(i, reading(seconds=day * DAY, charging_status=is_charging))]
        )
        assert values(warehouse.charge_starts.read(), "timestamp") == [
            at(d * DAY) for d in expected_days
        ]


def test_landing_quarantines_type_mismatches_and_accepts_empty_objects(warehouse):
    harness = StreamHarness(loading.start_landing, warehouse)
    for i in (1, 3):
        harness.deliver([make_message(i, "{}"), make_message(i + 1, '{"speed": "3"}')])
    assert values(warehouse.landed.read(), "event_date") == [None, None]
    quarantined = collect_sorted_tuples(
        warehouse.unlanded_messages.read(), "payload", "reason"
    )
    assert quarantined == [(b'{"speed": "3"}', "wrong_type")] * 2


def test_replay_is_rate_limited_by_file_size_and_files_per_trigger(
    spark, warehouse, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    topic = Topic(session, str(tmp_path / "topic"), options={"maxFilesPerTrigger": "1"})
    publish(make_df(session, [reading(seconds=n) for n in range(70)]), topic, limit=50)
    query = start_enrichment(Subscription(topic, str(tmp_path / "progress")), warehouse)
    query.awaitTermination()
    assert sorted(batch.numInputRows for batch in query.recentProgress) == [10, 20, 20]
    assert warehouse.enriched.read().count() == 50


def test_enrichment_requires_existing_table_with_declared_schema(
    spark, warehouse, tmp_path
):
    subscription = Subscription(Topic(spark, str(tmp_path)), str(tmp_path / "progress"))
    with pytest.raises(FileNotFoundError):
        loading.start_enrichment(subscription, warehouse.enriched)
    make_df(spark, [reading()]).write.parquet(warehouse.enriched.path)
    with pytest.raises(SchemaMismatchError):
        loading.start_enrichment(subscription, warehouse.enriched)


def test_running_load_ingests_files_in_new_and_existing_partitions(
    spark, lake, warehouse
):
    lake.readings.create()
    query = loading.start_lake_load(lake, warehouse, every="0 seconds")
    try:
        for i, seconds in enumerate([0, -DAY, 0]):
            append_upload(
                make_df(spark, [reading(seconds=seconds)]), lake, f"upload-{i}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    loading.start_lake_load(lake, warehouse).awaitTermination()
    assert values(warehouse.fact.read(), "event_date") == [YESTERDAY, TODAY, TODAY]


def test_compaction_between_loads_does_not_duplicate_or_drop_rows(
    spark, lake, warehouse
):
    def upload(name: str, *vehicle_ids: str) -> None:
        append_upload(make_df(spark, map(reading, vehicle_ids)), lake, name)

    upload("loaded", "r", "s")
    loading.start_lake_load(lake, warehouse).awaitTermination()
    compact(lake)
    loading.start_lake_load(lake, warehouse).awaitTermination()
    assert values(warehouse.fact.read(), "vehicle_id") == ["r", "s"]

    upload("compacted-before-loading", "r", "t")
    compact(lake)
    upload("after-compaction", "r")
    loading.start_lake_load(lake, warehouse).awaitTermination()
    assert values(warehouse.fact.read(), "vehicle_id") == ["r", "r", "r", "s", "t"]
