"""End-to-end CLI tests, from raw files to reports."""

from __future__ import annotations

import shlex

import pytest

from tests.support import assert_same_rows, run_jobs_concurrently, run_sql, values
from voltrail.cli import parse_arguments
from voltrail.plans.reports import REPORTS
from voltrail.queries.definitions import list_sql_queries, get_query_sql
from voltrail.queries.workspace import read_fact
from voltrail.sources.lake import Lake
from voltrail.sources.warehouse import Warehouse

# The reference SQL for these queries includes null-timestamp readings or uses a fixed check time.
QUERIES_WITH_DIFFERENT_OUTPUT = {
    "dq_bounds",
    "dq_voltage",
    "dq_geofence",
    "dq_vehicle_ids",
    "dq_freshness",
    "voltage_curve_fit",
    "charging_areas",
}


class CliRunner:
    """Runs CLI commands, expanding path placeholders like ``{root}``, ``{data}`` and ``{lake}``."""

    def __init__(self, spark, root, data: str):
        self.spark, self.root = spark, root
        self.lake = Lake(spark, f"{root}/lake")
        self.warehouse = Warehouse(spark, f"{root}/tables")
        self.places = {
            "root": root,
            "data": data,
            "readings": f"--input {data}/telemetry.parquet",
            "uploads": f"--input {data}/telemetry_late.parquet",
            "registry": f"--input {data}/vehicle_registry.parquet",
            "lake": f"--lake {root}/lake",
            "warehouse": f"--warehouse {root}/tables",
        }

    def run(self, *commands: str) -> None:
        for command in commands:
            args = parse_arguments(shlex.split(command.format(**self.places)))
            args.run(self.spark, args)


@pytest.fixture
def site(spark, tmp_path, sample_dir):
    return CliRunner(spark, tmp_path, sample_dir)


@pytest.fixture(scope="module")
def reported(request, spark, tmp_path_factory, sample_dir):
    runner = CliRunner(spark, tmp_path_factory.mktemp("site"), sample_dir)
    runner.run(
        "nightly {readings} {lake} {warehouse} --date 2025-06-04",
        "load-registry {registry} {warehouse}",
        "summarise {warehouse}",
        "stream online-periods --topic {data}/telemetry_messages.parquet {warehouse}",
    )

    def run_report(name: str):
        runner.run(f"report {name} {{warehouse}} --output {{root}}/{name}")
        return spark.read.parquet(f"{runner.root}/{name}").toArrow()

    yield from run_jobs_concurrently(request, "name", run_report)


@pytest.mark.parametrize("name", REPORTS)
def test_generates_reports_from_warehouse_tables(name, reported, sample_dir):
    result = reported[name].result()
    if name in set(list_sql_queries()) - QUERIES_WITH_DIFFERENT_OUTPUT:
        assert_same_rows(result, run_sql(get_query_sql(name), sample_dir))
    else:
        assert result.num_rows > 0


def test_nightly_steps_and_late_merge_run_as_separate_commands(site, sample_dir):
    site.run(
        "ingest {readings} {lake}",
        "battery-health {lake} --table {root}/tables/battery_health",
        "refresh {lake} {warehouse}",
        "features {warehouse} --keep-gaps",
        "enrich-history {warehouse} --battery-max -999",
        "enrich-day {warehouse} --date 2025-06-04",
        "merge-late {uploads} {warehouse}",
    )
    warehouse = site.warehouse
    tables = {
        "battery_health": warehouse.health,
        "daily_features_incremental": warehouse.daily,
    }
    for name, table in tables.items():
        assert_same_rows(table.read(), run_sql(get_query_sql(name), sample_dir))
    assert None in values(warehouse.features.read(), "health_score")
    non_anomalous_df = warehouse.enriched.read().filter(
        "not is_anomaly and battery_temperature > 0"
    )
    assert warehouse.enriched.days_in(non_anomalous_df) == ["2025-06-04"]


def test_train_predict_and_export_run_without_lake(site, sample_dir):
    warehouse = site.warehouse
    warehouse.fact.replace(read_fact(site.spark, sample_dir))
    path_args = "--features {root}/tables/ml_features --model {root}/model"
    site.run(
        "features {warehouse}",
        "train {warehouse}",
        "predict {warehouse}",
        f"train-days {path_args} --last 2025-06-02",
        f"predict-days {path_args} --first 2025-06-03 --table {{root}}/tables/backtest_scores",
        "export predictions {warehouse} --format json --path {root}/out --option compression gzip",
    )
    assert warehouse.backtest_scores.days() == ["2025-06-03", "2025-06-04"]
    exported_df = site.spark.read.json(f"{site.root}/out", pathGlobFilter="*.gz")
    assert exported_df.count() == warehouse.predictions.read().count()


def test_streaming_commands_process_published_messages(site):
    site.run(
        "publish {readings} --topic {root}/topic --limit 50",
        "stream-enrich --topic {root}/topic --option maxFilesPerTrigger 1 --create"
        " --table {root}/tables/telemetry_enriched --progress {root}/progress",
        "stream fleet-alerts --topic {root}/topic {warehouse} --motor-max -999",
        "quarantine --topic {root}/topic {warehouse}",
        "drain --topic {root}/topic {warehouse} --progress {root}/progress",
        "fold {warehouse}",
    )
    warehouse = site.warehouse
    assert values(warehouse.drains.read(), "deliveries") == [0]
    enriched_df = warehouse.enriched.read()
    assert enriched_df.count() + warehouse.rejected_messages.read().count() == 50
    assert (
        warehouse.alerts.read().count()
        >= enriched_df.dropna(subset="motor_temperature").count()
        > 0
    )


def test_curate_registry_history_and_update_health_populate_tables(site):
    site.run(
        "curate {readings} {warehouse}",
        "registry-history {registry} {warehouse}",
        "update-health {readings} {warehouse} --upload history",
    )
    warehouse = site.warehouse
    assert not any(
        t.is_empty()
        for t in (warehouse.curated, warehouse.registry_history, warehouse.health)
    )


def test_query_command_validates_parameters_and_prints_rows(site, capsys):
    site.run("query dq_freshness --data {data} --set as_of 2019-01-01T00:00:00")
    output = capsys.readouterr().out
    assert "|fleet" in output and "EV-" not in output
    with pytest.raises(ValueError, match="as_of"):
        site.run("query dq_freshness --data {data} --set run_date 2019-01-01")
