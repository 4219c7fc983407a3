"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from voltrail import schemas
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.plans import (
    backtest,
    enrichment,
    health,
    lake,
    late,
    messages,
    reports,
    restatement,
    scoring,
    summaries,
)
from voltrail.plans import export as exports
from voltrail.plans import warehouse as loads
from voltrail.plans.nightly import STEPS, NightlyRun
from voltrail.queries.catalogue import QUERIES, run_query
from voltrail.session import get_session
from voltrail.sources.lake import Lake
from voltrail.sources.sinks import Sink
from voltrail.sources.tables import Table
from voltrail.sources.topic import Topic
from voltrail.sources.warehouse import DEFAULT_BUCKETS, Warehouse
from voltrail.streaming import backlog, charging, loading, monitoring, risk
from voltrail.streaming.subscription import Subscription

Command = Callable[[SparkSession, Namespace], None]

_STREAMS = {
    "land": loading.start_landing,
    "dedup": loading.start_deduplication,
    "vehicle-state": monitoring.start_vehicle_state,
    "online-periods": monitoring.start_online_periods,
    "delivery-health": monitoring.start_delivery_health,
    "charge-starts": charging.start_charge_starts,
    "daily-features": risk.start_daily_features,
    "risk-scores": risk.start_risk_scores,
}
_STREAMS_WITH_THRESHOLDS = {
    "fleet-alerts": monitoring.start_fleet_alerts,
    "anomaly-windows": monitoring.start_anomaly_windows,
    "low-charge-followup": charging.start_low_charge_followup,
}
_EXPORT_TABLES = ["fact", "vehicles", "health", "enriched", "features", "predictions"]

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "query": dict(choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"),
    "report": dict(choices=reports.REPORTS, metavar="NAME", help="one of: %(choices)s"),
    "job": dict(choices=[*_STREAMS, *_STREAMS_WITH_THRESHOLDS]),
    "stored": dict(choices=_EXPORT_TABLES),
    "--input": dict(required=True, help="Parquet file or folder to load"),
    "--data": dict(
        required=True, help="folder with one Parquet export for each raw table"
    ),
    "--lake": dict(required=True, help="root folder of the lake"),
    "--warehouse": dict(required=True, help="root folder of the warehouse"),
    "--topic": dict(
        required=True, help="folder of messages, or the name of a Kafka topic"
    ),
    "--table": dict(required=True, help="path of the table to write"),
    "--features": dict(required=True, help="path of the feature table"),
    "--model": dict(required=True, help="path of the saved model"),
    "--path": dict(help="folder to replace, unless the options name the destination"),
    "--progress": dict(
        required=True, help="folder in which the stream keeps its place"
    ),
    "--create": dict(action="store_true", help="create the table if it is missing"),
    "--output": dict(
        help="new folder for the result; without it the first rows are shown"
    ),
    "--format": dict(
        default="parquet", help="Spark data source (default: %(default)s)"
    ),
    "--option": dict(
        nargs=2, action="append", metavar=("KEY", "VALUE"), help="for the format"
    ),
    "--set": dict(
        nargs=2, action="append", metavar=("KEY", "VALUE"), help="such as run_date"
    ),
    "--every": dict(
        help="keep running, with a batch at this interval, such as '1 minute'"
    ),
    "--limit": dict(type=int, help="at most this many messages"),
    "--upload": dict(help="append every row, even repeated ones, once under this name"),
    "--date": dict(type=date.fromisoformat, help="UTC run day (default: yesterday)"),
    "--first": dict(type=date.fromisoformat, help="first UTC day to include"),
    "--last": dict(type=date.fromisoformat, help="last UTC day to include"),
    "--resume-at": dict(choices=STEPS, default=STEPS[0], help="first step to do"),
    "--keep-days": dict(
        type=int, default=lake.RETENTION_DAYS, help="age at which a day expires"
    ),
    "--buckets": dict(
        type=int, default=DEFAULT_BUCKETS, help="of vehicles; fixed once written"
    ),
    "--keep-gaps": dict(action="store_true", help="leave unknown lifetime health null"),
    "--interval": dict(
        type=int, default=INTERVAL_SECONDS, help="seconds between readings"
    ),
    "--battery-max": dict(
        type=float, default=DEFAULT_THRESHOLDS.battery_temperature, help="Celsius"
    ),
    "--motor-max": dict(
        type=float, default=DEFAULT_THRESHOLDS.motor_temperature, help="Celsius"
    ),
    "--low-soc": dict(type=float, default=DEFAULT_THRESHOLDS.low_soc, help="percent"),
}
_THRESHOLD_ARGS = ("--battery-max", "--motor-max", "--low-soc")
_TOPIC_ARGS = ("--topic", "--format", "--option")
_DATE_RANGE_ARGS = ("--first", "--last")

_commands: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltrail").setLevel(logging.INFO)
    args.run(get_session(f"voltrail {args.command}"), args)


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse the command line. The result's ``run`` attribute is the subcommand handler."""
    parser = ArgumentParser(prog="voltrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arguments in _commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[handler] = arguments
        return handler

    return register


@_register_command(
    "--input",
    "--lake",
    "--warehouse",
    "--date",
    "--resume-at",
    "--interval",
    *_THRESHOLD_ARGS,
)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Ingest, refresh the warehouse, enrich the run date, rebuild features, retrain and score."""
    pipeline = NightlyRun(
        spark.read.parquet(args.input),
        Lake(spark, args.lake),
        Warehouse(spark, args.warehouse),
        _get_run_date(args),
        _build_thresholds(args),
        args.interval,
    )
    pipeline.run(args.resume_at).show(vertical=True)


@_register_command("--input", "--lake", "--upload")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Write raw readings to the lake."""
    readings = spark.read.parquet(args.input)
    target = Lake(spark, args.lake)
    if args.upload:
        lake.append_upload(readings, target, args.upload)
    else:
        lake.ingest(readings, target)


@_register_command("--lake", *_DATE_RANGE_ARGS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each daily lake partition."""
    lake.compact(Lake(spark, args.lake), args.first, args.last)


@_register_command("--lake", "--warehouse", "--date", "--keep-days")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove expired lake partitions once all their readings are in the fact table."""
    fact = Warehouse(spark, args.warehouse).fact
    lake.expire_partitions(
        Lake(spark, args.lake), fact, _get_run_date(args), args.keep_days
    )


@_register_command("--lake", "--output", "--format")
def check_lake(spark: SparkSession, args: Namespace) -> None:
    """Report whether the files in each daily lake partition match the declared schema."""
    _write_or_show(lake.check_schemas(Lake(spark, args.lake)), args)


@_register_command("--lake", "--warehouse")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the raw table, the fact table and the vehicle dimension from the lake."""
    loads.refresh(Lake(spark, args.lake), Warehouse(spark, args.warehouse))


@_register_command("--warehouse", "--date", *_THRESHOLD_ARGS)
def enrich_day(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one daily partition of the enriched table."""
    enrichment.enrich_day(
        Warehouse(spark, args.warehouse), _get_run_date(args), _build_thresholds(args)
    )


@_register_command("--warehouse", *_THRESHOLD_ARGS)
def enrich_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the entire enriched table, for example after a threshold change."""
    warehouse = Warehouse(spark, args.warehouse)
    enrichment.enrich_history(
        warehouse.fact.read(), warehouse.enriched, _build_thresholds(args)
    )


@_register_command("--lake", "--table", "--format", "--option", "--interval")
def battery_health(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the battery health table from all readings in the lake."""
    table = Table(
        spark, args.table, schemas.HEALTH, format=args.format, options=_options(args)
    )
    health.refresh_health(Lake(spark, args.lake), table, args.interval)


@_register_command("--input", "--warehouse", "--upload", "--interval")
def update_health(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the health table from a named batch or the new readings in uploads."""
    readings = spark.read.parquet(args.input)
    warehouse = Warehouse(spark, args.warehouse)
    if args.upload:
        health.add_batch(readings, args.upload, warehouse, args.interval)
    else:
        health.add_uploads(readings, warehouse, args.interval)


@_register_command("--warehouse", "--keep-gaps", "--interval")
def features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the feature table."""
    warehouse = Warehouse(spark, args.warehouse)
    daily_summaries = scoring.summarise_days(warehouse.fact.read())
    scoring.refresh_features(
        daily_summaries, warehouse, not args.keep_gaps, args.interval
    )


@_register_command("--warehouse")
def train(spark: SparkSession, args: Namespace) -> None:
    """Retrain the warehouse's anomaly model on the feature table and overwrite the saved model."""
    scoring.train_anomaly_model(Warehouse(spark, args.warehouse))


@_register_command("--warehouse")
def predict(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's predictions table using the saved model."""
    scoring.refresh_predictions(Warehouse(spark, args.warehouse))


@_register_command("--features", *_DATE_RANGE_ARGS, "--model")
def train_days(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a date range of a feature table and save it."""
    feature_table, model_table = _get_feature_and_model_tables(spark, args)
    backtest.train_on_days(feature_table, args.first, args.last, model_table)


@_register_command("--model", "--features", *_DATE_RANGE_ARGS, "--table")
def predict_days(spark: SparkSession, args: Namespace) -> None:
    """Score a date range of a feature table using a model from train-days."""
    feature_table, model_table = _get_feature_and_model_tables(spark, args)
    score_table = Table(spark, args.table, schemas.BACKTEST_SCORE, "event_date")
    backtest.predict_days(
        model_table, feature_table, args.first, args.last, score_table
    )


@_register_command("stored", "--warehouse", "--format", "--path", "--option")
def export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite an external sink with a warehouse table and count the rows written."""
    table = getattr(Warehouse(spark, args.warehouse), args.stored)
    exports.export(table, Sink(spark, args.format, args.path, _options(args)))


@_register_command("--input", "--warehouse", "--interval", *_THRESHOLD_ARGS)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Propagate late uploads to facts, anomaly flags, features and scores, and report changes."""
    uploads = spark.read.parquet(args.input)
    warehouse = Warehouse(spark, args.warehouse)
    restatement.restate(uploads, warehouse, _build_thresholds(args), args.interval)


@_register_command("--input", "--warehouse")
def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Upsert late uploads into the fact table and update the daily measures."""
    uploads = spark.read.parquet(args.input)
    warehouse = Warehouse(spark, args.warehouse)
    late.merge_late_readings(uploads, warehouse)
    if warehouse.daily.is_empty():
        late.rebuild_daily_measures(warehouse)
    late.recompute_affected_days(uploads, warehouse)


@_register_command("--input", "--warehouse")
def curate(spark: SparkSession, args: Namespace) -> None:
    """Split raw readings into the clean and quarantine tables."""
    loads.curate(spark.read.parquet(args.input), Warehouse(spark, args.warehouse))


@_register_command("--input", "--warehouse")
def load_registry(spark: SparkSession, args: Namespace) -> None:
    """Merge registry change feed records into the registered vehicles table."""
    loads.load_registry(
        spark.read.parquet(args.input), Warehouse(spark, args.warehouse)
    )


@_register_command("--input", "--warehouse")
def registry_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the registry's validity periods from its full change feed."""
    loads.refresh_registry_history(
        spark.read.parquet(args.input), Warehouse(spark, args.warehouse)
    )


@_register_command("--warehouse", *_DATE_RANGE_ARGS)
def summarise(spark: SparkSession, args: Namespace) -> None:
    """Refresh the daily temperature and active-vehicle sketches."""
    warehouse = Warehouse(spark, args.warehouse)
    fact = warehouse.fact.read_between(args.first, args.last)
    summaries.refresh_temperature_sketches(fact, warehouse)
    summaries.refresh_activity_sketches(fact, warehouse)


@_register_command("--input", *_TOPIC_ARGS, "--limit")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish readings to the topic as JSON messages."""
    messages.publish(
        spark.read.parquet(args.input), _build_topic(spark, args), args.limit
    )


@_register_command(*_TOPIC_ARGS, "--warehouse")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the topic's malformed messages with their rejection reasons."""
    table = Warehouse(spark, args.warehouse).rejected_messages
    messages.quarantine_rejects(_build_topic(spark, args).read(), table)


@_register_command(
    *_TOPIC_ARGS, "--table", "--create", "--progress", "--every", *_THRESHOLD_ARGS
)
def stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Add anomaly flags to streaming messages and append them to the enriched table."""
    table = Table(spark, args.table, schemas.ENRICHED, "event_date")
    if args.create:
        table.create()
    subscription = Subscription(_build_topic(spark, args), args.progress, args.every)
    loading.start_enrichment(
        subscription, table, _build_thresholds(args)
    ).awaitTermination()


@_register_command(
    *_TOPIC_ARGS, "--warehouse", "--create", "--progress", *_THRESHOLD_ARGS
)
def drain(spark: SparkSession, args: Namespace) -> None:
    """Enrich all pending messages and log the size and age of the backlog."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.create:
        warehouse.enriched.create()
    subscription = Subscription(_build_topic(spark, args), args.progress)
    backlog.drain_backlog(
        subscription, warehouse.enriched, warehouse.drains, _build_thresholds(args)
    )


@_register_command(
    "job", *_TOPIC_ARGS, "--warehouse", "--buckets", "--every", *_THRESHOLD_ARGS
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a warehouse table from the topic."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    start = _STREAMS.get(args.job) or partial(
        _STREAMS_WITH_THRESHOLDS[args.job], limits=_build_thresholds(args)
    )
    checkpoint_dir = warehouse.progress_folder(args.job)
    start(
        Subscription(_build_topic(spark, args), checkpoint_dir, args.every), warehouse
    ).awaitTermination()


@_register_command("--warehouse", *_DATE_RANGE_ARGS)
def fold(spark: SparkSession, args: Namespace) -> None:
    """Compact the partial counts appended by streaming jobs into totals."""
    loads.compact_counts(Warehouse(spark, args.warehouse), args.first, args.last)


@_register_command("--lake", "--warehouse", "--every")
def stream_lake(spark: SparkSession, args: Namespace) -> None:
    """Append new lake files to the fact table."""
    source = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    loading.start_lake_load(source, warehouse, args.every).awaitTermination()


@_register_command("report", "--warehouse", *_DATE_RANGE_ARGS, "--output", "--format")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named report against the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(reports.report(args.report, warehouse, args.first, args.last), args)


@_register_command("query", "--data", "--set", "--output", "--format")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query directly against a directory of raw exports."""
    _write_or_show(run_query(args.query, spark, args.data, dict(args.set or ())), args)


def _get_run_date(args: Namespace) -> date:
    return args.date or datetime.now(timezone.utc).date() - timedelta(days=1)


def _build_thresholds(args: Namespace) -> Limits:
    return Limits(args.battery_max, args.motor_max, args.low_soc)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    return Topic(spark, args.topic, args.format, _options(args))


def _options(args: Namespace) -> dict[str, str]:
    return dict(args.option or ())


def _get_feature_and_model_tables(
    spark: SparkSession, args: Namespace
) -> tuple[Table, Table]:
    feature_table = Table(spark, args.features, schemas.FEATURES)
    return feature_table, Table(spark, args.model, schemas.MODEL_TERM)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.save(args.output, format=args.format, header=True)
    else:
        result.show(truncate=False)
