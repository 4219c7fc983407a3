"""Enrich stored readings with anomaly flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from voltrail.functions.clock import is_on_utc_date
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.operators.anomalies import with_anomaly_flags
from voltrail.sources.tables import Table
from voltrail.sources.warehouse import Warehouse


def enrich_day(
    warehouse: Warehouse, run_date: date, limits: Limits = DEFAULT_THRESHOLDS
) -> None:
    """Flag anomalies for one day of the fact table and overwrite that day in the enriched table."""
    replace_day(
        warehouse.fact.read_days([run_date]), warehouse.enriched, run_date, limits
    )


def replace_day(
    fact: DataFrame,
    enriched: Table,
    run_date: date,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> None:
    """Overwrite one day of ``enriched`` from ``fact``, replacing any streamed rows as well."""
    readings = fact.filter(is_on_utc_date("timestamp", run_date))
    enriched.replace_day(
        with_anomaly_flags(readings, limits, keep_unknown=True), run_date
    )


def enrich_history(
    fact: DataFrame,
    enriched: Table,
    limits: Limits = DEFAULT_THRESHOLDS,
    keep_unknown: bool = False,
) -> None:
    """Overwrite ``enriched``. Flags match the streaming job, or the nightly job if ``keep_unknown``."""
    enriched.replace(with_anomaly_flags(fact, limits, keep_unknown), regroup=False)
