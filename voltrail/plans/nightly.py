"""Nightly batch pipeline, from ingesting raw readings to counting high-risk vehicles."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.models.anomaly import HIGH_RISK_THRESHOLD
from voltrail.plans import enrichment, scoring
from voltrail.plans.lake import ingest
from voltrail.plans.warehouse import refresh
from voltrail.sources.lake import Lake
from voltrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("ingest", "refresh", "enrich", "features", "train", "predict", "alert")


@dataclass(frozen=True)
class NightlyRun:
    """One run of the nightly pipeline for the UTC date ``run_date``.

    Each step is idempotent and reads only what earlier steps persisted. An interrupted run can be
    restarted from the beginning or resumed at the first step not logged as finished.
    """

    readings: DataFrame
    lake: Lake
    warehouse: Warehouse
    run_date: date
    limits: Limits = DEFAULT_THRESHOLDS
    interval_seconds: int = INTERVAL_SECONDS

    def run(self, resume_at: str = STEPS[0]) -> DataFrame:
        """Run the steps in order and return ``summary``. A failing step aborts the run."""
        warehouse = self.warehouse
        actions = {
            "ingest": lambda: ingest(self.readings, self.lake),
            "refresh": lambda: refresh(self.lake, warehouse),
            "enrich": lambda: enrichment.enrich_day(
                warehouse, self.run_date, self.limits
            ),
            "features": self._refresh_features,
            "train": lambda: scoring.train_anomaly_model(warehouse),
            "predict": lambda: scoring.refresh_predictions(warehouse),
            "alert": self._alert,
        }
        for step in STEPS[STEPS.index(resume_at) :]:
            start_time = time.monotonic()
            actions[step]()
            elapsed_seconds = time.monotonic() - start_time
            log.info(
                "Run %s finished %s in %.1f s", self.run_date, step, elapsed_seconds
            )
        return self.summary()

    def summary(self) -> DataFrame:
        """Return a single-row DataFrame of row counts from the stored tables."""
        warehouse = self.warehouse
        enriched = warehouse.enriched.read_days([self.run_date])
        scored = warehouse.predictions.read_days([self.run_date])
        metric_dfs = {
            "lake_rows": self.lake.readings.read(),
            "rejected_rows": self.lake.undated.read(),
            "fact_rows": warehouse.fact.read(),
            "dim_rows": warehouse.vehicles.read(),
            "enriched_rows": enriched,
            "flagged_rows": enriched.filter("is_anomaly"),
            "feature_rows": warehouse.features.read(),
            "prediction_rows": warehouse.predictions.read(),
            "high_risk_count": scored.filter(
                col("anomaly_probability") > HIGH_RISK_THRESHOLD
            ),
        }
        counts = [
            df.agg(count("*")).scalar().alias(name) for name, df in metric_dfs.items()
        ]
        return warehouse.spark.range(1).select(
            lit(self.run_date).alias("run_date"), *counts
        )

    def _refresh_features(self) -> None:
        day_totals = scoring.summarise_days(self.warehouse.fact.read())
        scoring.refresh_features(
            day_totals, self.warehouse, interval_seconds=self.interval_seconds
        )

    def _alert(self) -> None:
        risk_counts = scoring.count_high_risk(self.warehouse, self.run_date).first()
        needs_attention = (
            risk_counts.high_risk_count > 0 or risk_counts.scored_vehicles == 0
        )
        log.log(
            logging.WARNING if needs_attention else logging.INFO,
            "%d of the %d vehicles scored for %s are at high risk",
            risk_counts.high_risk_count,
            risk_counts.scored_vehicles,
            self.run_date,
        )
