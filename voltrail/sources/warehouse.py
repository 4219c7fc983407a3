"""Catalog of all warehouse tables, stored under a single root directory."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from voltrail import schemas
from voltrail.operators.anomalies import sum_windows
from voltrail.operators.delivery import sum_hours
from voltrail.operators.presence import join_periods
from voltrail.sources.tables import Table

DEFAULT_BUCKETS = 16

# Hourly partitioning already splits each date, so those tables need only a fraction of the buckets.
_BUCKETS_PER_HOURLY_BUCKET = 4


def get_totals_table(health: Table) -> Table:
    """Return the table of unrounded totals from which a health table was derived."""
    return Table(health.spark, f"{health.folder.path}_totals", schemas.HEALTH_TOTALS)


class Warehouse:
    """The warehouse tables. Those updated by streams are hashed by vehicle into ``buckets``.

    More buckets make late-arriving readings cheaper to merge and produce smaller files; aim for
    about one per 10,000 vehicles. The bucket count can't change once a table has been written.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.bucketed = bucketed = {"buckets": buckets}
        hourly_buckets = max(1, buckets // _BUCKETS_PER_HOURLY_BUCKET)
        self.hourly = hourly = {"by_hour": True, "buckets": hourly_buckets}

        # Star schema. Both fact views share the same files; only late rows reference an upload.
        self.raw = self._by_day("telemetry", schemas.RAW)
        self.fact = self._by_day("fact_telemetry", schemas.FACT)
        self.corrected_fact = self._by_day("fact_telemetry", schemas.CORRECTED_FACT)
        self.vehicles = self._table("dim_vehicle", schemas.VEHICLE)

        # Master data from the fleet registry
        self.registry = self._table("registered_vehicles", schemas.REGISTRY_RECORD)
        self.registry_history = self._table("registry_history", schemas.REGISTRY_PERIOD)

        # Flagged and cleaned readings
        self.enriched = self._by_day("telemetry_enriched", schemas.ENRICHED)
        self.curated = self._by_day("curated_readings", schemas.RAW)
        self.rejected_readings = self._table(
            "rejected_readings", schemas.REJECTED_READING
        )
        self.keyless_uploads = self._table("keyless_uploads", schemas.LATE_READING)

        # Health, features, models and scores
        self.health = self._table("battery_health", schemas.HEALTH)
        self.health_totals = get_totals_table(self.health)
        self.health_uploads = self._table(
            "health_uploads", schemas.HEALTH_UPLOAD, "received_date"
        )
        self.daily = self._by_day("daily_measures", schemas.CORRECTED_DAILY)
        self.features = self._table("ml_features", schemas.FEATURES)
        self.anomaly_model = self._table("anomaly_model", schemas.MODEL_TERM)
        self.next_day_model = self._table("next_day_model", schemas.MODEL_TERM)
        self.predictions = self._by_day("predictions", schemas.PREDICTION)
        self.backtest_models = self._table("backtest_models", schemas.MODEL_TERM)
        self.backtest_scores = self._by_day("backtest_scores", schemas.BACKTEST_SCORE)
        self.restatement = self._by_day("restatement", schemas.RESTATED_DAY)

        # Mergeable daily sketches
        self.temperature_sketches = self._by_day(
            "temperature_sketches", schemas.TEMPERATURE_SKETCH
        )
        self.activity_sketches = self._by_day(
            "activity_sketches", schemas.ACTIVITY_SKETCH
        )

        # Readings ingested from the topic, and tables derived from them by streaming jobs
        self.landed = self._by_day("telemetry_stream", schemas.LANDED)
        self.unique_readings = self._by_day(
            "unique_readings", schemas.UNIQUE_READING, **hourly
        )
        self.vehicle_state = self._table(
            "vehicle_state", schemas.VEHICLE_STATE, **bucketed
        )
        self.alerts = self._by_day("fleet_alerts", schemas.ALERT, **bucketed)
        self.live_daily = self._by_day(
            "live_daily_measures", schemas.LIVE_DAILY, **bucketed
        )
        self.live_scores = self._by_day(
            "live_risk_scores", schemas.LIVE_SCORE, **bucketed
        )
        self.charge_starts = self._by_day(
            "charge_starts", schemas.CHARGE_START, **bucketed
        )
        self.followups = self._by_day(
            "low_charge_followups", schemas.LOW_CHARGE_FOLLOWUP, **hourly
        )
        self.anomaly_windows = self._by_day(
            "anomaly_windows", schemas.ANOMALY_WINDOW, fold=sum_windows
        )
        self.online_periods = self._by_day(
            "online_periods",
            schemas.ONLINE_PERIOD,
            fold=partial(join_periods, keys=schemas.VEHICLE_DAY),
        )

        # Topic health monitoring, partitioned by publish date
        self.rejected_messages = self._by_publish_day(
            "rejected_messages", schemas.REJECTED_MESSAGE
        )
        self.unlanded_messages = self._by_publish_day(
            "unlanded_messages", schemas.UNLANDED_MESSAGE
        )
        self.delivery_health = self._by_publish_day(
            "delivery_health", schemas.DELIVERY_HEALTH, fold=sum_hours
        )
        self.drains = self._table("backlog_drains", schemas.DRAIN)

    def restatement_baseline(self, upload_set_id: str) -> Table:
        """Return the snapshot of flags and scores from before the given upload set was merged."""
        return self._table(
            f"restatement_baselines/{upload_set_id}", schemas.DAY_OUTCOME
        )

    def progress_folder(self, consumer: str) -> str:
        """Return the directory for the ``consumer`` stream's checkpoint and private state."""
        return f"{self.root}/progress/{consumer}"

    def _table(
        self,
        name: str,
        schema: StructType,
        day_column: str | None = None,
        **layout: Any,
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, day_column, **layout)

    def _by_day(self, name: str, schema: StructType, **layout: Any) -> Table:
        return self._table(name, schema, "event_date", **layout)

    def _by_publish_day(self, name: str, schema: StructType, **layout: Any) -> Table:
        return self._table(name, schema, "publish_date", **layout)
