"""Propagate late and corrected readings to the nightly pipeline's downstream tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, when, xxhash64, zeroifnull

from voltrail import schemas
from voltrail.functions.clock import INTERVAL_SECONDS
from voltrail.functions.numbers import is_true
from voltrail.functions.rules import DEFAULT_THRESHOLDS, Limits
from voltrail.models import anomaly
from voltrail.models.logistic import LogisticModel
from voltrail.operators import features
from voltrail.operators.anomalies import with_anomaly_flags
from voltrail.operators.readings import drop_null_vehicle_ids
from voltrail.plans.late import merge_late_readings, get_affected_vehicle_days
from voltrail.schemas import VEHICLE_DAY
from voltrail.session import run_concurrently, truncate_lineage
from voltrail.sources.warehouse import Warehouse


def restate(
    late_df: DataFrame,
    warehouse: Warehouse,
    limits: Limits = DEFAULT_THRESHOLDS,
    interval_seconds: int = INTERVAL_SECONDS,
) -> None:
    """Merge uploads, recompute their days' flags, features and scores, and write a change report.

    The saved model is not retrained. A baseline snapshot of the affected days is written first,
    once per set of uploads, so a repeated or resumed run produces the same report.
    """
    model = LogisticModel.load(warehouse.anomaly_model)
    affected_keys = truncate_lineage(get_affected_vehicle_days(late_df))
    days = warehouse.fact.days_in(affected_keys)
    batch = _make_batch_name(late_df)
    baseline_table = warehouse.restatement_baseline(batch)
    outcomes = _get_daily_outcomes(
        warehouse.enriched.read_days(days), warehouse.predictions.read_days(days)
    )
    baseline_table.append(outcomes, batch)

    merge_late_readings(late_df, warehouse)
    flagged_df = with_anomaly_flags(
        warehouse.fact.read_days(days), limits, keep_unknown=True
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.enriched.replace_days(flagged_df, regroup=False),
        lambda: _update_features(affected_keys, warehouse, interval_seconds),
    )
    features_df = warehouse.features.read().filter(_event_date_in(days))
    warehouse.predictions.replace_days(
        anomaly.predictions(anomaly.score(features_df, model))
    )
    warehouse.restatement.replace(
        _build_report(baseline_table.read_or_empty(), days, warehouse)
    )


def _make_batch_name(late_df: DataFrame) -> str:
    uploads = late_df.select(schemas.UPLOAD.names).distinct()
    count, digest = uploads.agg(
        F.count("*"), bit_xor(xxhash64(*uploads.columns))
    ).first()
    return f"uploads-{count}-{(digest or 0) % 2**64:016x}"


def _event_date_in(days: list[str]) -> Column:
    return col("event_date").cast("string").isin(days)


def _update_features(
    affected_keys: DataFrame, warehouse: Warehouse, interval_seconds: int
) -> None:
    """Recompute features for the affected vehicle-days.

    The new values can shift the label threshold, so all rows are relabelled.
    """
    daily_df = features.daily_measures(
        warehouse.fact.read_matching(affected_keys), interval_seconds
    )
    health = warehouse.health.read_or_empty()
    recomputed = features.with_lifetime_health(
        daily_df, health, interval_seconds=interval_seconds
    )

    def upsert_and_relabel(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.drop(features.LABEL).join(
            updates_df, VEHICLE_DAY, "anti"
        )
        return features.with_label(
            truncate_lineage(unchanged_df.unionByName(updates_df))
        )

    warehouse.features.merge(truncate_lineage(recomputed), upsert_and_relabel)


def _get_daily_outcomes(enriched: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each scored vehicle-day with its count of ``flagged`` readings."""
    counts = (
        enriched.filter("is_anomaly")
        .groupBy(VEHICLE_DAY)
        .agg(F.count("*").alias("flagged"))
    )
    return predictions.join(counts, VEHICLE_DAY, "left")


def _build_report(
    baseline_df: DataFrame, days: list[str], warehouse: Warehouse
) -> DataFrame:
    groups = drop_null_vehicle_ids(warehouse.corrected_fact.read()).groupBy(VEHICLE_DAY)
    counts = groups.agg(
        (F.count("upload_id") > 0).alias("touched"), F.count("*").alias("readings")
    )
    current_df = _get_daily_outcomes(
        warehouse.enriched.read(), warehouse.predictions.read()
    )

    def get_prior_value(name: str) -> Column:
        return when(_event_date_in(days), col(f"before.{name}")).otherwise(
            col(f"after.{name}")
        )

    probabilities = get_prior_value("anomaly_probability"), col(
        "after.anomaly_probability"
    )
    was_high, is_high = (
        is_true(value > anomaly.HIGH_RISK_THRESHOLD) for value in probabilities
    )
    alert_change = when(is_high & ~was_high, "raised").when(
        was_high & ~is_high, "withdrawn"
    )
    return (
        counts.join(current_df.alias("after"), VEHICLE_DAY, "left")
        .join(baseline_df.alias("before"), VEHICLE_DAY, "left")
        .select(
            *counts.columns,
            zeroifnull(get_prior_value("flagged")).alias("flagged_before"),
            zeroifnull("after.flagged").alias("flagged_after"),
            "max_batt_temp",
            probabilities[0].alias("probability_before"),
            probabilities[1].alias("probability_after"),
            alert_change.alias("alert_change"),
        )
    )
