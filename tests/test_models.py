"""Tests for model accuracy on holdout data, and for model reports against brute-force results."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.support import (
    DAY,
    TODAY,
    at,
    make_fact_df,
    read_input,
    reading,
    collect_records,
    collect_sorted_tuples,
    values,
    write_inputs,
)
from voltrail.models import anomaly, evaluation
from voltrail.models.battery_life import fit_degradation_curve, forecast
from voltrail.models.logistic import LogisticModel
from voltrail.models.segments import SEGMENT_FEATURES
from voltrail.operators.features import is_held_out, train_holdout_split
from voltrail.plans import scoring
from voltrail.queries import batteries, fleet, risk
from voltrail.queries.workspace import warehouse_with_model
from voltrail.session import create_small_dataframe


def roc_auc(rows: list[dict], label_col: str) -> float:
    positives, negatives = (
        np.array([row["probability"] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    warehouse = warehouse_with_model(spark, sample_dir)
    scoring.refresh_predictions(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def scored(trained):
    return scoring.scored_features(trained)


@pytest.fixture(scope="module")
def labelled(scored):
    return collect_records(
        scored.dropna(subset="is_anomaly").withColumn("held_out", is_held_out())
    )


def test_anomaly_model_meets_auc_threshold_on_holdout(labelled):
    assert roc_auc([row for row in labelled if row["held_out"]], "is_anomaly") >= 0.95


def test_holdout_labels_do_not_leak_into_training(trained):
    flipped_label = when(is_held_out(), ~col("is_anomaly")).otherwise(col("is_anomaly"))
    model = anomaly.train(
        trained.features.read().withColumn("is_anomaly", flipped_label)
    )
    assert model.weights == pytest.approx(
        LogisticModel.load(trained.anomaly_model).weights
    )


def test_saved_coefficients_reproduce_scores(trained, scored):
    terms = {
        term: (weight, fill)
        for term, weight, fill in collect_sorted_tuples(trained.anomaly_model.read())
    }
    intercept, intercept_fill = terms.pop("intercept")
    assert intercept_fill is None and sorted(terms) == sorted(anomaly.FEATURES)
    for row in collect_records(scored):
        contributions = [
            w * (fill if row[n] is None else row[n]) for n, (w, fill) in terms.items()
        ]
        expected = (1 + math.tanh((intercept + sum(contributions)) / 2)) / 2
        assert row["probability"] == pytest.approx(expected, abs=1e-9)


def test_fit_balances_class_weights_and_imputes_nulls_with_mean(spark):
    rows = [(1.0, None, True)] * 3 + [(0.0, None, True)] + [(None, None, True)]
    rows += (
        [(1.0, None, False)] * 10
        + [(0.0, None, False)] * 30
        + [(None, None, False)] * 10
    )
    train_df = create_small_dataframe(spark, rows, "x double, dead double, hot boolean")
    model = LogisticModel.fit(train_df, ["x", "dead"], "hot")
    assert model.fill_values == {"x": pytest.approx(13 / 44), "dead": 0.0}
    means = collect_sorted_tuples(train_df.groupBy("hot").agg(avg(model.probability())))
    assert sum(mean for _, mean in means) == pytest.approx(1, abs=0.01)


def test_evaluation_metrics_match_brute_force(scored, labelled):
    scopes = {"all": labelled, "holdout": [row for row in labelled if row["held_out"]]}
    for metrics in collect_records(evaluation.evaluate(scored)):
        rows = scopes.pop(metrics.pop("scope"))
        confusion_matrix = Counter(
            (row["probability"] > 0.5, row["is_anomaly"]) for row in rows
        )
        tp, fp, fn, tn = (
            confusion_matrix[predicted, label]
            for predicted in (1, 0)
            for label in (1, 0)
        )
        true_class_probs = [
            r["probability"] if r["is_anomaly"] else 1 - r["probability"] for r in rows
        ]
        assert metrics == pytest.approx(
            {
                "row_count": len(rows),
                "true_positives": tp,
                "false_positives": fp,
                "false_negatives": fn,
                "true_negatives": tn,
                "precision": tp / (tp + fp),
                "recall": tp / (tp + fn),
                "accuracy": (tp + tn) / len(rows),
                "f1_score": 2 * tp / (2 * tp + fp + fn),
                "log_loss": -np.log(np.maximum(true_class_probs, 1e-15)).mean(),
                "roc_auc": roc_auc(rows, "is_anomaly"),
            }
        )
    assert not scopes


def test_evaluation_gives_ties_half_credit_and_handles_scores_of_zero_and_one(spark):
    scores = [
        (0.0, False),
        (0.0, True),
        (0.4, False),
        (0.4, True),
        (1.0, True),
        (0.9, None),
    ]
    schema = (
        "vehicle_id string, event_date date, probability double, is_anomaly boolean"
    )
    scored_df = create_small_dataframe(
        spark, [(None, TODAY, *score) for score in scores], schema
    )
    auc_by_scope = dict(
        collect_sorted_tuples(evaluation.evaluate(scored_df), "scope", "roc_auc")
    )
    assert auc_by_scope.keys() == {"all", "holdout"}
    assert auc_by_scope["all"] == pytest.approx(4 / 6)


def test_threshold_curve_matches_brute_force(scored, labelled):
    expected = []
    for threshold_pct in range(5, 100, 5):
        threshold = threshold_pct / 100
        confusion_matrix = Counter(
            (row["anomaly_probability"] > threshold, row["is_anomaly"])
            for row in labelled
        )
        expected.append(
            (
                threshold_pct,
                len(labelled),
                confusion_matrix[1, 1],
                confusion_matrix[1, 0],
                confusion_matrix[0, 1],
            )
        )
    assert [
        row[:5] for row in collect_sorted_tuples(evaluation.threshold_curve(scored))
    ] == expected


def test_class_probabilities_sum_to_one_per_vehicle_day(scored):
    rows = collect_sorted_tuples(anomaly.class_probabilities(scored))
    assert len(rows) == 2 * scored.count()
    for negative, positive in zip(rows[::2], rows[1::2]):
        assert negative[:3] == (*positive[:2], False)
        assert negative[3] + positive[3] == pytest.approx(1)
        assert negative[4] == positive[4] == (positive[3] > 0.5)


def test_predictions_preserve_feature_values(trained):
    passthrough_cols = [
        "vehicle_id",
        "event_date",
        "max_batt_temp",
        "avg_batt_temp",
        "health_score",
    ]
    predictions_df = trained.predictions.read()
    features_df = trained.features.read()
    assert collect_sorted_tuples(
        predictions_df, *passthrough_cols
    ) == collect_sorted_tuples(
        features_df.dropna(subset="vehicle_id"), *passthrough_cols
    )
    assert len(set(values(predictions_df, "refreshed_at"))) == 1


def test_ranking_and_alert_count_match_stored_predictions(trained):
    predictions_df = trained.predictions.read()
    rows = collect_sorted_tuples(
        predictions_df, "anomaly_probability", "vehicle_id", "event_date"
    )

    top_risk_rows = sorted(rows, key=lambda row: -row[0])[:20]
    ranking = collect_sorted_tuples(
        anomaly.top_risk_days(predictions_df), "risk_rank", "vehicle_id", "event_date"
    )
    assert ranking == [
        (rank, *row[1:]) for rank, row in enumerate(top_risk_rows, start=1)
    ]

    today_probs = [probability for probability, _, day in rows if day == TODAY]
    expected_alert = (
        TODAY,
        len(today_probs),
        sum(probability > 0.6 for probability in today_probs),
        max(today_probs),
    )
    assert collect_sorted_tuples(scoring.count_high_risk(trained, TODAY)) == [
        expected_alert
    ]
    unscored_date = TODAY.replace(year=2030)
    assert collect_sorted_tuples(scoring.count_high_risk(trained, unscored_date)) == [
        (unscored_date, 0, 0, None)
    ]


def test_split_holds_out_20_percent_per_day_independent_of_other_rows(spark):
    rows = [
        reading(f"EV-{n}" if n else None, day * DAY)
        for n in range(900)
        for day in range(3)
    ]
    assignments = collect_sorted_tuples(train_holdout_split(make_fact_df(spark, rows)))
    holdout_counts = Counter(day for _, day, split in assignments if split == "holdout")
    assert list(holdout_counts.values()) == pytest.approx([180] * 3, abs=45)
    assert set(
        collect_sorted_tuples(train_holdout_split(make_fact_df(spark, rows[::-5] * 2)))
    ) < set(assignments)


def test_next_day_model_meets_auc_threshold_on_test_split(spark, sample_dir):
    test_rows = collect_records(
        risk.next_day_risk(spark, sample_dir).filter("split = 'test'")
    )
    assert roc_auc(test_rows, "hot_next_day") >= 0.75


@pytest.mark.parametrize("degrees", [38.0, 38.01])
def test_next_day_model_predicts_constant_for_single_class_training_data(
    spark, tmp_path, degrees
):
    rows = [
        reading(vehicle, day * DAY, battery_temperature=None if day == -3 else degrees)
        for vehicle in ("EV-1", None)
        for day in (-7, -5, -4, -3, -2)
    ]
    risk_df = risk.next_day_risk(spark, write_inputs(tmp_path, {"telemetry": rows}))
    is_hot = degrees > 38
    assert [(row[1].day, *row[2:]) for row in collect_sorted_tuples(risk_df)] == [
        (30, "train", is_hot, float(is_hot)),
        (1, "test", is_hot, float(is_hot)),
    ]


def test_segments_are_compact_and_stable(spark, sample_dir):
    segments_pdf = fleet.usage_segments(spark, sample_dir).toPandas()
    points, labels = (
        segments_pdf[list(SEGMENT_FEATURES)].to_numpy(),
        segments_pdf["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.7 * (points**2).sum()


def test_four_distinct_profiles_yield_four_segments_despite_imbalance(spark, tmp_path):
    speeds = [10.0] * 200 + [10.001, 10.002, 500.0]
    rows = [reading(f"EV-{n}", speed=speed) for n, speed in enumerate(speeds)]
    segments_df = fleet.usage_segments(
        spark, write_inputs(tmp_path, {"telemetry": rows})
    )
    assert set(values(segments_df, "segment")) == {0, 1, 2, 3}


def test_forecast_recovers_known_fade_rate_including_unmeasured_packs(spark):
    rng = random.Random(9)
    packs = []
    expected_years = []
    for pack_id in range(300):
        age = rng.uniform(1, 6)
        cycles_per_year = rng.uniform(50, 300)
        fade_rate = 0.01 + 0.00005 * cycles_per_year
        measured_ratio = 1 - fade_rate * age + rng.gauss(0, 0.001)
        capacity_ratio = {0: None, 1: 2.5}.get(pack_id % 10, measured_ratio)
        packs.append(
            (
                pack_id,
                TODAY,
                age,
                age * cycles_per_year,
                rng.choice([None, 0.01, 0.02]),
                capacity_ratio,
            )
        )
        expected_years.append(0.2 / fade_rate - age)
    profiles_df = create_small_dataframe(
        spark,
        packs,
        "pack int, as_of date, age_years double, lifetime_cycles double, "
        "voltage_scatter double, capacity_ratio double",
    )
    forecast_df = forecast(profiles_df, fit_degradation_curve(profiles_df))
    remaining_years = [
        row[1] for row in collect_sorted_tuples(forecast_df, "pack", "remaining_years")
    ]
    assert remaining_years == pytest.approx(expected_years, abs=0.3)
    assert Counter(values(forecast_df, "basis")) == {"measured": 240, "fleet_curve": 60}


def test_every_reporting_vehicle_gets_a_forecast(spark, awkward_dir):
    forecasts = collect_records(batteries.battery_life_forecast(spark, awkward_dir))
    reporting_ids = set(
        values(batteries.health_trend(spark, awkward_dir), "vehicle_id")
    )
    assert sorted(row["vehicle_id"] for row in forecasts) == sorted(reporting_ids)
    assert all(math.isfinite(row["state_of_health"]) for row in forecasts)
    assert all((row["remaining_years"] or 0) >= 0 for row in forecasts)


PROFILE_SCHEMA = (
    "as_of date, age_years double, lifetime_cycles double, voltage_scatter double, "
    "capacity_ratio double"
)


def test_forecast_predicts_end_of_life_from_two_slowly_degrading_packs(spark):
    packs = [(TODAY, 1.0, None, None, 0.999), (TODAY, 3.0, None, None, 0.997)]
    profiles_df = create_small_dataframe(spark, packs, PROFILE_SCHEMA)
    forecast_df = forecast(profiles_df, fit_degradation_curve(profiles_df))
    assert values(forecast_df, "remaining_years") == pytest.approx([197, 199], rel=0.01)
    assert [day.year // 10 for day in values(forecast_df, "end_of_life")] == [222, 222]
    assert values(forecast_df, "curve_packs") == [2, 2]


def test_forecast_is_null_without_measured_packs(spark):
    profiles_df = create_small_dataframe(
        spark, [(TODAY, 1.0, 50.0, None, None)], PROFILE_SCHEMA
    )
    forecast_df = forecast(profiles_df, fit_degradation_curve(profiles_df))
    assert collect_sorted_tuples(
        forecast_df, "state_of_health", "end_of_life", "curve_packs"
    ) == [(None, None, 0)]


def test_probability_bands_avoid_skew_for_scores_near_zero_or_one(spark):
    scores = [
        0.0,
        1.0,
        *(abs(bound - n * 4e-6) for n in range(1, 1_000) for bound in (0, 1)),
    ]
    scores_df = create_small_dataframe(
        spark, [(score,) for score in scores], "p double"
    )
    banded_rows = collect_sorted_tuples(
        scores_df.select("p", evaluation.probability_band(scores_df.p))
    )
    bands = [band for _, band in banded_rows]
    assert bands == sorted(bands) and max(Counter(bands).values()) <= 5


def test_backtest_meets_auc_threshold_without_lookahead_bias(
    spark, sample_dir, tmp_path
):
    baseline_rows = collect_records(risk.anomaly_model_backtest(spark, sample_dir))
    scored = [
        {**row, "probability": row["anomaly_probability"]} for row in baseline_rows
    ]
    assert (
        len({row["event_date"] for row in baseline_rows}) == 4
        and roc_auc(scored, "is_anomaly") >= 0.84
    )

    # Inject high temperatures on the last day for all vehicles except one control vehicle.
    control_row = next(row for row in baseline_rows if row["event_date"] == TODAY)
    readings = read_input(sample_dir, "telemetry")
    for row in readings:
        if (row["timestamp"] or at(0)) >= at(0) and row["vehicle_id"] != control_row[
            "vehicle_id"
        ]:
            row["battery_temperature"] = 99.0
    perturbed_dir = write_inputs(tmp_path, {"telemetry": readings})
    perturbed_rows = collect_records(
        risk.anomaly_model_backtest(spark, perturbed_dir, first=TODAY)
    )
    probability = pytest.approx(control_row["anomaly_probability"], abs=1e-3)
    assert {**control_row, "anomaly_probability": probability} in perturbed_rows


def test_pack_life_backtest_beats_median_baseline(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    as_of = at(-3 * 365 * DAY)
    rows = collect_records(batteries.pack_life_forecast(spark, data_dir, as_of))
    forecast_by_pack = {row["pack_id"]: row for row in rows}
    worn_packs = [
        row
        for row in read_input(data_dir, "battery_packs")
        if row["removal_reason"] == "worn"
    ]
    actual_years, forecast_years = np.transpose(
        [
            (
                (pack["removed_at"] - as_of).days / 365.25,
                forecast_by_pack[pack["pack_id"]]["remaining_years"],
            )
            for pack in worn_packs
            if pack["removed_at"] and pack["pack_id"] in forecast_by_pack
        ]
    )
    model_error, baseline_error = (
        np.median(abs(actual_years - y))
        for y in (forecast_years, np.median(actual_years))
    )
    assert len(actual_years) > 100 and model_error < 0.6 * baseline_error


def test_untested_pack_falls_back_to_fleet_fade_rate(spark, tmp_path):
    year = 365.25 * DAY
    ages = {1: 3, 2: 2, 3: 1, 4: 6}
    packs = [
        {"pack_id": n, "rated_kwh": 100.0, "installed_at": at(-ages[n] * year)}
        for n in ages
    ]
    packs[-1]["removed_at"] = at(-DAY)
    capacity_tests = [
        {
            "test_id": 100 * n + q,
            "pack_id": n,
            "tested_at": at((q / 4 - ages[n]) * year),
        }
        | {"capacity_kwh": 100 - 4 * q / 4}
        for n in (1, 2)
        for q in range(4 * ages[n] + 3)
    ]
    data_dir = write_inputs(
        tmp_path, {"battery_packs": packs, "battery_tests": capacity_tests}
    )
    actual = collect_sorted_tuples(
        batteries.pack_life_forecast(spark, data_dir, at(0)), "tests", "remaining_years"
    )
    assert actual == [
        (0, pytest.approx(4)),
        (8, pytest.approx(3)),
        (12, pytest.approx(2)),
    ]
