"""Tests for each query against its reference SQL, on edge-case and empty inputs."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_jobs_concurrently, run_sql
from voltrail.models.logistic import SingleClassError
from voltrail.queries.catalogue import QUERIES
from voltrail.queries.definitions import list_sql_queries, get_query_sql

MODEL_DEPENDENT_QUERIES = {
    "nightly_run",
    "anomaly_model_train",
    "anomaly_model_evaluate",
    "alert_threshold_curve",
    "class_probabilities",
    "top_risk_days",
    "predictions_refresh",
    "high_risk_count",
    "stream_risk_scores",
    "anomaly_model_backtest",
    "late_data_restatement",
}
PROCESSING_TIME_COLUMNS = {"processed_at", "ingest_time", "refreshed_at"}


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    yield from run_jobs_concurrently(
        request, "name", lambda name: QUERIES[name](spark, awkward_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir):
    yield from run_jobs_concurrently(
        request, "name", lambda name: QUERIES[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(name, on_awkward_rows, awkward_dir):
    result = on_awkward_rows[name].result()
    expected = run_sql(get_query_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    for column in PROCESSING_TIME_COLUMNS.intersection(result.column_names):
        assert result[column].null_count == 0


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - MODEL_DEPENDENT_QUERIES))
def test_query_handles_empty_tables(name, on_no_rows, empty_dir):
    result = on_no_rows[name].result()
    if name in list_sql_queries():
        assert_same_rows(result, run_sql(get_query_sql(name), empty_dir))
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("name", sorted(MODEL_DEPENDENT_QUERIES))
def test_model_dependent_query_raises_on_empty_tables(name, on_no_rows):
    with pytest.raises(SingleClassError, match="both classes"):
        on_no_rows[name].result()
