"""Tests for intermediate result storage and concurrent job execution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from voltrail.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    truncate_lineage,
    scratch_path,
    written,
)


def test_truncate_lineage_writes_to_shared_folder(spark):
    materialized_df = truncate_lineage(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_materialized_batch_is_cleaned_up_on_exit(spark):
    with written(spark.range(5)) as materialized_df:
        files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
        assert materialized_df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)


def test_scratch_path_requires_shared_folder_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(cluster_session, "rows")


def test_job_failure_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
