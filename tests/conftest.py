"""Shared fixtures for the Spark session and the test input and output directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import INPUT_SCHEMAS, ROWS_PER_TASK, read_input, write_inputs
from voltrail.operators.skew import ROWS_PER_TASK_SETTING
from voltrail.session import SHARED_FOLDER_SETTING, get_session
from voltrail.sources.lake import Lake
from voltrail.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        # Low enough that skewed vehicle keys are split across tasks even on small inputs.
        ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs benefit more from fast JIT compilation than from full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = get_session("voltrail-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample exports for a fleet of about 100 vehicles."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the smallest sample dataset with edge-case rows appended."""
    base_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    edge_cases = generate_edge_case_tables()
    tables = {
        name: read_input(base_dir, name) + edge_cases[name] for name in INPUT_SCHEMAS
    }
    return write_inputs(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
