"""Spark session helpers and the shared scratch space used to truncate lineage."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from voltrail.sources.files import Location, WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This process's scratch subfolder in each shared folder.
_scratch_folders: dict[str, WorkFolder] = {}
_scratch_folders_lock = threading.Lock()

# Reference count and original value for each overridden (session, setting) pair.
_override_ref_counts: Counter[tuple[int, str]] = Counter()
_original_settings: dict[tuple[int, str], str] = {}
_overrides_lock = threading.Lock()


def get_session(
    name: str = "voltrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name)
    builder = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last thread exits the context."""
    key = spark._jsparkSession.hashCode(), setting
    with _overrides_lock:
        _original_settings.setdefault(key, spark.conf.get(setting))
        _override_ref_counts[key] += 1
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                spark.conf.set(setting, _original_settings.pop(key))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, accessible to all executors and removed at process exit."""
    return f"{_get_scratch_folder(spark).path}/{label}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> WorkFolder:
    """Return this process's scratch folder.

    Clusters must configure a shared folder. Only local sessions fall back to the temp directory.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    with _scratch_folders_lock:
        if shared_dir not in _scratch_folders:
            _scratch_folders[shared_dir] = WorkFolder(
                Location(spark, shared_dir), "voltrail"
            )
    return _scratch_folders[shared_dir]


@atexit.register
def _cleanup_scratch_folders() -> None:
    # Cleanup is best effort because the JVM may already have exited.
    with suppress(OSError, Py4JError):
        for folder in _scratch_folders.values():
            folder.discard()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared folder and reading them back.

    The copy survives executor loss and gives Spark an accurate size for choosing a join strategy.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def written(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``truncate_lineage``, but delete the copy on exit so streams don't accumulate files."""
    folder = WorkFolder(_get_scratch_folder(rows.sparkSession), "batch")
    try:
        yield _write_and_read(rows, f"{folder.path}/rows")
    finally:
        folder.discard()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use otherwise idle cores.

    All jobs finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid needing a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
