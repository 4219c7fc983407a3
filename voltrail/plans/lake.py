"""Data lake ingestion, schema checks, file compaction and retention."""

from __future__ import annotations

import dataclasses
import logging
import math
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    xxhash64,
)

from voltrail import schemas
from voltrail.operators.quality import detect_schema_drift
from voltrail.operators.readings import to_fact, with_finite_measures
from voltrail.session import run_concurrently, written
from voltrail.sources.lake import COMPACTED_PREFIX, Lake
from voltrail.sources.tables import Day, Table, require_schema

log = logging.getLogger(__name__)

# Below the size of a Parquet row group, so that each compacted file is read by one task.
TARGET_FILE_BYTES = 96 * 2**20

RETENTION_DAYS = 365


class CompactedDay(NamedTuple):
    day: str
    files_before: int
    files_after: int


def ingest(readings: DataFrame, lake: Lake) -> int:
    """Write raw readings to the lake, partitioned by UTC date, and return the number of new files.

    Afterwards the lake holds at least as many copies of each row as the input. An input can thus
    be re-ingested, even after it has grown, and late-arriving rows never overwrite a partition.
    Readings with a null timestamp go to ``lake.undated``.
    """
    require_schema(readings.schema, schemas.READING, "The input")
    file_count, _ = run_concurrently(
        lake.spark,
        lambda: lake.readings.insert_surplus(_to_lake_rows(readings)),
        lambda: lake.undated.insert_surplus(_get_undated_readings(readings)),
    )
    log.info("Wrote %d files to %s", file_count, lake.readings.path)
    return file_count


def append_upload(readings: DataFrame, lake: Lake, upload: str) -> int:
    """Append an upload's readings without deduplicating, and return the number of new files.

    Idempotent: the lake records each ``upload`` name and loads it only once.
    """
    file_count, _ = run_concurrently(
        lake.spark,
        lambda: lake.readings.append(_to_lake_rows(readings), upload),
        lambda: lake.undated.append(_get_undated_readings(readings), upload),
    )
    return file_count


def _to_lake_rows(readings: DataFrame) -> DataFrame:
    return to_fact(readings).withColumnRenamed("event_date", "date")


def _get_undated_readings(readings: DataFrame) -> DataFrame:
    return with_finite_measures(readings).filter(isnull("timestamp"))


def read_as_fact(
    lake: Lake, first: Day | None = None, last: Day | None = None
) -> DataFrame:
    """Read partitions ``first`` to ``last``, renaming the partition column to ``event_date``."""
    return lake.readings.read_between(first, last).withColumnRenamed(
        "date", "event_date"
    )


def check_schemas(lake: Lake) -> DataFrame:
    """Return each partition's row count and the most severe schema drift in its files, if any."""
    return detect_schema_drift(lake.footers())


def compact(
    lake: Lake,
    first: Day | None = None,
    last: Day | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactedDay]:
    """Compact the partitions from ``first`` to ``last``, sorting each file by vehicle and time.

    A partition is swapped only after its new files are fully written and the row counts match.
    """
    write_options = {"mapreduce.output.basename": COMPACTED_PREFIX}
    table = dataclasses.replace(lake.readings, options=write_options)
    with table.turn():
        before = _get_file_stats(table, table.days(first, last))
        if not before:
            return []
        targets = {
            day: min(n, math.ceil(size / target_bytes))
            for day, (n, size) in before.items()
        }
        existing_df = table.read_days(before)

        def validate_row_counts(compacted_df: DataFrame) -> None:
            old = _count_rows_per_day(existing_df)
            new = _count_rows_per_day(compacted_df)
            if old != new:
                raise RuntimeError(
                    f"Compaction would change the rows per day from {old} to {new}"
                )

        table.rewrite(
            _spread_over_files(existing_df, targets),
            regroup=False,
            check=validate_row_counts,
        )
        after = {
            day: count
            for day, (count, _) in _get_file_stats(table, list(before)).items()
        }
    days = [
        CompactedDay(day, count, after.get(day, 0))
        for day, (count, _) in before.items()
    ]
    log.info(
        "Compacted %d days into %d files",
        len(days),
        sum(day.files_after for day in days),
    )
    return days


def expire_partitions(
    lake: Lake,
    fact_table: Table,
    as_of_date: date,
    retention_days: int = RETENTION_DAYS,
) -> dict[str, int]:
    """Expire lake partitions that are at least ``retention_days`` old.

    Missing readings are first backfilled into the fact table; the result counts them per day.
    A partition expires only after the stored fact table is verified to contain all of its rows.
    Its directory is soft-deleted; permanent deletion is left to the storage lifecycle policy.
    """
    cutoff = as_of_date - timedelta(days=retention_days)
    with lake.readings.turn(), fact_table.turn():
        days = lake.readings.days(last=cutoff)
        if not days:
            return {}
        readings = read_as_fact(lake, last=cutoff)
        with written(fact_table.lacking(readings)) as missing_df:
            backfill_counts = _count_rows_per_day(missing_df, "event_date")
            fact_table.append(missing_df)
        if backfill_counts and not fact_table.lacking(readings).isEmpty():
            raise RuntimeError(
                f"{fact_table.path} still lacks readings of the days up to {cutoff}"
            )
        for day in days:
            (lake.expired / day).touch()
        lake.readings.retire_days(days)
    log.info(
        "Expired %d days after saving %d readings",
        len(days),
        sum(backfill_counts.values()),
    )
    return {day: backfill_counts.get(day, 0) for day in days}


def _count_rows_per_day(df: DataFrame, day_column: str = "date") -> dict[str, int]:
    counts = df.groupBy(day_column).count()
    return dict(counts.withColumn(day_column, col(day_column).cast("string")).collect())


def _get_file_stats(table: Table, days: list[str]) -> dict[str, tuple[int, int]]:
    """Return (file count, total bytes) for each day with data files, from Spark's file listing."""
    if not days:
        return {}
    files_df = table.spark.read.load(
        [table.day_folder(day).path for day in days], "binaryFile"
    )
    day = regexp_extract("path", r"/date=([^/]+)/[^/]+\z", 1)
    stats_df = files_df.groupBy(day).agg(F.count("*"), F.sum("length"))
    return {day: (count, size) for day, count, size in sorted(stats_df.collect())}


def _spread_over_files(
    stored: DataFrame, files_per_day: Mapping[str, int]
) -> DataFrame:
    """Repartition into one Spark partition per target output file.

    Rows are assigned by a hash of their source file name and row index. This is deterministic
    across task retries and avoids skew from high-volume vehicles or duplicate rows.
    """
    days = lit(list(files_per_day)).cast("array<date>")
    counts = list(files_per_day.values())
    *offsets, num_partitions = accumulate(counts, initial=0)
    offset, count = (
        map_from_arrays(days, lit(n))[col("date")] for n in (offsets, counts)
    )
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    return stored.repartitionById(
        num_partitions, (offset + pmod(row_hash, count)).cast("int")
    )
