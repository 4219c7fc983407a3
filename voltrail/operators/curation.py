"""Detect duplicate readings and split the data into clean and quarantined rows."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

from voltrail import schemas
from voltrail.functions.clock import utc_date
from voltrail.functions.numbers import is_true
from voltrail.functions.rules import (
    concat_true_condition_names,
    plausibility_violations,
)
from voltrail.operators.readings import (
    greatest_per_key,
    drop_null_vehicle_ids,
    with_finite_measures,
)
from voltrail.operators.skew import salted_join
from voltrail.schemas import READING_KEY
from voltrail.session import truncate_lineage

DUPLICATE_REASON = "repeat"


class CurationResult(NamedTuple):
    clean: DataFrame
    rejected: DataFrame


def repeated_readings(fact: DataFrame) -> DataFrame:
    """Return duplicated (vehicle, timestamp) keys and whether their rows conflict."""
    candidates_df, _ = _split_duplicate_candidates(drop_null_vehicle_ids(fact))
    versions_df = candidates_df.groupBy(schemas.READING.names).count()
    return (
        versions_df.groupBy(READING_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .withColumn("conflicting", col("versions") > 1)
    )


def split_readings(readings: DataFrame) -> CurationResult:
    """Keep one valid reading per vehicle and timestamp, and reject the rest with ``reasons``."""
    violations = {
        "no_vehicle_id": ~is_true(col("vehicle_id") != ""),
        "no_timestamp": isnull("timestamp"),
        **plausibility_violations(),
    }
    is_invalid = is_true(reduce(or_, violations.values()))
    df = with_finite_measures(readings).select(schemas.READING.names)
    candidates_df, unique_df = _split_duplicate_candidates(df.filter(~is_invalid))

    # The file name and row index distinguish exact duplicates and are stable across task retries.
    row_id = struct("_metadata.file_name", "_metadata.row_index")
    candidates_df = truncate_lineage(candidates_df).withColumn("place", row_id)
    deduplicated_df = greatest_per_key(
        candidates_df, READING_KEY, [*schemas.READING_VALUES, "place"]
    )
    duplicates_df = candidates_df.join(deduplicated_df, "place", "anti").select(
        *df.columns, lit(DUPLICATE_REASON)
    )

    clean_df = unique_df.unionByName(deduplicated_df.drop("place"))
    return CurationResult(
        clean_df.withColumn("event_date", utc_date("timestamp")),
        df.filter(is_invalid)
        .withColumn("reasons", concat_true_condition_names(violations))
        .union(duplicates_df),
    )


def _split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and rows with a unique (vehicle, timestamp) key.

    Duplicate keys are rare, so they are detected by key hash and only those rows need comparing.
    A hash collision is harmless: it only adds two more rows to the candidates.
    """
    hashed_df = df.withColumn("key", xxhash64(*READING_KEY))
    duplicate_hashes_df = truncate_lineage(
        hashed_df.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    candidates_df, unique_df = (
        salted_join(hashed_df, duplicate_hashes_df, ["key"], df.columns, how).drop(
            "key"
        )
        for how in ("semi", "anti")
    )
    return candidates_df, unique_df
