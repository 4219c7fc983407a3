"""Skew-resistant join, multiset difference and limit operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from voltrail.session import truncate_lineage

# Session config key for the maximum number of rows from one group that a task should process.
ROWS_PER_TASK_SETTING = "spark.voltrail.rowsPerTask"
_ROWS_PER_TASK = 1_000_000

_SALT = "_salt"

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_NUMBER_BITS = 33


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with few rows per key.

    Uses a plain join if Spark estimates ``lookup`` to be within the broadcast threshold. Otherwise,
    ``df`` is salted by the hash of ``salt_columns`` and lookup rows are replicated only for the
    salts that occur. A rare key needs one copy and a hot key is spread across all tasks, with no
    need to list hot keys in advance. Salting reads ``df`` twice, so it should be materialised or
    cheap to compute. ``how`` must be inner, left, semi or anti.
    """
    if _will_be_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    num_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn(_SALT, pmod(xxhash64(*salt_columns), lit(num_salts)))
    salted_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def salted_except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference of ``left`` minus ``right``, treating nulls as equal.

    Equivalent to ``exceptAll``, but spreads heavily duplicated rows across multiple tasks.
    """
    chunk_size = rows_per_task(left.sparkSession)
    signed = left.withColumn("_n", lit(1)).unionByName(right.withColumn("_n", lit(-1)))
    net_counts = (
        signed.groupBy(left.columns).agg(F.sum("_n").alias("_n")).filter(col("_n") > 0)
    )
    chunks = net_counts.withColumn(
        "_n", explode(sequence("_n", lit(1), lit(-chunk_size)))
    )
    copy_index = explode(sequence(lit(1), least("_n", lit(chunk_size))))
    repartitioned = chunks.repartition(
        shuffle_partitions(left.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("_n", copy_index).drop("_n")


def ordered_limit(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, range-partitioned if too many for a task."""
    if limit <= rows_per_task(df.sparkSession):
        return df.orderBy(*order_by).limit(limit)
    indexed = truncate_lineage(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_counts = indexed.groupBy(shiftright("_id", _ROW_NUMBER_BITS)).count()
    for partition_id, row_count in sorted(partition_counts.collect()):
        if limit <= row_count:
            indexed = indexed.filter(
                col("_id") < (partition_id << _ROW_NUMBER_BITS) + limit
            )
            break
        limit -= row_count
    return indexed.orderBy("_id").drop("_id")
