"""Compute prefix sums over a global sort order without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from voltrail.session import truncate_lineage, create_small_dataframe


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of the integer ``value`` over all preceding rows.

    Rows are range-partitioned, sorted, summed per partition and materialized, which keeps partition
    boundaries stable if an executor fails. Partition totals are then collected and broadcast as
    offsets. Range partitioning samples ``df`` first, so it should be materialized or cheap to
    compute.
    """

    def compute_partition_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch["_amount"].to_numpy()
            yield batch.append_column(
                output_col, pa.array(running_total + np.cumsum(values) - values)
            )
            running_total += values.sum()

    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_amount": value.cast("long"), "_range": spark_partition_id()})
    )
    schema = StructType([*partitioned.schema, StructField(output_col, LongType())])
    local_sums = truncate_lineage(
        partitioned.mapInArrow(compute_partition_prefix_sums, schema)
    )

    partition_totals = sorted(local_sums.groupBy("_range").sum("_amount").collect())
    offsets = accumulate((total for _, total in partition_totals), initial=0)
    partition_offsets = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_totals, offsets)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, partition_offsets, "_range int, _start long"
    )
    joined = local_sums.join(broadcast(offsets_df), "_range")
    return joined.select(
        *df.columns, (col("_start") + col(output_col)).alias(output_col)
    )
