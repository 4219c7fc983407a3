"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from voltrail.operators.skew import salted_join
from voltrail.session import truncate_lineage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    Each edge must point from a ``node`` to a smaller ``target``. A component's minimum node has no
    output row. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which shorten paths by a constant factor per
    iteration and never increase the edge count. Neighbours are aggregated rather than collected,
    so components of any size stay distributed across tasks.
    """
    edges_df = truncate_lineage(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = truncate_lineage(_small_star(_large_star(edges_df)))
    return edges_df


def _get_min_targets(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("target").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum target, if there is one."""
    min_targets_df = _get_min_targets(edges_df).withColumnRenamed("node", "target")
    joined_df = salted_join(edges_df, min_targets_df, ["target"], ["node"], "left")
    return joined_df.select("node", coalesce("lowest", "target").alias("target"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other targets to its minimum target."""
    node = when(col("target") == col("lowest"), col("node")).otherwise(col("target"))
    joined_df = edges_df.join(_get_min_targets(edges_df), "node")
    return joined_df.select(
        node.alias("node"), col("lowest").alias("target")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("target", "node")).alias("outgoing", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("outgoing").alias("outgoing"), count("*").alias("n")
    )
    return degrees_df.filter((col("outgoing") == 1) & (col("n") > 1)).isEmpty()
