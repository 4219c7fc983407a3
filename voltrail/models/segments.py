"""Cluster vehicles by usage profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from voltrail.session import truncate_lineage

SEGMENT_FEATURES = ("avg_speed", "avg_batt_temp", "charging_share")


def with_segments(
    profiles_df: DataFrame,
    num_segments: int = 4,
    feature_cols: Sequence[str] = SEGMENT_FEATURES,
    seed: int = 0,
) -> DataFrame:
    """Add a k-means ``segment`` column, standardising features so that none dominates by scale."""
    profiles_df = truncate_lineage(profiles_df)
    feature_stats = profiles_df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in feature_cols]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles_df.withColumn("segment", lit(0))

    standardised_cols = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=seed, maxIter=50, tol=0.01
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
