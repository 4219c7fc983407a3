"""Tests that a salted join matches a regular join and balances rows across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_tuples, values
from voltrail.operators.skew import salted_join


@pytest.fixture(scope="module")
def sides(spark):
    """Return join inputs with auto-broadcast disabled. Half of the left rows share one hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    skewed_df = session.range(3_000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 501, 1)) AS key", "id"
    )
    return skewed_df, session.range(400).selectExpr("id % 300 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(sides):
    joined_df = salted_join(*sides, ["key"], ["id"], "left")
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 6
