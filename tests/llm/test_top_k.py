"""Tests for no-random-access (NRA) top-k search against brute-force scoring."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import to_multiset
from voltrail.llm.top_k import quantise, top_k
from voltrail.session import create_small_dataframe


def table(spark, rows: list[tuple]):
    vectors_df = create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
    conflicting_columns = [
        f"'x' AS {name}" for name in ("count", "row", "score", "rank")
    ]
    return vectors_df.selectExpr("*", *conflicting_columns)


def brute_force_top_k(queries: list[tuple], candidates: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        other_vectors = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in other_vectors
        )
        results.update(
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    ("largest", "width", "k", "block"),
    [(100, 16, 5, 4096), (1, 3, 5, 50), (10**8, 8, 2, 100)],
)
def test_top_k_matches_brute_force(spark, largest, width, k, block):
    rng = random.Random(width)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(width)])
        for n in range(-50, 350)
    ]
    rows += [(n, rows[0][1]) for n in range(400, 600)]
    result_df = top_k(table(spark, rows[::20]), table(spark, rows), k, 8, block)
    assert to_multiset(result_df) == brute_force_top_k(rows[::20], rows, k)


def test_query_block_requiring_multiple_passes_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-9, 9) for _ in range(6)]) for n in range(600)]
    result_df = top_k(table(spark, rows), table(spark, rows[::4]), 3)
    assert to_multiset(result_df) == brute_force_top_k(rows, rows[::4], 3)


def test_skips_invalid_rows_and_deduplicates_queries(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 7])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (7, [2**62, 1])]
    vectors_df = table(spark, valid_rows + invalid_rows)
    distinct_queries = valid_rows[:2] + valid_rows[3:]
    assert to_multiset(top_k(vectors_df, vectors_df)) == brute_force_top_k(
        distinct_queries, valid_rows, 5
    )


def test_quantise_floors_components_and_nulls_invalid_values(spark):
    vector = [0.5, -0.001, 0.999, None, float("nan"), float("-inf"), 1e30]
    df = create_small_dataframe(spark, [(vector,)], "embedding array<float>")
    assert df.select(quantise("embedding")).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        None,
        None,
    ]
