"""Tests for source mixing against hand-computed targets and fair queueing guarantees."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, split_words
from voltrail.llm.mixing import mix_sources, assign_cyclic_weights
from voltrail.llm.ordering import with_exclusive_prefix_sum
from voltrail.session import create_small_dataframe

# With a 10,000-word budget, "a" is capped immediately and "b" only after a's excess is redistributed.
SOURCE_SIZES = {"a": 100, "b": 700, "c": 6_200, None: 3_000}
TARGETS = {"a": 300, "b": 2_100, "c": 7_600 / 6, None: 7_600 * 5 / 6}
LENGTHS = [1, 4, 5, 10]
DOCUMENT_ROWS = [
    (doc_id, "word " * length, source)
    for doc_id, (source, length) in enumerate(
        (source, length)
        for source, size in SOURCE_SIZES.items()
        for length in LENGTHS * (size // 20)
    )
]


def run_mix(spark, rows: list[tuple], partitions: int = 3, **mix_kwargs):
    docs = documents(spark, rows, partitions)
    return mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1]), **mix_kwargs)


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix(spark, DOCUMENT_ROWS)


def test_sources_reach_capped_targets_with_balanced_epochs(mix):
    rows = mix.allocation().collect()
    assert 10_000 - max(LENGTHS) < sum(row.taken for row in rows) <= 10_000
    for source, target in TARGETS.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (r.source_size, r.target) == (SOURCE_SIZES[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(LENGTHS)
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )


def test_every_prefix_matches_target_proportions(mix):
    ordered_rows = mix.documents("position").orderBy("position").collect()
    word_counts = Counter()
    for row in ordered_rows:
        assert row.position == word_counts.total()
        word_counts[row.source] += len(split_words(row.text))
        for source, target in TARGETS.items():
            assert abs(
                word_counts[source] - word_counts.total() * target / 10_000
            ) <= 2 * max(LENGTHS)
    expected_copies = Counter(
        {row.doc_id: row.copies for row in mix.allocation().collect()}
    )
    assert Counter(row.doc_id for row in ordered_rows) == expected_copies


def test_short_documents_do_not_consume_other_sources_unused_budget(spark):
    rows = [(n, "word " * 1_000, "a") for n in range(2)] + [
        (n, "word", "b") for n in range(2, 702)
    ]
    totals_df = (
        run_mix(spark, rows).allocation().groupBy("source", "target").sum("taken")
    )
    assert {row.source: row[2] for row in totals_df.collect()} == {"a": 1_000, "b": 772}


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    assert to_multiset(
        run_mix(spark, DOCUMENT_ROWS[::-1], partitions=7).allocation()
    ) == to_multiset(mix.allocation())
    assert to_multiset(
        run_mix(spark, DOCUMENT_ROWS, seed=1).allocation()
    ) != to_multiset(mix.allocation())


def test_treats_each_edge_case_row_as_separate_document(spark):
    edge_case_mix = run_mix(spark, make_edge_case_rows(), share=4)
    sizes = [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()]
    expected = Counter((doc_id, size, 3 * size) for doc_id, size in sizes)
    assert (
        to_multiset(edge_case_mix.allocation(), "doc_id", "size", "taken") == expected
    )
    non_blank_rows = [row for row in make_edge_case_rows() if split_words(row[1])]
    assert to_multiset(
        edge_case_mix.documents(), "doc_id", "text", "source"
    ) == Counter(3 * non_blank_rows)
    assert edge_case_mix.documents().columns == documents(spark, []).columns


def test_source_without_valid_weight_gets_zero_allocation(spark):
    weight_rows = [
        ("c", 1.0),
        ("c", 2.0),
        (None, 1.0),
        ("a", float("nan")),
        ("b", -1.0),
        ("x", 9.0),
    ]
    weights_df = create_small_dataframe(
        spark, weight_rows, "source string, weight double"
    )
    allocation_df = mix_sources(
        documents(spark, DOCUMENT_ROWS), weights_df, share=0.1
    ).allocation()
    assert set(to_multiset(allocation_df, "source", "target")) == {
        ("a", 0),
        ("b", 0),
        ("c", 750),
        (None, 250),
    }
    assert allocation_df.filter("target = 0 AND taken > 0").isEmpty()


def test_prefix_sum_carries_across_range_partitions(spark):
    amounts = random.Random(0).choices(range(-5, 10**12), k=30_000)
    df = create_small_dataframe(
        spark, list(enumerate(amounts)), "n long, amount long"
    ).repartition(5)
    prefix_sums = (
        with_exclusive_prefix_sum(df, ["n"], col("amount"), "before")
        .orderBy("n")
        .toArrow()
    )
    assert prefix_sums["before"].to_pylist() == list(
        accumulate(amounts[:-1], initial=0)
    )
