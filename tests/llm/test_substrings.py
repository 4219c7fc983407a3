"""Tests for substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from voltrail.llm import substrings
from voltrail.llm.rlz import ReferenceBlock
from voltrail.llm.substrings import drop_repeated_passages
from voltrail.operators.skew import shuffle_partitions

COLUMNS = "doc_id", "n_words", "n_removed", "text"


def brute_force_deduplicate(rows: list[tuple], window: int) -> Counter:
    def extract_windows(doc_id: int | None, words: list[str]) -> list[tuple]:
        num_windows = 0 if doc_id is None else len(words) - window + 1
        return [tuple(words[start : start + window]) for start in range(num_windows)]

    min_doc_ids, results = {}, Counter()
    for doc_id, text, *_ in rows:
        for passage in extract_windows(doc_id, split_words(text)):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = [
            n
            for n, passage in enumerate(extract_windows(doc_id, words))
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return results


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_factors_are_the_maximal_matches(references, text):
    block = ReferenceBlock()
    for reference in references:
        block.add(reference)
    ranges = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1)]
    matches = {(a, b) for a, b in ranges if any(text[a:b] in ref for ref in references)}
    maximal_matches = [
        (a, b) for a, b in sorted(matches) if not {(a - 1, b), (a, b + 1)} & matches
    ]
    assert list(block.factors(text)) == maximal_matches


def test_removes_passages_of_at_least_fifty_words_from_later_documents_only(spark):
    long_text = " ".join(f"p{n}" for n in range(50))
    short_text = " ".join(f"q{n}" for n in range(49))
    rows = [
        (5, f"x {long_text} y {short_text} z {long_text}"),
        (3, f"{long_text} u {long_text} {short_text}"),
        (9, long_text.upper()),
    ]
    results_by_id = {
        row.doc_id: row
        for row in drop_repeated_passages(documents(spark, rows)).collect()
    }
    assert [results_by_id[doc_id].n_removed for doc_id in (3, 5, 9)] == [0, 100, 0]
    assert results_by_id[5].text == f"x y {short_text} z"
    assert [tuple(span) for span in results_by_id[5].spans] == [(1, 51), (102, 152)]


@pytest.mark.parametrize("block_segments", [256, 3])
def test_duplicates_edits_and_shared_passage_match_brute_force(spark, block_segments):
    shared_passage = generate_text(99, 70)
    rows = [
        *(
            (n, apply_random_edits(generate_text(n % 4 + 10, 300), n, n % 5))
            for n in range(40)
        ),
        *(
            (
                n,
                f"{generate_text(n, n % 60)} {shared_passage}\n{generate_text(-n, n % 45)}",
            )
            for n in range(100, 190)
        ),
        *(
            (n, "ha " * size)
            for n, size in [(300, 49), (301, 700), (302, 50), (303, 49)]
        ),
        *make_edge_case_rows(),
    ]
    result_df = drop_repeated_passages(
        documents(spark, rows), block_segments=block_segments
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force_deduplicate(rows, 50)


@pytest.mark.parametrize(
    ("window", "block_segments"), [(1, 9), (5, 256), (11, 256), (13, 4)]
)
def test_overlapping_passages_match_brute_force(spark, window, block_segments):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    rows = [(rng.randrange(50), text) for text in texts]
    result_df = drop_repeated_passages(documents(spark, rows), window, block_segments)
    assert to_multiset(result_df, *COLUMNS) == brute_force_deduplicate(rows, window)


def test_hot_key_is_preaggregated_to_one_row_per_salt(spark, monkeypatch):
    captured_dfs = []
    original_settle = substrings._settle

    def settle_spy(spans_df, group):
        captured_dfs.append(spans_df)
        return original_settle(spans_df, group)

    monkeypatch.setattr(substrings, "_settle", settle_spy)
    rows = [(n, generate_text(7, 50)) for n in range(400)]
    result_df = drop_repeated_passages(documents(spark, rows), block_segments=2)
    assert to_multiset(result_df, *COLUMNS) == brute_force_deduplicate(rows, 50)
    raw_count, preaggregated_count = (
        spans_df.filter("digest IS NOT NULL").count() for spans_df in captured_dfs
    )
    assert raw_count > 100 and preaggregated_count <= shuffle_partitions(spark)


def test_text_column_is_shuffled_once(spark, sample_dir):
    result_df = drop_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_executed_plan(result_df).splitlines()
    )
