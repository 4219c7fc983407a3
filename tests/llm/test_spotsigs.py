"""Tests for SpotSigs against a pure-Python reference and all-pairs Jaccard similarity."""

from __future__ import annotations

from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    brute_force_component_ids,
    make_edge_case_rows,
    generate_text,
)
from voltrail.llm.spotsigs import (
    SpotSigs,
    jaccard_similarity,
    find_near_duplicate_classes,
)
from voltrail.session import create_small_dataframe


def reference_signatures(text: str | None, scheme: SpotSigs = SpotSigs()) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in scheme.anchors
    ]
    chain_span = scheme.chain * scheme.spacing
    signatures = {
        (
            words[pos - 1],
            *(words[i] for i in content_positions[n : n + chain_span : scheme.spacing]),
        )
        for n, pos in enumerate(content_positions)
        if pos and words[pos - 1] in scheme.anchors
    }
    return frozenset(
        signatures
        or (tuple(words[n : n + scheme.chain + 1]) for n in range(len(words)))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def compute_similarities(
    spark, pairs: list[tuple], scheme: SpotSigs, threshold: float
) -> list[float]:
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    signatures_df = pairs_df.select(
        scheme.signatures("a").alias("a"), scheme.signatures("b").alias("b")
    )
    return [
        row[0]
        for row in signatures_df.select(
            jaccard_similarity(col("a"), col("b"), threshold)
        ).collect()
    ]


def test_similarity_ignores_boilerplate_case_and_punctuation(spark):
    story = "The rally kicked off a long campaign for the southern primary today, people say."
    pairs = [
        (
            story,
            f"Home | Sports | Login\n{story.upper().replace(',', ' -')} Share Print",
        ),
        (story, story.replace("rally", "match")),
        ("red green blue", "Red, green, blue!"),
        ("red green blue", "one two three"),
        (None, " "),
        ("", story),
    ]
    assert compute_similarities(spark, pairs, SpotSigs(), 0.01) == [
        1.0,
        0.5,
        1.0,
        0.0,
        1.0,
        0.0,
    ]


@pytest.mark.parametrize(
    "scheme", [SpotSigs(), SpotSigs(("the", "is"), chain=3, spacing=2)]
)
@pytest.mark.parametrize("threshold", [0.01, 0.8])
def test_pruning_preserves_similarities_above_threshold(spark, scheme, threshold):
    pairs = [
        (
            generate_text(n, 200),
            apply_random_edits(generate_text(n, 200 - 3 * n), n, n % 3),
        )
        for n in range(60)
    ]
    exact_similarities = [
        jaccard(*(reference_signatures(text, scheme) for text in pair))
        for pair in pairs
    ]
    expected = [value if value >= threshold else 0.0 for value in exact_similarities]
    assert compute_similarities(spark, pairs, scheme, threshold) == expected


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_near_duplicate_classes_match_brute_force(spark, threshold):
    rows = [
        *(
            (n, apply_random_edits(generate_text(n % 3 + 10, 100 + n), n, n % 9))
            for n in range(150)
        ),
        *(
            (n, f"{generate_text(n, n % 40)} {generate_text(50, 60)}")
            for n in range(200, 260)
        ),
        *make_edge_case_rows(),
    ]
    doc_ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1]) for row in rows]
    class_ids = brute_force_component_ids(
        doc_ids, signature_sets, lambda a, b: jaccard(a, b) >= threshold
    )
    assert 5 < len(set(class_ids)) < len(set(signature_sets)) - 20
    result_df = find_near_duplicate_classes(documents(spark, rows), threshold)
    assert to_multiset(result_df) == Counter(zip(doc_ids, class_ids))


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(documents(spark, [])).isEmpty()
