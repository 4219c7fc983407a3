"""Tests for SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    brute_force_component_ids,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from voltrail.llm.gray_index import find_spanning_edges
from voltrail.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from voltrail.session import create_small_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCUMENT_ROWS = [
    *(
        (n, apply_random_edits(generate_text(n % 5 + 10, 400), n, n % 4), "a")
        for n in range(120)
    ),
    (200, generate_text(20, 50).upper().replace(" ", "\n\t"), "a"),
    (201, generate_text(20, 50), "a"),
    (202, "É b c", "a"),
    (203, "é B C", "a"),
    (None, generate_text(21, 50), "a"),
    *make_edge_case_rows(),
]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    set_bits = (
        b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    ids = [row[0] for row in DOCUMENT_ROWS]
    fingerprints = [reference_simhash(row[1]) for row in DOCUMENT_ROWS]
    return list(
        zip(
            ids,
            fingerprints,
            brute_force_component_ids(
                ids, fingerprints, lambda a, b: hamming_distance(a, b) <= 4
            ),
        )
    )


def test_near_duplicate_groups_match_brute_force(spark, expected):
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, DOCUMENT_ROWS), page_size=16)
    ) == Counter(expected)


def test_keeps_exactly_one_row_per_group(spark, expected):
    docs = documents(spark, DOCUMENT_ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = {row for row in expected if row[0] == row[2]}
    assert to_multiset(deduped_df, "doc_id") == Counter(
        row[:1] for row in representatives
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 7), (4, 1024), (1, 64), (6, 100)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, page_size):
    rng, fingerprints = random.Random(distance), [0, -1, -(2**63)]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
        )
        base_fingerprint = (
            rng.choice(fingerprints) if rng.random() < 0.8 else rng.getrandbits(64)
        )
        fingerprints.append(to_signed_int64(base_fingerprint ^ flip_mask))
    fingerprints = sorted(
        {
            *fingerprints,
            *(
                to_signed_int64(fingerprints[-1] ^ byte_mask << 20)
                for byte_mask in range(256)
            ),
        }
    )

    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = set(to_multiset(find_spanning_edges(fingerprints_df, distance, page_size)))
    actual = brute_force_component_ids(
        fingerprints, fingerprints, lambda a, b: (b, a) in edges
    )
    assert actual == brute_force_component_ids(
        fingerprints, fingerprints, lambda a, b: hamming_distance(a, b) <= distance
    )
