"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltrail.session import create_small_dataframe

# Column names used by the operators themselves, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *"key found row version host line lines place count total size number queue target".split(),
    *"score predicted ids decoded fingerprint root node spans start end secrets position".split(),
    *"n_removed anchor words shard frame signatures _salt _range _amount a.b".split(),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words, about a third of which are English stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "a", "is", "to"]

    def random_word() -> str:
        return "w" + "".join(
            chr(ord("a") + int(digit)) for digit in str(rng.randrange(vocab_size))
        )

    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.3 else random_word()
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (1001, None, "a"),
        (1002, "", "a"),
        (1003, " \t\r\n\v\f ", None),
        (1004, "one", "b"),
        (1005, "Two halves  ÄÖÜ ΟΔΟΣ é ́x 😀\x00\x1c中文 end\n", "b"),
        (1006, generate_text(1, 80), "a"),
        (1006, generate_text(1, 80), "a"),
        (1006, generate_text(2, 70), "b"),
        (None, generate_text(1, 80), None),
        (None, None, None),
        (-(2**63), generate_text(3, 60), "é"),
        (2**63 - 1, generate_text(3, 60), "Z"),
        (1007, generate_text(4, 30_000), "c"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    docs = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return docs.repartition(partitions).select(
        "*", *(lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_component_ids(
    ids: Sequence[int | None], values: Sequence[Hashable], has_edge: Callable[..., bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component by comparing all pairs of values."""
    components = {value: {value} for value in values}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, value) for doc_id, value in zip(ids, values) if doc_id is not None
    ]
    return [
        min(
            (doc_id for doc_id, other in rows_with_id if other in components[value]),
            default=None,
        )
        for value in values
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
