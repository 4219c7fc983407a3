"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text
from voltrail.llm.quality import Ftrl, QualityModel, score, train
from voltrail.session import create_small_dataframe

# Intentional corruptions that mimic low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[-1]}x " * 60,
]
DOCUMENT_ROWS = [
    (
        n,
        (
            TEXT_CORRUPTIONS[n % 3](generate_text(n, 60))
            if n % 4 == 0
            else generate_text(n, 60)
        ),
    )
    for n in range(400)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(400)]


def make_labels_df(spark, rows: list[tuple]):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    return train(documents(spark, DOCUMENT_ROWS), make_labels_df(spark, LABELS[:200]))


def test_ftrl_updates_match_hand_computed_weights():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0, epochs=1)
    example = (np.array([0, 1]), np.array([1.0, 0.1]), 1.0)
    assert optimizer.fit([example], 3) == pytest.approx([0.4 / 1.5, 0, 0])

    gradient = 1 / (1 + math.exp(-0.4 / 1.5)) - 1
    sqrt_n = math.hypot(0.5, gradient)
    z = -0.5 + gradient - (sqrt_n - 0.5) * 0.4 / 1.5
    assert optimizer.fit([example, example], 3) == pytest.approx(
        [-(z + 0.1) / (1 + sqrt_n), 0, 0]
    )


def test_classifies_unseen_documents(spark, model):
    assert to_multiset(
        score(documents(spark, DOCUMENT_ROWS), model), "doc_id", "predicted"
    ) == Counter(LABELS)


def test_sharded_training_on_capped_sample_preserves_accuracy(spark):
    docs = documents(spark, DOCUMENT_ROWS)
    sharded_model = train(
        docs, make_labels_df(spark, LABELS), max_examples=200, shard_cells=6_000
    )
    assert to_multiset(score(docs, sharded_model), "doc_id", "predicted") == Counter(
        LABELS
    )


def test_training_is_invariant_to_duplicates_nulls_and_partitioning(spark, model):
    docs = documents(
        spark,
        DOCUMENT_ROWS[::-1] + DOCUMENT_ROWS[:50] + make_edge_case_rows(),
        partitions=5,
    )
    edge_case_labels = LABELS[:200] + LABELS[:30] + [(None, 0), (300, None), (5_000, 0)]
    assert np.array_equal(
        train(docs, make_labels_df(spark, edge_case_labels)).weights, model.weights
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded.features == model.features and np.array_equal(
        loaded.weights, model.weights
    )


def test_scores_every_row_based_only_on_text(spark, model):
    docs = documents(spark, make_edge_case_rows())
    scored_df = score(docs, model)
    scores = {((row.text or "").strip(), row.score) for row in scored_df.collect()}
    assert scored_df.columns == docs.columns and scored_df.count() == len(
        make_edge_case_rows()
    )
    assert len(scores) == len(dict(scores)) and all(
        0 <= value <= 1 for _, value in scores
    )


def test_scoring_does_not_truncate_long_text(spark, model):
    text = (
        generate_text(1, 5_000) + " " + TEXT_CORRUPTIONS[0](generate_text(2, 400_000))
    )
    assert (
        score(documents(spark, [(1, text)]), model).select("predicted").first()[0] == 0
    )


def test_model_trained_without_labels_accepts_all_documents(spark):
    docs = documents(spark, DOCUMENT_ROWS[:8])
    assert set(
        to_multiset(
            score(docs, train(docs, make_labels_df(spark, []))), "score", "predicted"
        )
    ) == {(0.5, 1)}
