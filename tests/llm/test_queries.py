"""Tests for the corpus queries on sample and empty tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, documents, get_executed_plan
from tests.support import assert_same_rows, read_input, run_jobs_concurrently
from voltrail.llm import queries, statements
from voltrail.llm.__main__ import run_command
from voltrail.llm.queries import QUERIES

TABLES = "documents", "labels", "embeddings"
SQL_STATEMENTS = {
    "boilerplate_lines": statements.BOILERPLATE_LINES_SQL,
    "repeated_passages": statements.REPEATED_PASSAGES_SQL,
    "nearest_vectors": statements.NEAREST_VECTORS_SQL,
}


@pytest.fixture(scope="module")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def on_no_rows(request, spark, no_corpus_dir):
    yield from run_jobs_concurrently(
        request, "name", lambda name: QUERIES[name](spark, no_corpus_dir).count()
    )


def reference_token_ids(tokenizer_name: str, docs: list[dict]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(doc["text"], add_special_tokens=False).ids for doc in docs]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_no_rows, name):
    assert on_no_rows[name].result() == 0


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_input(sample_dir, "labels")}
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95

    # Flip the held-out labels to verify that they don't leak into training.
    flipped_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "out", queries.held_out()
    )
    flipped_df = flipped_df.selectExpr(
        "doc_id", "if(out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores
    )


def test_bpe_digests_match_reference_tokenizer(spark, small_dir):
    docs = read_input(small_dir, "documents")
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == Counter(
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in zip(docs, reference_token_ids(queries.BYTE_TOKENIZER, docs))
    )


def test_shard_checksums_match_reference_tokenizer(spark, small_dir):
    docs = sorted(read_input(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids_with_eos = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, docs)
    ]
    offsets = np.cumsum([0, *map(len, ids_with_eos)])
    assert to_multiset(queries.token_shards(spark, small_dir)) == Counter(
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, ids_with_eos)
    )


def test_secret_spans_returns_counts_digest_and_spans_without_python_udfs(
    spark, tmp_path
):
    # These credentials are fake.
    rows = [(1, f"é token={'ab' * 16} user=ann"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path))
    standalone_spans = "assign:2:40,hex:8:40"
    assert sorted(result_df.collect()) == [
        (1, 1, 0, 1, sha256(standalone_spans), f"{standalone_spans},user:41:49"),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_cli_writes_query_output(spark, small_dir, tmp_path):
    run_command(
        spark, ["nearest_vectors", "--data", small_dir, "--output", f"{tmp_path}/out"]
    )
    assert set(pq.read_table(tmp_path / "out")["rank"].to_pylist()) == {1, 2, 3, 4, 5}
