"""Tests for each corpus pipeline stage's output and schema on sample, edge-case and empty input."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_query_plan, read_input, run_jobs_concurrently
from voltrail.llm import bpe
from voltrail.llm.queries import BYTE_TOKENIZER, read_table, get_tokenizer_path
from voltrail.session import truncate_lineage

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_sample_data(spark, sample_dir):
    stage_dfs = [read_table(spark, sample_dir)]
    for stage in STAGES.values():
        stage_dfs.append(truncate_lineage(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, cleaned, deduped, mixed = (df.collect() for df in stage_dfs[:-1])

    accepted_ids = {row.doc_id for row in filtered}
    labels = read_input(sample_dir, "labels")
    confusion_matrix = Counter(
        (label["quality"], label["doc_id"] in accepted_ids) for label in labels
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        >= 0.95 * confusion_matrix.total()
    )

    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert (
        0.95
        < sum(row.n_chars for row in cleaned) / sum(row.n_chars for row in filtered)
        < 1
    )
    assert (
        0.85 * len(cleaned)
        < len({row.text for row in deduped})
        == len(deduped)
        < len(cleaned)
    )

    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) in (2, 3)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert 0.98 * words_before < words_after <= words_before

    decoded_df = bpe.decode(stage_dfs[-1], get_tokenizer_path(BYTE_TOKENIZER))
    assert to_multiset(decoded_df, "doc_id", "decoded") == Counter(
        (row.doc_id, row.text) for row in mixed
    )
    assert set(to_multiset(stage_dfs[-1], "lossless")) == {(True,)}


def test_line_dedup_keeps_boilerplate_only_documents(spark, sample_dir):
    rows = [
        (1, f"Menu\n{generate_text(1, 9)}"),
        (2, f"{generate_text(2, 9)}\nMenu"),
        (3, "Menu\n"),
        (4, None),
    ]
    cleaned_df = corpus_pipeline.dedup_lines(spark, documents(spark, rows), sample_dir)
    expected = [(1, generate_text(1, 9)), (2, generate_text(2, 9)), (3, ""), (4, None)]
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(expected)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, sample_dir):
    def run_stage(name: str):
        return STAGES[name](
            spark, documents(spark, make_edge_case_rows()), sample_dir
        ).collect()

    yield from run_jobs_concurrently(request, "name", run_stage)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, on_odd_rows, name):
    rows = on_odd_rows[name].result()
    if STAGES[name] is corpus_pipeline.tokenize:
        assert Counter(row.doc_id for row in rows) == Counter(
            row[0] for row in make_edge_case_rows()
        )
    else:
        assert rows and set(rows) <= set(
            documents(spark, make_edge_case_rows()).collect()
        )


@pytest.mark.parametrize("name", ["line_dedup", "simhash_near_dedup", "source_mixing"])
def test_stage_shuffles_text_column_once(spark, sample_dir, name):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(
        STAGES[name](
            no_broadcast_spark, read_table(no_broadcast_spark, sample_dir), sample_dir
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:text|first)#", plan)) == 1


def test_failed_job_resumes_from_last_checkpoint(
    spark, sample_dir, tmp_path, monkeypatch
):
    stage_calls = []
    doc_id_exprs = iter(["raise_error('stopped')::long", "doc_id"])

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.select("doc_id")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return docs.selectExpr(f"{next(doc_id_exprs)} AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, sample_dir, str(tmp_path)
        )
        assert to_multiset(result_df) == to_multiset(
            read_table(spark, sample_dir), "doc_id"
        )
    assert stage_calls == ["first", "second", "second"]


def test_empty_corpus_produces_empty_output(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).isEmpty()
