"""Tests for the backtracking BPE encoder and the decoder against the tokenizers library."""

from __future__ import annotations

import json
import random
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows
from voltrail.llm import bpe
from voltrail.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from voltrail.session import create_small_dataframe

TOKENIZER_PATH = get_tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))


def expected_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.text() | st.text("aeinst'lr-=.01 \n\t\x1c\x85 　é"))
def test_encoding_matches_reference_and_round_trips(codec, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert codec.decode(ids).to_pylist() == [text]


def test_pretokenization_matches_reference_across_code_points(codec):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"{chr(cp)}'s1{chr(cp)} " for cp in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    expected = REFERENCE_TOKENIZER.encode_batch_fast(texts, add_special_tokens=False)
    actual = codec.encode(pa.array(texts))
    assert [
        t[0] for t, a, b in zip(texts, actual, expected) if a.values.tolist() != b.ids
    ] == []


def test_backtracking_matches_reference_on_long_pretokens(codec):
    rng = random.Random(1)
    texts = [
        "a" * 100_001,
        "=" * 9_999,
        "ab" * 5_000,
        " " * 5_000,
        "\n" * 777,
        "0" * 4_097,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoinshr", "-=_.*", "01")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_does_not_emit_token_unreachable_by_merges():
    config = json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    byte_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["added_tokens"] = []
    config["model"]["vocab"] = {
        token: n for n, token in enumerate([*byte_tokens, "bc", "ab", "abc"])
    }
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config_json = json.dumps(config)
    actual = bpe.BytePairCodec(config_json).encode(pa.array(["abcab"])).to_pylist()
    assert actual == [Tokenizer.from_str(config_json).encode("abcab").ids]


def test_edge_case_rows_and_special_tokens_round_trip(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a <|endoftext|><|endoftext|> b<|endoftext"),
        (2, "<|endoftext|>"),
    ]
    expected = Counter(
        (row[0], tuple(expected_ids(row[1])), row[1] or "") for row in rows
    )
    docs = documents(spark, rows)
    for result_df in (
        bpe.round_trip(docs, TOKENIZER_PATH),
        bpe.decode(bpe.encode(docs, TOKENIZER_PATH), TOKENIZER_PATH),
    ):
        assert result_df.columns == docs.columns
        assert (
            Counter((r.doc_id, tuple(r.ids), r.decoded) for r in result_df.collect())
            == expected
        )


def test_decode_tolerates_malformed_and_unknown_ids(spark):
    partial_emoji_ids = expected_ids("😀")[:1]
    rows = [(0, None), (1, []), (2, [None, -5, 64, 10**6]), (3, partial_emoji_ids)]
    decoded_df = bpe.decode(
        create_small_dataframe(spark, rows, "n int, ids array<int>"), TOKENIZER_PATH
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "a",
        REFERENCE_TOKENIZER.decode(partial_emoji_ids),
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The invalid 0xFF byte is intentional.
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert (
        bpe.round_trip(docs, TOKENIZER_PATH).select("decoded").first().decoded == "a�b"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER))
