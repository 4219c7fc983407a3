"""Tests for token shard contents, file format and selective reads."""

from __future__ import annotations

import io
import struct
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from voltrail.llm import token_files
from voltrail.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from voltrail.llm.token_files import read_tokens, write_tokens

DOCUMENT_ROWS = [
    *((n, generate_text(n, 40), "a") for n in range(60)),
    (70, "It's <|endoftext|>x <|STARTOFTEXT|> İSTANBUL 'll　ﬁn 12\u00853", "a"),
    (71, "a divider \x7f and x\x7f", "a"),
    *make_edge_case_rows(),
]

# Fragments whose boundaries exercise casing, Unicode composition, splitting and special tokens.
TEXT_FRAGMENTS = [
    *"the Word J s 's 'LL ' . , ... ! 7 _ é İ Σ ß K <|endoftext|> <|ENDOFTEXT|>".split(),
    *" \n\x7f\x00\x85\xa0\u0301\u030c",
]


@cache
def encoder_and_library(
    added: tuple[str, ...],
) -> tuple[token_files._Encoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    tokenizer.add_tokens(list(added))
    return token_files._Encoder(tokenizer.to_str()), tokenizer


def expected_rows(tokenizer_name: str = WORD_TOKENIZER, eos_id: int = 2) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = sorted(DOCUMENT_ROWS, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    sequences = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [eos_id]
        for row in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


def read_token_rows(spark, path: Path, requested_df=None) -> list[tuple]:
    return sorted(
        map(tuple, read_tokens(spark, str(path), requested_df).collect()),
        key=lambda r: r[1],
    )


def write(
    spark, path: Path, tokenizer_name: str = WORD_TOKENIZER, eos_id: int = 2
) -> Path:
    write_tokens(
        documents(spark, DOCUMENT_ROWS),
        str(path),
        get_tokenizer_path(tokenizer_name),
        eos_id,
        shard_tokens=500,
    )
    return path


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> Path:
    return write(spark, tmp_path_factory.mktemp("tokens") / "a folder é")


def test_round_trip_matches_reference_tokenizer(spark, dataset):
    assert read_token_rows(spark, dataset) == expected_rows()


@pytest.mark.parametrize("added", [(), ("or",), ("s.",)])
@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(added, texts):
    encoder, tokenizer = encoder_and_library(added)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_supports_whitespace_preserving_tokenizer_and_ids_above_uint16(spark, tmp_path):
    path = write(spark, tmp_path / "wide", BYTE_TOKENIZER, 70_000)
    assert read_token_rows(spark, path) == expected_rows(BYTE_TOKENIZER, 70_000)


def test_standard_zstd_decoder_reads_shards_as_one_token_stream(dataset):
    shards = sorted((dataset / "shards").iterdir())
    stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(shards) > 8
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        i for row in expected_rows() for i in row[3]
    ]


def test_seek_table_follows_zstd_seekable_format(dataset):
    data = min((dataset / "shards").iterdir()).read_bytes()
    num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
    table_offset = len(data) - 9 - 12 * num_frames
    frame_offset = 0
    assert (flags, magic) == (0x80, 0x8F92EAB1)
    assert struct.unpack("<II", data[table_offset - 8 : table_offset]) == (
        0x184D2A5E,
        12 * num_frames + 9,
    )
    for compressed_size, content_size, checksum in struct.iter_unpack(
        "<III", data[table_offset:-9]
    ):
        content = zstandard.decompress(
            data[frame_offset : frame_offset + compressed_size]
        )
        assert (len(content), xxhash.xxh64_intdigest(content) % 2**32) == (
            content_size,
            checksum,
        )
        frame_offset += compressed_size
    assert frame_offset == table_offset - 8


def test_corruption_only_fails_reads_of_the_corrupt_frame(spark, tmp_path):
    path = write(spark, tmp_path / "damaged")
    shard = min((path / "shards").iterdir())
    data = bytearray(shard.read_bytes())
    # Deliberately corrupt one byte of the first document's frame.
    data[30] ^= 1
    shard.write_bytes(data)
    requested_df = documents(spark, [(0, ""), (2, ""), (2, ""), (55, ""), (999, "")])
    assert read_token_rows(spark, path, requested_df) == [
        r for r in expected_rows() if r[0] in (0, 2, 55)
    ]
    with pytest.raises(Exception, match="Frame 0 .* is damaged"):
        read_token_rows(spark, path)


def test_task_retry_after_shard_write_leaves_no_duplicates(
    spark, tmp_path, monkeypatch
):
    write_shard = token_files._write_shard

    def fail_first_attempt(*args):
        rows = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost")
        return rows

    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt)
    path = write(spark, tmp_path / "retried")
    indexed_shards = {
        row.shard for row in spark.read.parquet(str(path / "index")).collect()
    }
    assert {shard.name for shard in (path / "shards").iterdir()} == indexed_shards
    assert read_token_rows(spark, path) == expected_rows()


def test_write_fails_if_output_directory_exists(spark, dataset):
    with pytest.raises(FileExistsError):
        write(spark, dataset)
