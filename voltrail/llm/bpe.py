"""Byte-level BPE: a backtracking encoder that needs no merge loop, and a table-driven decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text on its own yields the same two tokens. The encoder therefore
picks the longest token compatible with the previous one and backtracks when there is none. Each
position is abandoned at most once, so encoding runs in linear time. See van Antwerpen and Neubeck,
"So many tokens, so little time" (2024).
"""

from __future__ import annotations

import json
import math
import unicodedata
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from voltrail.llm.batches import (
    WorkerSingleton,
    make_batched_udf,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
)
from voltrail.llm.documents import sanitized_text, with_struct_fields

# Byte-level pre-tokenization: splits text into pieces that are encoded independently.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and above.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Per-worker limit for the encoded-piece and pair-compatibility caches. Each is cleared when full.
_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHE_KEY_LENGTH = 64


class BytePairCodec:
    """Byte-level BPE encoder and decoder, built from a ``tokenizers`` JSON definition.

    Tokens are stored as Latin-1 strings with one character per byte.
    """

    def __init__(self, definition: str):
        tokenizer = _parse_and_validate_tokenizer(definition)
        vocabulary = tokenizer["model"]["vocab"]
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
        id_to_token = {
            token_id: text.translate(codepoint_to_byte)
            for text, token_id in vocabulary.items()
        }

        self._added = {
            added["content"]: added["id"] for added in tokenizer["added_tokens"]
        }
        added_token_patterns = map(
            regex.escape, sorted(self._added, key=len, reverse=True)
        )
        self._split_at_added = regex.compile(
            f"({'|'.join(added_token_patterns) or '(?!)'})"
        ).split
        self._find_pieces = regex.compile(_PRETOKENIZER_PATTERN).findall
        self._library_split = Split(
            Regex(_PRETOKENIZER_PATTERN), "isolated"
        ).pre_tokenize_str
        self._encoded: dict[str, bytes] = {}
        self._compatible: dict[int, bool] = {}

        self._read_merges(tokenizer["model"]["merges"], vocabulary, id_to_token)
        self._index_tokens(
            {token_id: id_to_token[token_id] for token_id in self._ranks}
        )
        decode_table = id_to_token | {
            i: text.encode().decode("latin-1") for text, i in self._added.items()
        }
        ordered_tokens = [
            decode_table.get(token_id, "") for token_id in range(max(decode_table) + 1)
        ]
        self._lengths = [len(token) for token in ordered_tokens]
        self._bytes = np.frombuffer("".join(ordered_tokens).encode("latin-1"), np.uint8)
        self._offsets = lengths_to_offsets([*self._lengths, 0])

    def _read_merges(
        self, merges: list, vocabulary: dict, id_to_token: dict[int, str]
    ) -> None:
        """Record each token's merge rank and source pair, skipping unreachable merges."""
        self._ranks = {
            token_id: -1 for token_id, text in id_to_token.items() if len(text) == 1
        }
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token_id = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            if all(part_id in self._ranks for part_id in pair) and self._stay_apart(
                *pair
            ):
                self._ranks[token_id] = self._merges[pair] = rank
                self._halves[token_id] = pair

    def _index_tokens(self, id_to_token: dict[int, str]) -> None:
        """Build the Aho-Corasick automaton and map each token to its longest proper prefix token."""
        self._automaton = ahocorasick.Automaton()
        for token_id, text in id_to_token.items():
            self._automaton.add_word(text, (token_id, len(text) - 1))
        self._automaton.make_automaton()
        token_to_id = {text: token_id for token_id, text in id_to_token.items()}
        self._shorter = {
            token_id: next(
                (
                    token_to_id[text[:n]]
                    for n in range(len(text) - 1, 0, -1)
                    if text[:n] in token_to_id
                ),
                -1,
            )
            for token_id, text in id_to_token.items()
        }

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: no merge joins them or crosses their boundary.

        Merges at the boundary are undone in descending rank order. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._halves[left][1]
            elif right in self._halves:
                rank_limit = self._ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _backtrack(self, data: str) -> list[int]:
        longest_matches = [-1] * (len(data) + 1)
        for end, (token_id, end_offset) in self._automaton.iter(data):
            longest_matches[end - end_offset] = token_id

        lengths = self._lengths
        prefix_ids = self._shorter
        compatibility_cache = self._compatible
        token_ids: list[int] = []
        failed_positions: set[int] = set()
        position, token_id = 0, longest_matches[0]
        while position < len(data):
            if token_id < 0:
                failed_positions.add(position)
                position -= lengths[token_ids[-1]]
                token_id = prefix_ids[token_ids.pop()]
                continue
            is_valid = position + lengths[token_id] not in failed_positions
            if is_valid and token_ids:
                pair_key = token_ids[-1] << 32 | token_id
                if (is_valid := compatibility_cache.get(pair_key)) is None:
                    is_valid = compatibility_cache[pair_key] = self._stay_apart(
                        token_ids[-1], token_id
                    )
            if is_valid:
                token_ids.append(token_id)
                position += lengths[token_id]
                token_id = longest_matches[position]
            else:
                token_id = prefix_ids[token_id]
        return token_ids

    def _encode_piece(self, piece: str) -> bytes:
        for cache in (self._encoded, self._compatible):
            if len(cache) >= _MAX_CACHE_ENTRIES:
                cache.clear()
        packed_ids = array(
            "i", self._backtrack(piece.encode().decode("latin-1"))
        ).tobytes()
        if len(piece) <= _MAX_CACHE_KEY_LENGTH:
            self._encoded[piece] = packed_ids
        return packed_ids

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text``.

        Regex engines disagree on recently added Unicode characters, so text containing them is
        split by the ``tokenizers`` library's own engine.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._find_pieces(text)
        return [piece for piece, _ in self._library_split(text)]

    def _encode_text(self, text: str) -> bytes:
        get_cached, packed_ids = self._encoded.get, []
        for segment in self._split_at_added(text):
            if segment in self._added:
                packed_ids.append(array("i", [self._added[segment]]).tobytes())
            else:
                pieces = self._pieces(segment)
                packed_ids += [
                    get_cached(piece) or self._encode_piece(piece) for piece in pieces
                ]
        return b"".join(packed_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        buffers = [self._encode_text(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return to_list_array(
            ids, lengths_to_offsets([len(buffer) // ids.itemsize for buffer in buffers])
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._lengths)
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        data = self._bytes[expand_ranges(starts, lengths)].tobytes()
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def _parse_and_validate_tokenizer(definition: str) -> dict:
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), tokenizer["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            added[option]
            for added in tokenizer["added_tokens"]
            for option in unsupported_token_options
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_supported:
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE that knows all 256 bytes"
        )
    return tokenizer


def _broadcast_codec(docs: DataFrame, tokenizer_path: str) -> WorkerSingleton:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _parse_and_validate_tokenizer(definition)
    return WorkerSingleton(docs.sparkSession, BytePairCodec, definition)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with the token IDs of the full text (empty for null or empty text).

    No special tokens are inserted, but any that appear literally in the text map to their own IDs.
    """
    codec = _broadcast_codec(docs, tokenizer_path)
    ids = make_batched_udf(lambda texts: codec.get().encode(texts), "array<int>")(
        sanitized_text()
    )
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null arrays, null IDs and unknown IDs decode to empty strings. Invalid UTF-8 decodes to
    replacement characters.
    """
    codec = _broadcast_codec(encoded_docs, tokenizer_path)
    text = make_batched_udf(lambda ids: codec.get().decode(ids), "string")(col("ids"))
    return with_struct_fields(encoded_docs, struct(text.alias("decoded")))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs,
        make_batched_udf(encode_and_decode, "ids array<int>, decoded string")(
            sanitized_text()
        ),
    )
