"""Read and write token ids as compressed binary shards with random access by document.

A dataset is a directory with this layout::

    shards/RANGE-NUMBER.u16.zst   seekable zstd, one frame of little-endian ids per document
    index/                        Parquet: doc_id, shard, frame, start, n_tokens

Shard names sort in document order and indicate whether ids are 16-bit or 32-bit.
Tasks read and write shards directly through a ``Store``.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from voltrail.llm.batches import (
    WorkerSingleton,
    WordBatch,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from voltrail.llm.documents import sanitized_text
from voltrail.llm.ordering import with_exclusive_prefix_sum
from voltrail.llm.seekable import FrameReader, FrameWriter
from voltrail.operators.skew import shuffle_partitions
from voltrail.session import truncate_lineage
from voltrail.sources.files import Location
from voltrail.sources.stores import Store

# Normalizers that never cross whitespace boundaries, and pre-tokenizers that drop whitespace and
# split both on it and between a letter and punctuation.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_DROPPING_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Each worker caches token ids by word and clears the cache when it reaches this size.
_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHE_KEY_LENGTH = 64

# Each distinct word in a slice is looked up once, so larger slices are faster.
_SLICE_SIZE = 1 << 21

_WORDS_PER_CALL = 500
_WORD_SEPARATOR = "\x7f"

# A document's id and its token ids.
_Document = tuple[int | None, np.ndarray]


class _Encoder:
    """Wrapper around a ``tokenizers`` tokenizer, with truncation and padding disabled.

    If the tokenizer is known to encode words independently, each distinct word is encoded once.
    ASCII alphabetic words then go directly to the model, since no other step can split them.
    """

    def __init__(self, definition: str):
        # A task has one core, but by default the library starts one thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._tokenize = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text in it."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        # The tokenizer splits here anyway, and detaching punctuation improves the cache hit rate.
        words = WordBatch(
            pc.replace_substring_regex(texts, "([A-Za-z])([.,])", r"\1 \2")
        )
        vocabulary, vocab_indices = words.vocabulary()
        packed = self._look_up(vocabulary)
        lookup_table = np.frombuffer(b"".join(packed), np.uint32)
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed))
            // lookup_table.itemsize
        )
        ids = lookup_table[
            expand_ranges(
                lengths_to_offsets(lengths)[vocab_indices], lengths[vocab_indices]
            )
        ]
        return ids, lengths_to_offsets(lengths[vocab_indices])[words.offsets]

    def _look_up(self, vocabulary: list[str]) -> list[bytes]:
        """Return the packed token ids of each word, encoding any cache misses."""
        if len(self._known) >= _MAX_CACHE_ENTRIES:
            self._known.clear()
        packed = list(map(self._known.get, vocabulary))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in self._encode_new(vocabulary, cache_misses):
            packed[index] = ids
            if len(word := vocabulary[index]) <= _MAX_CACHE_KEY_LENGTH:
                self._known[word] = ids
        return packed

    def _encode_new(
        self, vocabulary: list[str], indices: list[int]
    ) -> Iterator[tuple[int, bytes]]:
        """Encode the words at ``indices``, yielding each index with its packed token ids."""
        fallback_indices = []
        for index in indices:
            word = vocabulary[index]
            if word.isascii() and word.isalpha():
                tokens = self._tokenize(word.lower() if self._lowers else word)
                yield index, array("I", [token.id for token in tokens]).tobytes()
            else:
                fallback_indices.append(index)
        for start in range(0, len(fallback_indices), _WORDS_PER_CALL):
            batch = fallback_indices[start : start + _WORDS_PER_CALL]
            yield from zip(
                batch, self._encode_words([vocabulary[index] for index in batch])
            )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words as one joined string for speed, then split on the separator token.

        Falls back to encoding words individually if any of them contains the separator token.
        """
        ids, offsets = self._encode_each(
            [f" {_WORD_SEPARATOR} ".join(words), _WORD_SEPARATOR]
        )
        is_separator = np.isin(ids, ids[offsets[1] :])
        if offsets[2] - offsets[1] == 1 and is_separator.sum() == len(words):
            ends = np.flatnonzero(is_separator) - np.arange(len(words))
            ids, offsets = ids[~is_separator], np.append(0, ends)
        else:
            ids, offsets = self._encode_each(words)
        data = ids.tobytes()
        return [
            data[start:end]
            for start, end in pairwise((offsets * ids.itemsize).tolist())
        ]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


def _encodes_words_independently(config: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    first, *rest = get_steps(config["pre_tokenizer"], "pretokenizers") or [None]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and first in _WHITESPACE_DROPPING_PRETOKENIZERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and not any(
            char.isspace() or char in ".," for token in added_tokens for char in token
        )
        and not any(token.isalpha() for token in added_tokens)
        and not config["model"].get("dropout")
    )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 22,
    level: int = 1,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write a dataset to new directory ``path``.

    Documents are sorted by ascending ``doc_id`` (nulls last), then by text. Every row is written;
    a null or empty text produces only the EOS token. A shard is closed after the document that
    brings it to at least ``shard_tokens`` tokens.

    Tasks move each finished shard to its final path, and retries are idempotent. The index is
    written last, so its presence marks the dataset as complete.
    """
    spark = docs.sparkSession
    dataset_dir = Location(docs.sparkSession, path)
    if dataset_dir.exists():
        raise FileExistsError(f"{path} exists already")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = (
        16
        if max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 32
    )
    encoder = WorkerSingleton(spark, _Encoder, definition)
    shards_dir = dataset_dir / "shards"
    shards_dir.make_folder()
    store = Store.of(spark, shards_dir)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_SIZE):
                ids, offsets = encoder.get().encode(batch["text"][row_slice])
                ids_with_eos = np.insert(
                    ids.astype(f"<u{bits // 8}"), offsets[1:], eos_id
                )
                boundaries = offsets + np.arange(len(offsets))
                yield from zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    np.split(ids_with_eos, boundaries[1:-1]),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = tokenize_documents(batches)
        for shard_number, first_doc in zip(count(), remaining):
            name = (
                f"{TaskContext.get().partitionId():07d}-{shard_number:05d}.u{bits}.zst"
            )
            yield _write_shard(
                chain([first_doc], remaining), store, name, shard_tokens, level
            )

    order = col("doc_id").asc_nulls_last()
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    sorted_texts = texts.repartitionByRange(order).sortWithinPartitions(order, "text")
    schema = "doc_id long, shard string, frame long, n_tokens long"
    frames = truncate_lineage(sorted_texts.mapInArrow(write_partition, schema))
    index = with_exclusive_prefix_sum(
        frames, ["shard", "frame"], col("n_tokens"), "start"
    )
    index.write.parquet(f"{dataset_dir.path}/index")


def _write_shard(
    documents: Iterator[_Document], store: Store, name: str, room: int, level: int
) -> pa.RecordBatch:
    """Write ``documents`` to a shard until it reaches ``room`` tokens; return their index rows."""
    writer = FrameWriter(level)
    doc_ids = []
    lengths = []
    for doc_id, ids in documents:
        writer.add(ids.tobytes())
        doc_ids.append(doc_id)
        lengths.append(len(ids))
        room -= len(ids)
        if room <= 0:
            break
    filesystem = store.system
    shards_dir = store.path()
    temp_path = f"{shards_dir}/.{name}.{TaskContext.get().taskAttemptId()}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(writer.finish())
    filesystem.move(temp_path, f"{shards_dir}/{name}")
    columns = [
        pa.array(doc_ids, pa.int64()),
        [name] * len(lengths),
        np.arange(len(lengths)),
        lengths,
    ]
    return pa.record_batch(columns, ["doc_id", "shard", "frame", "n_tokens"])


def read_tokens(
    spark: SparkSession,
    path: str,
    wanted: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a token dataset, optionally filtered to the ``doc_id`` values in ``wanted``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``: an array, or
    little-endian uint32 bytes if ``packed`` is set. Only the selected documents' frames are fetched
    and decompressed. A checksum mismatch fails the job.
    """
    dataset_dir = Location(spark, path)
    store = Store.of(spark, dataset_dir / "shards")

    def read_shard(index: pa.Table) -> pa.Table:
        index, name = index.sort_by("frame"), index["shard"][0].as_py()
        with store.system.open_input_file(f"{store.path()}/{name}") as file:
            frames = FrameReader(file, name).read(index["frame"].to_numpy())
        dtype = np.dtype("<u2" if ".u16." in name else "<u4")
        lengths = np.array([len(frame) // dtype.itemsize for frame in frames])
        values = np.frombuffer(b"".join(frames), dtype).astype("<i4")
        if packed:
            ids = pa.array(
                [chunk.tobytes() for chunk in np.split(values, np.cumsum(lengths[:-1]))]
            )
        else:
            ids = to_list_array(values, lengths_to_offsets(lengths))
        columns = [index["doc_id"], index["start"], lengths, ids]
        return pa.table(columns, ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{dataset_dir.path}/index")
    if wanted is not None:
        index = index.join(wanted.select("doc_id"), "doc_id", "left_semi")
    # The index is much smaller than the shards, so its size must not determine read parallelism.
    by_shard = index.repartitionByRange(shuffle_partitions(spark), "shard").groupBy(
        "shard"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return by_shard.applyInArrow(read_shard, schema)
