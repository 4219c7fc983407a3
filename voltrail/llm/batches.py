"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Batches are processed in slices of roughly this many bytes or list elements to bound task memory.
# A larger value is not split and starts a new slice.
SLICE_SIZE = 1 << 20

# 2^64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array into slices of roughly ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // target_size
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to each slice of its input batches."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield batch_fn(batch[batch_slice])

    return arrow_udf(process_batches, return_type)


class WorkerSingleton:
    """An object built lazily once per Python worker from a broadcast variable of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], definition: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Any:
        # Workers cache the broadcast value across tasks and release it when the job ends.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["definition"])
        return cache["built"]


class WordBatch:
    """A batch of texts tokenised into a flat word array. Text i starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        non_empty_mask = pc.not_equal(word_lists.flatten(), "")
        self.values: pa.Array = word_lists.flatten().filter(non_empty_mask)
        self.owners: np.ndarray = (
            pc.list_parent_indices(word_lists).filter(non_empty_mask).to_numpy()
        )
        self.offsets: np.ndarray = np.searchsorted(
            self.owners, np.arange(len(texts) + 1)
        )

    def vocabulary(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct words and each word's index into that vocabulary."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return distinct_words.tolist(), encoded.indices.to_numpy()

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield each word range as space-separated UTF-8 bytes. Ranges must be non-empty."""
        padded_words = pc.binary_join_element_wise(self.values, "", " ")
        byte_offsets = lengths_to_offsets(pc.binary_length(padded_words).to_numpy())
        data = padded_words.buffers()[2].to_pybytes() if len(padded_words) else b""
        byte_ranges = zip(
            byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
        )
        return (data[start:end] for start, end in byte_ranges)


def hash_words(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive ``hashes``, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + num_ngrams]
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
