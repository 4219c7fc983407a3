"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) factorization.

Factorizing every document against every block of the corpus would take quadratic time. Blocks are
therefore partitioned by content, so that a passage can have a long factor in only one block:

1. The *anchor* of a window of words is the minimum hash of its short n-grams, so identical windows
   have the same anchor. Consecutive windows with the same anchor form a *segment*.
2. Segments with the same anchor form a *reference block*. Most blocks contain a single document,
   and their segments are never shuffled.
3. Each segment in the remaining blocks is factorized against the block's segments from earlier
   documents. Factors that are at least one window long are the duplicate spans.
4. A block that is too large for one task is split into parts. Windows with no match in their own
   part are then compared across parts by their 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from voltrail.llm.batches import (
    WordBatch,
    hash_ngrams,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from voltrail.llm.documents import sanitized_text
from voltrail.llm.rlz import ReferenceBlock
from voltrail.operators.skew import salted_join, shuffle_partitions
from voltrail.session import truncate_lineage

_ANCHOR_WORDS = 8

# Maximum windows per segment, since repetitive text can keep the same anchor indefinitely.
_SEGMENT_WINDOWS = 128

_SPANS_PER_BATCH = 50_000
_KEY_COLUMNS = ["doc_id", "version"]


class _Segments(NamedTuple):
    """Word ranges in a batch of texts, each with its text index and anchor."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def drop_repeated_passages(
    docs: DataFrame, window_size: int = 50, block_segments: int = 256
) -> DataFrame:
    """Remove every run of ``window_size`` words that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based,
    end-exclusive word indices) and ``text``: the remaining words joined by single spaces. Matching
    is exact and runs against the original input, not the deduplicated output.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are excluded from matching. A task factorizes about ``block_segments`` segments at a time; this
    does not affect the result.
    """
    # The texts are used twice with the same partitioning, so shuffle them only once.
    version = xxhash64("text").alias("version")
    texts = docs.select(
        col("doc_id").cast("long"), version, sanitized_text().alias("text")
    )
    shared_anchors = truncate_lineage(
        _find_shared_anchors(texts, window_size, block_segments)
    )
    texts = texts.repartition(shuffle_partitions(docs.sparkSession), *_KEY_COLUMNS)

    segments = _extract_shared_segments(
        texts.join(shared_anchors, _KEY_COLUMNS, "left"), window_size
    )
    spans = _reconcile_split_blocks(_factorize_blocks(segments, window_size))
    spans_by_doc = spans.groupBy(*_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return _remove_spans(texts.join(spans_by_doc, _KEY_COLUMNS, "left"))


def _split_into_segments(words: WordBatch, window_size: int) -> _Segments:
    vocabulary, vocab_indices = words.vocabulary()
    covered = min(_ANCHOR_WORDS, window_size)
    anchors = hash_ngrams(hash_words(vocabulary)[vocab_indices], covered).view(np.int64)
    while covered < window_size:
        step = min(covered - _ANCHOR_WORDS + 1, window_size - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    starts = np.flatnonzero(
        words.owners[: len(anchors)] == words.owners[window_size - 1 :]
    )
    anchors = anchors[starts]
    doc_indices = words.owners[starts]
    positions = np.arange(len(starts))
    is_run_start = (np.diff(anchors, prepend=0) != 0) | (
        np.diff(doc_indices, prepend=-1) != 0
    )
    offset_in_run = positions - np.maximum.accumulate(positions * is_run_start)
    boundaries = np.flatnonzero(offset_in_run % _SEGMENT_WINDOWS == 0)
    ends = (
        starts[boundaries] + np.diff(boundaries, append=len(starts)) + window_size - 1
    )
    return _Segments(
        doc_indices[boundaries], starts[boundaries], ends, anchors[boundaries]
    )


def _find_shared_anchors(
    texts: DataFrame, window_size: int, block_segments: int
) -> DataFrame:
    """Return the anchors each document shares with others, with each block's ``parts`` count."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _slice_batches(batches):
            segments = _split_into_segments(WordBatch(docs["text"]), window_size)
            offsets = np.searchsorted(segments.owners, np.arange(len(docs) + 1))
            yield docs.select(_KEY_COLUMNS).append_column(
                "anchors", to_list_array(segments.anchors, offsets)
            )

    doc_anchors = texts.filter(col("doc_id").isNotNull()).mapInArrow(
        extract_anchors, "doc_id long, version long, anchors array<long>"
    )
    anchors = truncate_lineage(doc_anchors).select(
        *_KEY_COLUMNS, explode("anchors").alias("anchor")
    )
    blocks = anchors.groupBy("anchor").agg(
        ceil(count("*") / block_segments).alias("parts"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    shared_anchors = salted_join(
        anchors, blocks.filter("shared").drop("shared"), ["anchor"], _KEY_COLUMNS
    )
    return shared_anchors.groupBy(*_KEY_COLUMNS).agg(
        collect_set(struct("anchor", "parts")).alias("shared")
    )


def _extract_shared_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Extract the ``words`` of each segment with a shared anchor and assign it a block ``part``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _slice_batches(
            batch.filter(batch["shared"].is_valid()) for batch in batches
        ):
            words = WordBatch(docs["text"])
            shared_anchors = docs["shared"].flatten()
            segments = _split_into_segments(words, window_size)
            block_indices = pc.index_in(
                segments.anchors, shared_anchors.field("anchor")
            )
            is_shared = block_indices.is_valid().to_numpy(zero_copy_only=False)
            doc_indices, starts, ends, anchors = (
                column[is_shared] for column in segments
            )
            columns = {name: docs[name].take(doc_indices) for name in _KEY_COLUMNS} | {
                "start": starts - words.offsets[doc_indices],
                "words": pa.array(words.phrases(starts, ends), pa.binary()),
                "anchor": anchors,
                "parts": shared_anchors.field("parts").take(block_indices.drop_null()),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, version long, start long, words binary, anchor long, parts long"
    )
    part = pmod(xxhash64(*_KEY_COLUMNS, "start"), col("parts"))
    return texts.mapInArrow(extract_segments, schema).withColumn("part", part)


def _factorize_blocks(segments: DataFrame, window_size: int) -> DataFrame:
    """Return all long factors, plus the unmatched windows of split blocks with their ``digest``."""
    column_names = ["anchor", "parts", "part", *_KEY_COLUMNS, "start", "words"]

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in column_names
                )
            )
            for batch in batches
        )
        spans = chain.from_iterable(
            _factorize_block(
                (row[3:] for row in block), window_size, split=num_parts > 1
            )
            for (_, num_parts, _), block in groupby(rows, itemgetter(0, 1, 2))
        )
        while span_batch := list(islice(spans, _SPANS_PER_BATCH)):
            *numeric_columns, digests = zip(*span_batch)
            columns = [*map(np.array, numeric_columns), pa.array(digests, pa.binary())]
            yield pa.record_batch(columns, [*_KEY_COLUMNS, "start", "end", "digest"])

    partitioned = segments.repartition(
        shuffle_partitions(segments.sparkSession), "anchor", "part"
    )
    return partitioned.sortWithinPartitions("anchor", "part", "doc_id").mapInArrow(
        factorize_partition,
        "doc_id long, version long, start long, end long, digest binary",
    )


def _factorize_block(
    segments: Iterable[tuple], window_size: int, split: bool
) -> Iterator[tuple]:
    """Factorize segments against those with a smaller id. Input must be sorted by ``doc_id``."""
    reference = ReferenceBlock()
    seen = set()
    unindexed = set()
    for doc_id, group in groupby(segments, itemgetter(0)):
        doc_segments = set(group)
        for _, version, offset, phrase in doc_segments:
            # An exact duplicate is a single factor, so defer indexing until a new phrase appears.
            if phrase in seen:
                yield doc_id, version, offset, offset + phrase.count(b" ") + 1, None
                continue
            while unindexed:
                reference.add(unindexed.pop().split(b" "))
            words = phrase.split(b" ")
            unmatched_windows = set(
                range(len(words) - window_size + 1) if split else ()
            )
            for start, end in reference.factors(words) if seen else ():
                if end - start >= window_size:
                    unmatched_windows.difference_update(
                        range(start, end - window_size + 1)
                    )
                    yield doc_id, version, offset + start, offset + end, None
            for start in unmatched_windows:
                digest = xxhash.xxh3_128_digest(
                    b" ".join(words[start : start + window_size])
                )
                yield doc_id, version, offset + start, offset + start + window_size, digest
        phrases = {phrase for *_, phrase in doc_segments}
        unindexed |= phrases - seen
        seen |= phrases


def _reconcile_split_blocks(spans: DataFrame) -> DataFrame:
    """Keep the factors, plus unmatched windows that occur in an earlier document in another part.

    Every part of a block may emit the same window, and a common passage has many parts. To avoid
    skew, windows are first compared within salt buckets, and only the earliest in each bucket are
    then compared globally.
    """
    salt = pmod(xxhash64("doc_id"), lit(shuffle_partitions(spans.sparkSession)))
    return _settle(_settle(spans, salt), lit(0)).filter(col("digest").isNull())


def _settle(spans: DataFrame, group: Column) -> DataFrame:
    """Mark a window as a factor (null digest) if an earlier document in its ``group`` contains it.

    Existing factors pass through, partitioned by document, because handling them in a separate
    branch of the plan would run the factorization twice.
    """
    digest = col("digest")
    digest_window = Window.partitionBy(
        digest, when(digest.isNull(), xxhash64(*_KEY_COLUMNS)).otherwise(group)
    )
    is_earliest = col("doc_id") == F.min("doc_id").over(digest_window)
    return spans.withColumn("digest", when(is_earliest, digest))


def _remove_spans(texts: DataFrame) -> DataFrame:
    def remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _slice_batches(batches):
            words, spans = WordBatch(docs["text"]), docs["spans"].flatten()
            base_offsets = np.repeat(
                words.offsets[:-1], docs["spans"].value_lengths().fill_null(0)
            )
            start_counts, end_counts = (
                np.bincount(
                    base_offsets + spans.field(bound).to_numpy(),
                    minlength=len(words.values) + 1,
                )
                for bound in ("start", "end")
            )
            keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
            offsets = lengths_to_offsets(keep_mask)[words.offsets]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_removed": np.diff(words.offsets - offsets),
                    "spans": _marked_word_ranges(~keep_mask, words),
                    "text": pc.binary_join(
                        to_list_array(words.values.filter(keep_mask), offsets), " "
                    ),
                }
            )

    spans_type = "array<struct<start long, end long>>"
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {spans_type}, text string"
    )
    return texts.mapInArrow(remove_words, schema)


def _marked_word_ranges(mask: np.ndarray, words: WordBatch) -> pa.ListArray:
    """Return the contiguous word ranges selected by ``mask`` in each text."""
    positions = np.flatnonzero(mask)
    doc_indices = words.owners[positions]
    boundaries = np.flatnonzero(np.diff(positions + doc_indices, prepend=-2) != 1)
    starts = positions[boundaries] - words.offsets[doc_indices[boundaries]]
    ends = starts + np.diff(boundaries, append=len(positions))
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(
        ranges, np.searchsorted(doc_indices[boundaries], np.arange(len(words.offsets)))
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
