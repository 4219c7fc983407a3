"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from voltrail.llm.batches import WordBatch, make_batched_udf, expand_ranges
from voltrail.llm.documents import document_key, deduplicate_by_key, sanitized_text
from voltrail.llm.gray_index import find_spanning_edges
from voltrail.operators.components import find_connected_components
from voltrail.operators.skew import salted_join
from voltrail.session import truncate_lineage

_SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    ASCII letters are lowercased, and shingles are hashed with XXH64 and weighted by frequency. A
    text with fewer than ``shingle_words`` words is one shingle. Null or wordless text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = WordBatch(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts = expand_ranges(words.offsets[:-1], shingle_counts)
        doc_indices = words.owners[starts]
        shingles = words.phrases(
            starts, starts + np.minimum(word_counts, shingle_words)[doc_indices]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )

        # Building a histogram per byte is much faster than counting each bit separately.
        byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
        bit_counts = [
            np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        return pa.array(majority.view("<i8").ravel())

    return make_batched_udf(compute_fingerprints, "long")(sanitized_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Texts with no words are linked like any other. Rows with a null id are linked
    too, but never supply the ``component_id``, which is null if every id in the group is null.
    """
    fingerprints, representatives = _compute_fingerprints_and_components(
        docs, shingle_words, max_distance, page_size
    )
    return salted_join(fingerprints, representatives, ["fingerprint"], ["key"]).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, preserving all columns."""
    _, representatives = _compute_fingerprints_and_components(
        docs, shingle_words, max_distance, page_size
    )
    keys_to_keep = representatives.select(col("leader").alias("key")).distinct()
    return (
        deduplicate_by_key(docs, document_key())
        .join(keys_to_keep, "key")
        .select("row.*")
    )


def _compute_fingerprints_and_components(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's representative key (``leader``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = truncate_lineage(
        docs.select(document_key().alias("key"), fingerprint)
    )

    # Deduplicate fingerprints so that each one is indexed only once.
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    unique_fingerprints = truncate_lineage(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    roots = find_connected_components(
        find_spanning_edges(unique_fingerprints, max_distance, page_size)
    )
    components = unique_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components = truncate_lineage(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = components.groupBy("root").agg(min_key.alias("leader"))
    joined = salted_join(
        components.drop("key"), representatives, ["root"], ["fingerprint"]
    )
    return fingerprints, joined.select("fingerprint", "leader")
