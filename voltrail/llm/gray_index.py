"""A hierarchical index for matching 64-bit fingerprints within a small Hamming distance.

Fingerprints are sorted by Gray rank, which places similar values close together. Each node of a
tree over that order stores the bits common to all its fingerprints as a mask and a pattern. A
child only adds bits to its parent's mask, so the distance between two nodes never decreases with
depth, and once it exceeds the threshold the pair of subtrees is pruned. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Pruning is weak near the root, where nodes have few common bits, so fingerprints are sorted within
buckets. With the bits split into max_distance + 2 blocks, matching fingerprints agree on at least
two blocks, and each fingerprint is assigned one bucket per pair of blocks. The sorted entries are
split into fixed-size pages regardless of bucket skew. Levels above the pages are traversed with
Spark joins, and levels within a pair of pages are traversed locally in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from voltrail.llm.ordering import with_exclusive_prefix_sum
from voltrail.operators.skew import shuffle_partitions
from voltrail.session import truncate_lineage

_MIN_MATCHING_BLOCKS = 2

# The tree's fan-out is 2^5 above the page level and 4 within a page.
_LEVEL_BITS = 5
_PAGE_FAN_OUT = 4


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must contain distinct longs in its ``fingerprint`` column. Each edge points
    from a ``node`` to a smaller ``target``. A page pair emits at most one edge per entry, so a large
    cluster of similar fingerprints is never expanded into all of its pairs.
    """
    pages = truncate_lineage(_build_pages(fingerprints, max_distance, page_size))
    page_entries = pages.select(
        "node.number", struct("buckets", "fingerprints").alias("page")
    )
    page_pairs = (
        _find_candidate_page_pairs(pages.select("node.*"), max_distance)
        .join(page_entries.toDF("left", "left_page"), "left")
        .join(page_entries.toDF("right", "right_page"), "right")
        .repartition(shuffle_partitions(pages.sparkSession), "left", "right")
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _build_spanning_forest(
                    *_find_matching_entries(_levels(left), _levels(right), max_distance)
                )
                for left, right in zip(batch["left_page"], batch["right_page"])
            ]
            nodes, targets = _build_spanning_forest(*np.concatenate(forests, axis=1))
            yield pa.record_batch({"node": nodes, "target": targets})

    edges = page_pairs.select("left_page", "right_page").mapInArrow(
        generate_edges, "node long, target long"
    )
    return edges.distinct()


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return one row per page, with its tree node and its entries sorted by bucket and Gray rank."""
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in _bucket_masks(max_distance)
    ]
    entries = ranked.select(explode(array(*buckets)).alias("bucket"), "rank")
    entries = with_exclusive_prefix_sum(entries, ["bucket", "rank"], lit(1), "place")

    gray_code = expr("rank ^ shiftrightunsigned(rank, 1)")
    pages = entries.groupBy(expr(f"place div {page_size}").alias("number")).agg(
        sort_array(
            collect_list(struct("place", "bucket", gray_code.alias("code")))
        ).alias("all"),
        *_shared(col("bucket"), col("bucket"), lit(-1).cast("long"), gray_code),
    )
    node = struct("number", "first", "last", "mask", "pattern").alias("node")
    return pages.select(
        node, col("all.bucket").alias("buckets"), col("all.code").alias("fingerprints")
    )


def _bucket_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + _MIN_MATCHING_BLOCKS
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, _MIN_MATCHING_BLOCKS)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _shared(
    first_bucket: Column, last_bucket: Column, mask: Column, pattern: Column
) -> list[Column]:
    """Build aggregate expressions for the bucket range and common bits of a node's children."""
    varying_bits = bit_and(pattern).bitwiseXOR(bit_or(pattern))
    return [
        F.min(first_bucket).alias("first"),
        F.max(last_bucket).alias("last"),
        bit_and(mask).bitwiseAND(bitwise_not(varying_bits)).alias("mask"),
        bit_and(pattern).alias("pattern"),
    ]


def _find_candidate_page_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the tree top-down and return the unpruned (``left``, ``right``) page number pairs."""
    levels = [nodes]
    parent_id = shiftright("number", _LEVEL_BITS)
    for _ in range(_LEVEL_BITS, max(nodes.count() - 1, 0).bit_length(), _LEVEL_BITS):
        agg_exprs = _shared(*map(col, ["first", "last", "mask", "pattern"]))
        levels.append(
            truncate_lineage(
                levels[-1].groupBy(parent_id.alias("number")).agg(*agg_exprs)
            )
        )

    min_distance = expr("bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)")
    is_candidate = expr("a.number <= b.number AND a.last >= b.first") & (
        min_distance <= max_distance
    )
    pairs = nodes.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for level in reversed(levels):
        children = level.groupBy(parent_id).agg(collect_list(struct(*level.columns)))
        pairs = (
            pairs.join(children.toDF("left", "a"), "left")
            .join(children.toDF("right", "b"), "right")
            .withColumn("a", explode("a"))
            .withColumn("b", explode("b"))
            .filter(is_candidate)
            .selectExpr("a.number AS left", "b.number AS right")
        )
    return pairs


class _TreeLevel(NamedTuple):
    """The nodes at one level of a page's tree."""

    first: np.ndarray
    last: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.mask), _PAGE_FAN_OUT)
        pattern = np.bitwise_and.reduceat(self.pattern, starts)
        varying_bits = pattern ^ np.bitwise_or.reduceat(self.pattern, starts)
        mask = np.bitwise_and.reduceat(self.mask, starts) & ~varying_bits
        return _TreeLevel(
            self.first[starts], np.maximum.reduceat(self.last, starts), mask, pattern
        )


def _levels(page: pa.StructScalar) -> list[_TreeLevel]:
    """Build a page's tree levels, from the leaves up to the root."""
    buckets = page["buckets"].values.to_numpy()
    patterns = page["fingerprints"].values.to_numpy().view(np.uint64)
    levels = [_TreeLevel(buckets, buckets, ~np.zeros_like(patterns), patterns)]
    while len(levels[-1].mask) > 1:
        levels.append(levels[-1].parents())
    return levels


def _find_matching_entries(
    left: list[_TreeLevel], right: list[_TreeLevel], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-bucket fingerprint pairs from two pages that are within ``max_distance`` bits."""
    left_offsets, right_offsets = np.divmod(np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT)
    i = j = np.zeros(1, np.int64)
    for height in reversed(range(max(len(left), len(right)))):
        a = left[min(height, len(left) - 1)]
        b = right[min(height, len(right) - 1)]
        i = (i[:, None] * _PAGE_FAN_OUT + left_offsets).ravel()
        j = (j[:, None] * _PAGE_FAN_OUT + right_offsets).ravel()
        in_bounds = (i < len(a.mask)) & (j < len(b.mask))
        i, j = i[in_bounds], j[in_bounds]
        min_distance = np.bitwise_count(
            (a.pattern[i] ^ b.pattern[j]) & a.mask[i] & b.mask[j]
        )
        is_candidate = (
            (min_distance <= max_distance)
            & (a.last[i] >= b.first[j])
            & (b.last[j] >= a.first[i])
        )
        i, j = i[is_candidate], j[is_candidate]
    return left[0].pattern[i].view(np.int64), right[0].pattern[j].view(np.int64)


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root value to the minimum of its connected component."""
    not_self_loop = left != right
    values, edges = np.unique(
        np.concatenate([left[not_self_loop], right[not_self_loop]]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(values))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = values != values[roots]
    return values[is_non_root], values[roots][is_non_root]
