"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each dimension of a candidate block is a list sorted by descending magnitude and scanned
sequentially. The components seen so far give a candidate's partial score, and the magnitudes at the
current scan depth bound the remainder. The scan stops once no other candidate can enter the top k.
See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from voltrail.operators.skew import shuffle_partitions
from voltrail.session import truncate_lineage

# Inner products of vectors with squared norms below this limit fit in a long.
_MAX_SQUARED_NORM = 2.0**62

# Integers below this limit are exact as doubles, which have by far the fastest matrix products.
_MAX_EXACT_DOUBLE_INT = 2**53

# Number of queries that scan a block together. Limits the memory used for score bounds.
_QUERY_BATCH_SIZE = 256


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to the long floor(``scale`` * x); null if null, NaN or out of range."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block_size: int = 4096,
    candidate_block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all.
    Each pair of query and candidate blocks is one bounded unit of work. A vector is shuffled once
    per block on the other side, so equal block sizes minimize shuffle volume.

    Rows are dropped if the id, the vector or any component is null, or if their scores could
    overflow a long. Shorter vectors are zero-padded. Duplicate candidates count separately, while
    queries are deduplicated; distinct queries with the same id share a ranking.
    """
    queries = truncate_lineage(_filter_valid_vectors(queries).distinct())
    candidates = truncate_lineage(
        _filter_valid_vectors(candidates).groupBy("vec_id", "vector").count()
    )
    grid_rows = max(1, math.ceil(queries.count() / query_block_size))
    grid_columns = max(1, math.ceil(candidates.count() / candidate_block_size))

    def replicate_to_grid(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        cells = vectors.withColumn(
            block_col, pmod(F.hash("vec_id", "vector"), lit(num_blocks))
        )
        cells = cells.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return cells.repartition(
            shuffle_partitions(vectors.sparkSession), "row", "column"
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block.sort_by("vec_id"), k)

    query_groups = replicate_to_grid(
        queries, "row", grid_rows, "column", grid_columns
    ).groupBy("row", "column")
    candidate_groups = replicate_to_grid(
        candidates, "column", grid_columns, "row", grid_rows
    ).groupBy("row", "column")
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    queries, candidates = _to_matrices(query_block["vector"], candidate_block["vector"])
    sorted_indices = np.argsort(-np.abs(candidates), axis=0)
    batches = np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    )
    top_k_masks = [
        _select_top_candidates(
            queries[b],
            candidates,
            sorted_indices,
            query_ids[b, None] != candidate_ids,
            k,
        )
        for b in batches
    ]
    rows, columns = np.nonzero(np.vstack(top_k_masks))
    scores = (queries[rows] * candidates[columns]).sum(axis=1).astype(np.int64)
    matches = pa.table(
        {"query_id": query_ids[rows], "vec_id": candidate_ids[columns], "score": scores}
    )
    repeats = np.minimum(candidate_block["count"].to_numpy()[columns], k)
    return matches.take(np.repeat(np.arange(len(matches)), repeats))


def _to_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to equal-width matrices whose dtype keeps all scores and bounds exact."""
    vectors = pa.chunked_array(
        queries.chunks + candidates.chunks, queries.type
    ).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_score = int(np.abs(matrix).max(initial=0)) ** 2 * matrix.shape[1]
    dtype = (
        float
        if (max_score + 1) * (len(candidates) + 1) < _MAX_EXACT_DOUBLE_INT
        else object
    )
    return np.split(matrix.astype(dtype), [len(queries)])


def _select_top_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    sorted_indices: np.ndarray,
    eligible: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the top ``k`` ``eligible`` candidates for each query.

    All queries scan the sorted lists together, reading half of the remaining entries per step, and
    each stops once only ``k`` candidates remain. Scores are scaled and given a tie-breaker that
    favours earlier rows, so no two are equal.
    """
    num_candidates, num_dims = candidates.shape
    dimensions = np.arange(num_dims)
    seen = np.zeros_like(candidates)
    unseen = np.ones_like(candidates)
    scaled_queries = queries * num_candidates
    tie_breaker = np.arange(num_candidates)[::-1]

    candidate_mask, depth = eligible, 0
    while (active_queries := np.flatnonzero(candidate_mask.sum(axis=1) > k)).size:
        entries = sorted_indices[depth : (depth := (depth + num_candidates + 1) // 2)]
        seen[entries, dimensions], unseen[entries, dimensions] = (
            candidates[entries, dimensions],
            0,
        )
        frontier = np.abs(candidates[entries[-1], dimensions])

        active_candidates = np.flatnonzero(candidate_mask[active_queries].any(axis=0))
        active_pairs = np.ix_(active_queries, active_candidates)
        partial_scores = (
            scaled_queries[active_queries] @ seen[active_candidates].T
            + tie_breaker[active_candidates]
        )
        slack = (np.abs(scaled_queries[active_queries]) * frontier) @ unseen[
            active_candidates
        ].T
        lower_bounds = np.where(
            candidate_mask[active_pairs], partial_scores - slack, -np.inf
        )
        candidate_mask[active_pairs] &= (
            partial_scores + slack >= np.partition(lower_bounds, -k, axis=1)[:, [-k]]
        )
    return candidate_mask
