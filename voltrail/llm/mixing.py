"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish
time is the queue's cumulative word count through that document, divided by the source's target.
Scheduling by finish time preserves source proportions throughout the mix, which ends when the word
budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from voltrail.llm.documents import (
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    sanitized_text,
)
from voltrail.llm.ordering import with_exclusive_prefix_sum
from voltrail.operators.skew import salted_join
from voltrail.session import truncate_lineage


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``."""

    _docs: DataFrame
    _rows: DataFrame
    _schedule: DataFrame

    def allocation(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns are the row's ``doc_id``, ``source`` and ``size``, its source's ``source_size`` and
        ``target``, the number of ``copies`` in the mix, and their total word count, ``taken``.
        """
        copy_counts = self._schedule.groupBy("number").count()
        copies = coalesce("count", lit(0))
        return self._rows.join(copy_counts, "number", "left").select(
            *["key.doc_id", "queue.source", "size", "source_size", "target"],
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the mixed documents, with one row per sampled copy.

        If ``position_col`` is set, add a column of that name with each row's word offset in the
        mix, which defines the training order. Rows with the same ID, source and text are treated
        as interchangeable.
        """
        sampled_keys = self._schedule.join(self._rows, "number").select(
            "key", "position"
        )
        mixed_docs = deduplicate_by_key(self._docs, document_key("source")).join(
            sampled_keys, "key"
        )
        row = (
            col("row").withField(position_col, col("position"))
            if position_col
            else col("row")
        )
        return mixed_docs.select(row.alias("row")).select("row.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weight_cycle``.

    Sources are sorted by code point, with nulls last.
    """
    sources = truncate_lineage(docs.select("source").distinct())
    ranked = with_exclusive_prefix_sum(
        sources, [asc_nulls_last("source")], lit(1), "rank"
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    weight_index = (col("rank") % len(weight_cycle)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample ``docs`` by source weight, up to a budget of ``share`` times their total word count.

    ``weights`` has ``source`` and ``weight`` columns, and the budget is split proportionally. Each
    target is capped at ``max_epochs`` times the source's size, with the excess redistributed by
    weight. Documents are sampled whole, at most once per epoch, and the mix stops before the first
    one that would exceed the budget. Each source therefore ends within one of its documents of its
    target. The result is deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Documents with no words are never sampled. Every row
    counts as a document, including duplicates and rows with a null ID. Ties in finish time are
    broken by document hash.
    """
    word_count = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = monotonically_increasing_id().alias("number")
    doc_stats = truncate_lineage(
        docs.select(
            row_id,
            document_key("source").alias("key"),
            _null_safe_source_key(),
            word_count,
        )
    )

    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_stats.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = truncate_lineage(
        source_sizes.join(source_weights, "queue", "left").fillna(0.0, "weight")
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    sources = with_exclusive_prefix_sum(
        sources, ["queue"], col("source_size") * max_epochs, "ahead"
    )
    sources = sources.withColumn(
        "target", _compute_target_words(sources, budget, max_epochs)
    ).drop("weight")
    doc_stats = truncate_lineage(salted_join(doc_stats, sources, ["queue"], ["number"]))
    return Mix(docs, doc_stats, _schedule(doc_stats, budget, max_epochs, seed))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null values match in joins."""
    return struct("source").alias("queue")


def _compute_target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    cap = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        agg_exprs = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return least(cap, weight * words_per_weight)
        words_per_weight = next_words_per_weight


def _schedule(
    doc_stats: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the row ID (``number``) and ``position`` of each copy scheduled within the budget."""
    candidates = doc_stats.filter(col("size") > 0).select(
        "*", explode(sequence(lit(1), lit(max_epochs))).alias("epoch")
    )
    candidates = candidates.withColumn("lot", xxhash64(lit(seed), "epoch", "key")).drop(
        "key"
    )

    # Use one global prefix sum across all queues so that a large source spans multiple tasks.
    order_by = ["queue", "epoch", "lot", "number"]
    queued = with_exclusive_prefix_sum(candidates, order_by, col("size"), "before")
    cumulative_words = col("before") - col("ahead") + col("size")
    # Truncate each queue after the document that reaches its target.
    queued = queued.filter(cumulative_words - col("size") < col("target"))
    with_finish_times = queued.select(
        "number", "size", "lot", (cumulative_words / col("target")).alias("finish")
    )
    scheduled = with_exclusive_prefix_sum(
        with_finish_times, ["finish", "lot", "number"], col("size"), "position"
    )
    return scheduled.filter(col("position") + col("size") <= budget).select(
        "number", "position"
    )
