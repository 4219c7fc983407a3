"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from voltrail.llm.batches import (
    WordBatch,
    make_batched_udf,
    hash_ngrams,
    hash_words,
    to_list_array,
)
from voltrail.llm.documents import sanitized_text, with_struct_fields
from voltrail.session import truncate_lineage

# A word shape collapses each run of uppercase letters, other letters, digits or symbols into one
# character. Periods and commas are preserved because they are normal in prose.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{Lt}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
    (r"[^aA0.,]+", "#"),
)

# Oversample by this many candidates so that sampling variance cannot underfill a small sample.
_SAMPLE_MARGIN = 100


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word and word-shape n-gram features, hashed into 2^``bits`` columns.

    Word shapes let a model distinguish all-caps text, symbol noise and repeated words from prose,
    even for unseen words. Feature values are sqrt(count / word count), to normalise for length.
    """

    bits: int = 20
    longest_gram: int = 2

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format (rows, columns, values), sorted by row."""
        words = WordBatch(texts)
        flat_indices = []
        for hashes in _hash_words_and_shapes(words):
            for n in range(1, self.longest_gram + 1):
                columns = (hash_ngrams(hashes, n) >> np.uint64(64 - self.bits)).view(
                    np.int64
                )
                rows = words.owners[: len(columns)]
                flat_indices.append(
                    (rows << self.bits | columns)[rows == words.owners[n - 1 :]]
                )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = unique_indices >> self.bits
        columns = unique_indices & ((1 << self.bits) - 1)
        return rows, columns, np.sqrt(counts / np.diff(words.offsets)[rows])


def _hash_words_and_shapes(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and shape hashes. A word equal to the previous one gets a special shape."""
    vocabulary, word_ids = words.vocabulary()
    shapes = pa.array(vocabulary, pa.string())
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = ~hash_words(shapes.dictionary.to_pylist())[
        shapes.indices.to_numpy()
    ][word_ids]
    shape_hashes[1:][(np.diff(word_ids) == 0) & (np.diff(words.owners) == 0)] = 1
    return hash_words(vocabulary)[word_ids], shape_hashes


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) optimiser with per-coordinate learning rates."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums z and squared gradient sums n."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], num_features: int
    ) -> np.ndarray:
        """Fit weights to (columns, values, label) examples. Columns must be unique per example."""
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        for columns, values, label in examples * self.epochs:
            prev_n = n[columns]
            weights = self.weights(z[columns], prev_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            sigma = (np.sqrt(prev_n + gradient**2) - np.sqrt(prev_n)) / self.alpha
            z[columns] += gradient - sigma * weights
            n[columns] = prev_n + gradient**2
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    """A trained model with one weight per column of ``features``, followed by the intercept."""

    features: HashedNgramFeatures
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = {**asdict(self.features), "weights": self.weights}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        (row,) = spark.read.parquet(path).toArrow().to_pylist()
        weights = np.array(row.pop("weights"), np.float32)
        return cls(HashedNgramFeatures(**row), weights)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    optimiser: Ftrl = Ftrl(),
    shard_cells: int = 2_000_000,
) -> QualityModel:
    """Train a model on ``docs``, given ``labels`` with ``doc_id`` and ``label`` (1 is good).

    Training uses the ``max_examples`` labelled ids with the lowest hashes, so it is deterministic.
    Examples are hash-partitioned into shards of about ``shard_cells`` non-zero features. Each shard
    is fitted in its own task, and the resulting weights are averaged.

    Null ids, null labels and labels without a document are ignored. Multiple labels for an id are
    averaged, and duplicate documents count once. With no examples, every score is 0.5.
    """
    examples = truncate_lineage(
        _build_training_examples(docs, labels, max_examples, features)
    )
    (num_nonzero,) = examples.agg(F.sum(size("columns"))).first()
    num_shards = max(1, math.ceil((num_nonzero or 0) / shard_cells))
    intercept_index = 1 << features.bits

    def fit_shard(shard: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(shard["order"].to_numpy(), return_index=True)
        shard_examples = [
            (
                np.append(shard["columns"][i].values.to_numpy(), intercept_index),
                np.append(shard["values"][i].values.to_numpy(), 1.0),
                shard["label"][i].as_py(),
            )
            for i in unique_indices
        ]
        weights = optimiser.fit(shard_examples, intercept_index + 1)
        return pa.table(
            {"column": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    shard_weights = examples.groupBy(pmod("order", lit(num_shards))).applyInArrow(
        fit_shard, "column long, weight double"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    sum_expr = F.sum(col("weight").cast("decimal(28,15)")).cast("double")
    weight_sums = (
        shard_weights.groupBy("column").agg(sum_expr.alias("weight")).toArrow()
    )
    weights = np.zeros(intercept_index + 1, np.float32)
    weights[weight_sums["column"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return QualityModel(features, weights)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, features: HashedNgramFeatures
) -> DataFrame:
    def vectorise(texts: pa.Array) -> pa.Array:
        rows, columns, values = features.sparse_rows(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        flat_arrays = columns.astype(np.int32), values.astype(np.float32)
        list_arrays = [to_list_array(array, offsets) for array in flat_arrays]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(_sample_labels(labels, limit)), "doc_id"
    )
    vector = make_batched_udf(vectorise, "columns array<int>, values array<float>")(
        sanitized_text()
    )
    sort_key = xxhash64("text", "doc_id").alias("order")
    return labelled_docs.select(sort_key, "label", inline(F.array(vector)))


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled ids, pre-filtering to shuffle only about twice that many."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    (num_ids,) = valid_labels.agg(approx_count_distinct("doc_id")).first()
    id_hash = xxhash64("doc_id")
    candidates = valid_labels.filter(
        (id_hash / 2.0**64 + 0.5) * num_ids <= 2 * limit + _SAMPLE_MARGIN
    )
    mean_labels = candidates.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels.orderBy(id_hash, "doc_id").limit(limit)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= ``threshold``).

    Scoring uses only the text, without truncation. A text with no words is scored by the intercept.
    """
    features = model.features
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = features.sparse_rows(texts)
        dot_products = np.bincount(
            rows, broadcast_weights.value[columns] * values, len(texts)
        )
        return pa.array(_sigmoid(dot_products + float(broadcast_weights.value[-1])))

    probability = make_batched_udf(score_batch, "double")(sanitized_text())
    scored_docs = with_struct_fields(docs, struct(probability.alias("score")))
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
