"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

``documents`` has doc_id, text and source, ``labels`` has doc_id and quality (1 is good), and
``embeddings`` has vec_id and embedding. Large output values are reported as hash digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from voltrail.llm import bpe, quality
from voltrail.llm.boilerplate import drop_boilerplate
from voltrail.llm.credentials import find_secrets
from voltrail.llm.mixing import Mix, mix_sources, assign_cyclic_weights
from voltrail.llm.simhash import find_near_duplicate_groups
from voltrail.llm.spotsigs import find_near_duplicate_classes
from voltrail.llm.substrings import drop_repeated_passages
from voltrail.llm.token_files import read_tokens, write_tokens
from voltrail.llm.top_k import quantise, top_k
from voltrail.session import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate selecting the third of the ids held out as the test set."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return quality.train(
        read_table(spark, data_dir), labels.withColumn("label", col("quality"))
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with cyclic weights 5, 2 and 1, targeting the total word count of ``docs``."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored_docs = quality.score(
        read_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its tokens and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards, then read them back and summarise each document."""
    path = scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_tokens(read_table(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT)
    tokens = read_tokens(spark, path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned_docs = drop_boilerplate(read_table(spark, data_dir), host="source")
    return cleaned_docs.select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and cleaned-text digests."""
    cleaned_docs = drop_repeated_passages(read_table(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned_docs.select("doc_id", "n_words", "n_removed", digest)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the non-linked spans."""
    base_spans = F.filter("secrets", lambda span: ~span.linked)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, with its source's target."""
    allocation = build_standard_mix(read_table(spark, data_dir)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's SpotSigs near-duplicate class."""
    return find_near_duplicate_classes(read_table(spark, data_dir))


QUERIES = {
    query.__name__: query
    for query in (
        quality_scores,
        spot_signature_classes,
        bpe_round_trip,
        token_shards,
        simhash_groups,
        boilerplate_lines,
        repeated_passages,
        nearest_vectors,
        secret_spans,
        source_mix,
    )
}
