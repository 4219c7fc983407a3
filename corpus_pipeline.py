"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Handling of nulls, empty
texts and duplicate rows is defined by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, size, struct, when

from voltrail.llm import bpe, quality
from voltrail.llm.boilerplate import drop_boilerplate
from voltrail.llm.queries import (
    BYTE_TOKENIZER,
    train_quality_model,
    read_table,
    build_standard_mix,
    get_tokenizer_path,
)
from voltrail.llm.simhash import drop_near_duplicates
from voltrail.session import truncate_lineage
from voltrail.sources.files import Location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    scored_df = quality.score(
        _select_with_row_struct(docs, "text"), train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("predicted") == 1).select("row.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, keeping every document even if its text becomes empty.

    If an ``n_chars`` column exists, it is recomputed for the modified documents.
    """
    cleaned_df = drop_boilerplate(
        _select_with_row_struct(docs, "doc_id", "text", "source"), host="source"
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_removed") > 0, updated_row).otherwise(col("row"))
    return cleaned_df.select(inline(array(row)))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHashes within Hamming distance 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, dropping some rows and repeating others."""
    return build_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE ``ids`` and flag whether decoding is lossless."""
    return bpe.round_trip(docs, get_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = truncate_lineage(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result to ``output/NUMBER-STAGE/attempt-N``.

    Rerunning with the same ``output`` resumes after the last completed stage, so a different
    input needs a different ``output``. Partial output from a failed attempt is never read.
    """
    docs = read_table(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = Location(spark, output) / f"{stage_number}-{name}"
        attempt = len(stage_dir.names())
        if not (stage_dir / f"attempt-{attempt}" / "_SUCCESS").exists():
            attempt += 1
            stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir.path}/attempt-{attempt}"
            )
        docs = spark.read.parquet(f"{stage_dir.path}/attempt-{attempt}")
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a full ``row`` struct that operator outputs can't collide with."""
    return docs.select(*columns, struct("*").alias("row"))
