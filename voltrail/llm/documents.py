"""Shared operator helpers for sanitizing text, building document keys and adding result columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    nullifzero,
    struct,
    transform,
    xxhash64,
)

# Words are delimited by ASCII whitespace only.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Stored fields are nullable. A non-nullable hash would add a cast and an extra shuffle to joins.
    return struct("doc_id", nullifzero(xxhash64("text", *extra_cols)).alias("version"))


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return each distinct ``key`` with one arbitrary matching row in the ``row`` struct."""
    return docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if array functions reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing existing columns of the same name.

    The struct is passed through a generator so that Spark doesn't re-evaluate it for a downstream
    filter.
    """
    temp_name = _temp_column_name()
    with_struct = docs.select("*", explode_outer(array(struct_col)).alias(temp_name))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_joined_results(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left-join a table of ``key`` and ``found``, then add results via ``with_struct_fields``.

    ``build_result`` receives each document's ``found`` value, or null if its key has no match.
    """
    key_name = _temp_column_name()
    value_name = _temp_column_name()
    lookup_df = lookup_df.select(
        col("key").alias(key_name), col("found").alias(value_name)
    )
    joined = docs.withColumn(key_name, key).join(lookup_df, key_name, "left")
    return with_struct_fields(joined, build_result(col(value_name))).drop(
        key_name, value_name
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
