"""Remove boilerplate lines that repeat across a site's pages, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from voltrail.llm.documents import (
    WHITESPACE,
    document_key,
    evaluate_once,
    sanitized_text,
    with_joined_results,
)
from voltrail.operators.skew import salted_join
from voltrail.session import truncate_lineage


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without the "www." prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove boilerplate from ``text`` and add ``n_lines`` (before removal) and ``n_removed``.

    A line is dropped from all pages of a host if the fraction of that host's pages containing it
    exceeds ``max_ratio``. It must also appear on at least ``min_pages`` pages, so that small hosts
    don't lose all their content. Text is split on line feeds, and lines are trimmed and compared
    by 64-bit hash within each host. Blank lines and all remaining text are preserved.

    Every row counts as a page, including duplicates and rows without text. Null text stays null,
    and both null and empty text have zero lines. Pages with a null host are grouped as one host.
    """
    key = document_key(host)
    line_hashes = transform(
        _split_lines(),
        lambda line: evaluate_once(btrim(line, lit(WHITESPACE)), _hash_line),
    )
    pages = docs.select(
        key.alias("key"), xxhash64(host).alias("host"), line_hashes.alias("lines")
    )
    pages = truncate_lineage(pages)

    page_lines = pages.select(
        "key", "host", posexplode("lines").alias("place", "line")
    ).dropna()
    boilerplate = truncate_lineage(_find_frequent_lines(pages, max_ratio, min_pages))
    lines_to_drop = salted_join(
        page_lines, boilerplate, ["host", "line"], ["key", "place"], "left_semi"
    )
    drop_indices_by_key = lines_to_drop.groupBy("key").agg(
        collect_set("place").alias("found")
    )
    return with_joined_results(docs, key, drop_indices_by_key, _remove_lines)


def _split_lines() -> Column:
    return when(sanitized_text() != "", split(sanitized_text(), "\n")).otherwise(
        array()
    )


def _hash_line(line: Column) -> Column:
    return when(line != "", xxhash64(line))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    lines = pages.select(
        "host", explode(array_distinct("lines")).alias("line")
    ).dropna()
    repeated_lines = (
        lines.groupBy("host", "line").count().filter(col("count") >= min_pages)
    )
    host_page_counts = pages.groupBy("host").agg(count("*").alias("total"))
    line_stats = salted_join(repeated_lines, host_page_counts, ["host"], ["line"])
    return line_stats.filter(col("count") / col("total") > max_ratio).select(
        "host", "line"
    )


def _remove_lines(places: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), places)
        cleaned_text = array_join(
            transform(retained_indices, lambda index: lines[index]), "\n"
        )
        return struct(
            when(places.isNull(), col("text")).otherwise(cleaned_text).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(places), lit(0)).cast("long").alias("n_removed"),
        )

    return evaluate_once(_split_lines(), build_result)
