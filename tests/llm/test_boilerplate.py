"""Tests for per-host boilerplate line removal against hand-computed results."""

from __future__ import annotations

from collections import Counter

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from voltrail.llm.boilerplate import drop_boilerplate, extract_host

COLUMNS = "doc_id", "text", "n_lines", "n_removed"


def test_removes_only_lines_above_per_host_page_ratio(spark):
    rows = [
        (1, "Menu\none\n\nMenu\n", "small"),
        (2, " Menu\r\ntwo\n\nhalf", "small"),
        (3, "Menu", "small"),
        (4, "half\nown\nown\nown\n\nmenu", "small"),
        *((n, "Menu", "large") for n in range(10, 13)),
        *((n, None, "large") for n in range(13, 16)),
        (20, "Menu", "single"),
        (None, "Footer\nleft", None),
        (None, "right\nFooter", None),
    ]
    cleaned_df = drop_boilerplate(documents(spark, rows), max_ratio=0.5, min_pages=2)
    assert to_multiset(cleaned_df, *COLUMNS) == Counter(
        [
            (1, "one\n\n", 5, 2),
            (2, "two\n\nhalf", 4, 1),
            (3, "", 1, 1),
            (4, "half\nown\nown\nown\n\nmenu", 6, 0),
            *((n, "Menu", 1, 0) for n in (10, 11, 12, 20)),
            *((n, None, 0, 0) for n in range(13, 16)),
            (None, "left", 2, 1),
            (None, "right", 2, 1),
        ]
    )


def test_preserves_edge_case_rows_and_cleans_long_page(spark):
    pages = [(1, "ad\nkept\n" * 100_000, "d"), (2, "ad", "d"), (2, "ad", "d")]
    docs = documents(spark, make_edge_case_rows() + pages)
    cleaned_df = drop_boilerplate(docs)
    expected = [
        *(row[:2] for row in make_edge_case_rows()),
        (1, "kept\n" * 100_000),
        (2, ""),
        (2, ""),
    ]
    assert cleaned_df.columns == [*docs.columns, "n_lines"]
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(expected)


def test_groups_by_host_extracted_from_url(spark):
    urls = [
        "http://www.A.example/1",
        "https://a.example:8443/2?x",
        "https://b.example/",
        "no url",
    ]
    docs = documents(spark, [(n, f"Home\npage {n}", url) for n, url in enumerate(urls)])
    cleaned_df = drop_boilerplate(docs, extract_host("source"), min_pages=2)
    assert to_multiset(cleaned_df, "doc_id", "n_removed") == Counter(
        [(0, 1), (1, 1), (2, 0), (3, 0)]
    )
