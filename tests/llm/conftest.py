"""Shared input directory fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Directory of empty corpus tables with the same schemas as the sample data."""
    corpus_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)
