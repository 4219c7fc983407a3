"""Predefined queries over a directory of raw exports, each a function of ``(spark, data_dir)``.

Queries that need stored tables first build them in a new scratch directory using the regular jobs.
``sql/`` contains DuckDB reference implementations of most queries, used to verify results in tests.
"""
