"""Reference SQL for the queries, run in DuckDB over views named after the input tables."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("voltrail.queries") / "sql"
_COMMON_TABLES = "common_tables"


def list_sql_queries() -> list[str]:
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _COMMON_TABLES)


def get_query_sql(name: str) -> str:
    """Return a self-contained SQL statement for the query ``name``, including the shared CTEs."""
    return f"{_read_sql_file(_COMMON_TABLES)}SELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
