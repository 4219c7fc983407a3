"""Look up and run queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltrail.queries import batteries, fleet, messages, quality, risk, storage, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (storage, fleet, batteries, quality, risk, messages, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, settings: Mapping[str, str]
) -> DataFrame:
    """Run a query, parsing optional parameters such as ``run_date`` from string ``settings``."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if not settings.keys() <= defaults.keys():
        raise ValueError(f"Query {name} takes {list(defaults)}, not {list(settings)}")
    kwargs = {
        key: _parse_setting(defaults[key], text) for key, text in settings.items()
    }
    return QUERIES[name](spark, data_dir, **kwargs)


def _parse_setting(default: date | int, text: str) -> date | int:
    return default.fromisoformat(text) if isinstance(default, date) else int(text)
