"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from io import StringIO
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from voltrail import schemas
from voltrail.operators.readings import to_fact
from voltrail.sources.files import Location
from voltrail.sources.tables import Table

Record = dict[str, Any]

MIDNIGHT = datetime(2025, 6, 4, tzinfo=timezone.utc)
TODAY = date(2025, 6, 4)
YESTERDAY = date(2025, 6, 3)
HOUR, DAY = 3_600, 86_400
ROWS_PER_TASK = 300

INPUT_SCHEMAS = {
    "telemetry": schemas.READING,
    "telemetry_late": schemas.LATE_READING,
    "telemetry_messages": schemas.MESSAGE,
    "vehicle_registry": schemas.REGISTRY_RECORD,
    "charging_stations": schemas.STATION,
    "battery_packs": schemas.PACK,
    "battery_tests": schemas.PACK_TEST,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-06-04 00:00 UTC."""
    return MIDNIGHT + timedelta(seconds=seconds)


def reading(
    vehicle_id: str | None = "EV-0001", seconds: float | None = 0, **changes: Any
) -> Record:
    """Build a normal reading for a moving vehicle, overriding fields with ``changes``."""
    return {
        "vehicle_id": vehicle_id,
        "timestamp": None if seconds is None else at(seconds),
        "latitude": 18.5,
        "longitude": 73.8,
        "battery_soc": 60.0,
        "battery_voltage": 404.0,
        "battery_temperature": 30.0,
        "motor_temperature": 50.0,
        "speed": 40.0,
        "odometer": 1000.0,
        "charging_status": False,
        "power_consumption": 12.0,
        **changes,
    }


def make_message(
    message_id: int, content: Record | str | bytes, published: float = 0
) -> Record:
    if isinstance(content, dict):
        content = json.dumps(content, default=datetime.isoformat)
    payload = content.encode() if isinstance(content, str) else content
    return {"message_id": message_id, "publish_time": at(published), "payload": payload}


def make_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType = schemas.READING
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_fact_df(spark: SparkSession, readings: Iterable[Record]) -> DataFrame:
    return to_fact(make_df(spark, readings))


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write one Parquet file per input table; those missing from ``tables`` are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def read_input(input_dir: str, name: str) -> list[Record]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[Record]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def list_data_files(table: Table, day: date | None = None) -> list[Path]:
    folder = table.day_folder(day) if day else table.folder
    return sorted(Path(folder.path).rglob("part-*"))


def count_rows_by_file(root_dir: str) -> dict[Path, int]:
    """Return the row count of each data file in the tables under ``root_dir``."""
    files = (
        file for file in Path(root_dir).rglob("part-*") if "_changes" not in file.parts
    )
    return {file: pq.read_metadata(file).num_rows for file in files}


class SimulatedCrash(BaseException):
    """Simulates a process crash, bypassing cleanup in ``except Exception`` handlers."""


def run_with_step_limit(max_steps: int, job: Callable[[], Any]) -> bool:
    """Run ``job``, simulating a crash if it exceeds ``max_steps`` file touches or moves."""
    step_counter = count()

    def with_step_limit(operation):
        def wrapper(*args):
            if next(step_counter) == max_steps:
                raise SimulatedCrash
            operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("touch", "move_to"):
            patch.setattr(Location, name, with_step_limit(getattr(Location, name)))
        try:
            job()
        except SimulatedCrash:
            return False
    return True


def run_jobs_concurrently(
    request: pytest.FixtureRequest, param_name: str, job: Callable[[Any], Any]
) -> Iterator[dict[Any, Future]]:
    """Submit ``job`` for each value of ``param_name`` in the tests using the calling fixture.

    Small inputs leave most cores idle, so running the jobs concurrently is much faster.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    param_values = dict.fromkeys(
        item.callspec.params[param_name] for item in test_items
    )
    pool = ThreadPoolExecutor(6)
    yield {value: pool.submit(job, value) for value in param_values}
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert rows match on the columns of ``expected``, in any order and within float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    actual_rows = _to_sorted_rows(actual.select(expected.column_names))
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{expected.column_names}: {actual_row} instead of {expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other and type(one) is type(other)


def _sort_key(row: Sequence[Any]) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
