"""Tests for export round trips, sink options and detection of incomplete exports."""

from __future__ import annotations

import pytest
from pyspark.sql import datasource

from tests.support import make_fact_df, reading, collect_sorted_tuples
from voltrail.plans.export import IncompleteExportError, export
from voltrail.sources.sinks import Sink

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    '""',
    "\\N",
    "null",
    "#1",
    'a"b\\";c',
    "a\r\nb\rc\n",
    "ÉV-９🔋 \t",
    "a\0b",
]


@pytest.fixture
def fact(spark, warehouse):
    rows = [
        reading(vehicle_id, 1e-6, speed=0.1 + 0.2, latitude=None, odometer=1e-300)
        for vehicle_id in EDGE_CASE_IDS
    ]
    warehouse.fact.replace(make_fact_df(spark, rows + rows[:2]))
    return warehouse.fact


def test_csv_export_preserves_values_and_overwrites_previous_export(
    spark, fact, tmp_path
):
    options = {"compression": "gzip", "header": "true", "sep": ";"}
    sink = Sink(spark, "csv", str(tmp_path / "out"), options)
    sink.replace(make_fact_df(spark, [reading("earlier")]))
    assert export(fact, sink) == (len(EDGE_CASE_IDS) + 2,) * 2
    assert collect_sorted_tuples(sink.read(fact.schema)) == collect_sorted_tuples(
        fact.read()
    )
    assert all(
        file.name.endswith(".csv.gz") for file in (tmp_path / "out").glob("part-*")
    )


def test_export_supports_sink_without_path_and_fails_on_missing_rows(spark, fact):
    class Counting(
        datasource.DataSource, datasource.DataSourceReader, datasource.DataSourceWriter
    ):
        """Stub connector that discards writes and returns a configured number of rows on read."""

        def schema(self):
            return "n int"

        def writer(self, schema, overwrite):
            assert (
                overwrite
                and "path" not in self.options
                and self.options["table"] == "ev.fact"
            )
            return self

        def write(self, rows):
            list(rows)
            return datasource.WriterCommitMessage()

        def reader(self, schema):
            return self

        def read(self, partition):
            return ((n,) for n in range(int(self.options["holds"])))

    spark.dataSource.register(Counting)
    complete_sink, incomplete_sink = (
        Sink(spark, "Counting", options={"table": "ev.fact", "holds": str(row_count)})
        for row_count in (len(EDGE_CASE_IDS) + 2, 1)
    )
    assert export(fact, complete_sink).rows_written == len(EDGE_CASE_IDS) + 2
    with pytest.raises(IncompleteExportError):
        export(fact, incomplete_sink)
