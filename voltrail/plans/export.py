"""Export warehouse tables to external sinks."""

from __future__ import annotations

import logging
from typing import NamedTuple

from voltrail.sources.sinks import Sink
from voltrail.sources.tables import Table

log = logging.getLogger(__name__)


class ExportReport(NamedTuple):
    rows_read: int
    rows_written: int


class IncompleteExportError(RuntimeError):
    """Raised when the sink's row count doesn't match the source's."""


def export(table: Table, sink: Sink) -> ExportReport:
    """Overwrite ``sink`` with all rows and columns of ``table`` and verify the row count."""
    df = table.read()
    sink.replace(df)
    report = ExportReport(df.count(), sink.read(table.schema).count())
    if report.rows_read != report.rows_written:
        raise IncompleteExportError(f"Exporting {table.path} gave {report}")
    log.info(
        "Read %d rows of %s and wrote %d",
        report.rows_read,
        table.path,
        report.rows_written,
    )
    return report
