"""Sinks outside the warehouse: files in any format, or any system with a Spark connector."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark's CSV source trims whitespace, drops microseconds and splits rows at newlines.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Sink:
    """An output destination identified by ``path``, ``options`` (such as a table name), or both.

    Options are passed unchanged to Spark's writer and reader. Unless overridden, CSV is written
    losslessly: null as an empty field, and an empty string as a pair of quotes.
    """

    spark: SparkSession
    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, df: DataFrame) -> None:
        df.write.options(**self._options()).save(self.path, self.format, "overwrite")

    def read(self, schema: StructType) -> DataFrame:
        """Read the sink's contents. Files use ``schema``; connectors supply their own."""
        # Use a random nullValue, since the default would parse quoted empty strings as null.
        options = self._options(nullValue=uuid.uuid4().hex)
        reader = self.spark.read.options(**options)
        return reader.load(self.path, self.format, schema if self.path else None)

    def _options(self, **csv_options: str) -> dict[str, str]:
        defaults = (
            {**_LOSSLESS_CSV_OPTIONS, **csv_options} if self.format == "csv" else {}
        )
        return {**defaults, **self.options}
