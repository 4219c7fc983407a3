"""The lake: raw readings as Parquet files under ``<root>/raw/telemetry/date=YYYY-MM-DD``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from voltrail import schemas
from voltrail.sources.files import Location
from voltrail.sources.stores import Store
from voltrail.sources.tables import Table

_FOOTER_SCHEMA = "date date, row_count long, names array<string>, types array<string>"

# Maps a Parquet (physical type, logical type) pair to its Spark SQL type.
_COLUMN_TYPES = {
    ("BYTE_ARRAY", "STRING"): "string",
    ("INT64", "TIMESTAMP"): "timestamp",
    ("INT96", "NONE"): "timestamp",
    ("DOUBLE", "NONE"): "double",
    ("BOOLEAN", "NONE"): "boolean",
}
# Timestamps that are timezone-naive, or have nanosecond precision, which Spark can't read.
_NONSTANDARD_TIMESTAMP_MARKERS = ("isAdjustedToUTC=false", "nanoseconds")

# File name prefix for compaction output, so streams can distinguish it from new readings.
COMPACTED_PREFIX = "part-compacted"


class Lake:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str = "raw",
        dataset: str = "telemetry",
    ):
        self.spark = spark
        self.readings = Table(spark, f"{root}/{zone}/{dataset}", schemas.LAKE, "date")
        self.undated = Table(spark, f"{root}/rejected/{dataset}", schemas.READING)
        # One empty marker file per date whose readings have moved from the lake to the fact table.
        self.expired = Location(spark, f"{root}/expired/{dataset}")

    def footers(self) -> DataFrame:
        """Return each data file's partition date, row count, column names and column types.

        Spark either merges file schemas or picks one, which hides schema drift in individual files.
        Tasks therefore read the Parquet footers directly, without scanning rows. For a corrupt or
        unreadable file, every field except the date is null.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))
        store = Store.of(self.spark, self.readings.folder)

        def get_spark_type(column: pq.ColumnSchema) -> str:
            logical = column.logical_type
            is_nested = column.path != column.name or column.max_repetition_level > 0
            if is_nested or any(
                marker in str(logical) for marker in _NONSTANDARD_TIMESTAMP_MARKERS
            ):
                return "other"
            return _COLUMN_TYPES.get((column.physical_type, logical.type), "other")

        def read_footer(uri: str) -> dict:
            fs, path = store.system, store.path(uri)
            try:
                footer = pq.read_metadata(path, filesystem=fs)
            except (OSError, pa.ArrowException):
                return {}
            types_by_path = {
                column.path: get_spark_type(column) for column in footer.schema
            }
            names = footer.schema.to_arrow_schema().names
            types = [types_by_path.get(name, "other") for name in names]
            return {"row_count": footer.num_rows, "names": names, "types": types}

        def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    {**file, **read_footer(file["uri"])} for file in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        listing_df = self.spark.read.format("binaryFile").load(self.readings.path)
        uri = col("_metadata.file_path")
        partition_date = regexp_extract(uri, r"/date=([^/]+)/[^/]+\z", 1).try_cast(
            "date"
        )
        files_df = listing_df.select(
            uri.alias("uri"), partition_date.alias("date")
        ).dropna()
        return files_df.mapInArrow(read_footers, _FOOTER_SCHEMA)
