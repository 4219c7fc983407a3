"""Readers for a directory of raw platform exports, with one Parquet file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltrail import schemas
from voltrail.sources.topic import Topic


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def readings(self) -> DataFrame:
        return self._read("telemetry", schemas.READING)

    def readings_as_stored(self) -> DataFrame:
        """Load readings with the schema inferred from the files, so ingestion can validate it."""
        return self.spark.read.parquet(self.path("telemetry"))

    def late_readings(self) -> DataFrame:
        """Load late-arriving readings and corrections, uploaded after their dates were loaded."""
        return self._read("telemetry_late", schemas.LATE_READING)

    def registry(self) -> DataFrame:
        """Load the change feed of vehicle master data."""
        return self._read("vehicle_registry", schemas.REGISTRY_RECORD)

    def stations(self) -> DataFrame:
        return self._read("charging_stations", schemas.STATION)

    def packs(self) -> DataFrame:
        """Load the vehicles' current and historical battery packs."""
        return self._read("battery_packs", schemas.PACK)

    def pack_tests(self) -> DataFrame:
        """Load the battery pack capacity tests."""
        return self._read("battery_tests", schemas.PACK_TEST)

    def topic(self) -> Topic:
        """Return a file-backed topic of messages recorded from the live topic."""
        return Topic(self.spark, self.path("telemetry_messages"))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
