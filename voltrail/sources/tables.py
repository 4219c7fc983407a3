"""File-based tables, optionally partitioned by date, hour and vehicle hash bucket.

Each leaf directory is one partition. A write reads and rewrites only the affected partitions, and
writes each row once. Replacing a table or a date uses a plain Spark overwrite, since reruns are
idempotent; appends and merges are staged and committed through ``Changes``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from voltrail.functions.numbers import is_true
from voltrail.operators.skew import salted_join, salted_except_all
from voltrail.schemas import HOUR, READING_KEY
from voltrail.session import cached, configured, written
from voltrail.sources.changes import APPEND, REWRITE, Changes
from voltrail.sources.files import Location

Day = date | str

# High enough that table partitions rarely share a shuffle partition. AQE then coalesces and splits
# the shuffle partitions by size.
_PARTITIONS = 200

# The default INT96 timestamp encoding has no statistics, and other engines misread its time zone.
_PARQUET_TIMESTAMP_CONF = "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"

# Coordinates and odometer values are high-cardinality, so dictionary encoding only inflates files.
_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary#latitude": "false",
    "parquet.enable.dictionary#longitude": "false",
    "parquet.enable.dictionary#odometer": "false",
}


class SchemaMismatchError(ValueError):
    """Raised when column names, order, types or partition layout differ from those declared."""


def require_schema(actual: StructType, expected: StructType, label: str) -> None:
    if actual.simpleString() != expected.simpleString():
        raise SchemaMismatchError(
            f"{label} has {actual.simpleString()}, not {expected.simpleString()}"
        )


@dataclasses.dataclass(frozen=True)
class Table:
    """A file-based table. Partition files are sorted by vehicle and time to enable data skipping.

    ``by_hour`` subpartitions each date by the ``hour`` column, and ``buckets`` further by a hash of
    the vehicle ID. ``options`` are passed to Spark's reader and writer. A table with a ``fold``
    stores partial aggregates and merges them on read, so appends never touch existing data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    by_hour: bool = False
    buckets: int | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def folder(self) -> Location:
        return Location(self.spark, self.path)

    def at(self, path: str) -> Table:
        """Return a table with the same definition at a different path."""
        return dataclasses.replace(self, path=path)

    def day_folder(self, day: Day) -> Location:
        return self.folder / f"{self.day_column}={day}"

    # Reading

    def days(self, first: Day | None = None, last: Day | None = None) -> list[str]:
        """List existing partition dates as ISO strings. Both bounds are inclusive and optional."""
        prefix = f"{self.day_column}="
        days = [
            n.removeprefix(prefix) for n in self.folder.names() if n.startswith(prefix)
        ]
        return [day for day in days if str(first or day) <= day <= str(last or day)]

    def days_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition dates in ``df``; one row per date keeps this small."""
        days_df = df.select(self.day_column).distinct()
        return sorted(
            day for (day,) in days_df.select(days_df[0].cast("string")).collect()
        )

    def is_empty(self) -> bool:
        return not self.folder.names()

    def read(self) -> DataFrame:
        """Read the whole table. Fails if the table doesn't exist."""
        return self._scan(self.path)

    def read_or_empty(self) -> DataFrame:
        return self._no_rows() if self.is_empty() else self.read()

    def read_days(self, days: Iterable[Day]) -> DataFrame:
        """Read the partitions for ``days`` without listing files in any other partition."""
        existing_days = sorted({str(day) for day in days}.intersection(self.days()))
        return self._read_folders([self.day_folder(day).name for day in existing_days])

    def read_between(self, first: Day | None, last: Day | None) -> DataFrame:
        """Read the dates from ``first`` to ``last`` inclusive. Either bound may be None."""
        if first is None and last is None:
            return self.read()
        return self.read_days(self.days(first, last))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` on all its columns, which must determine the partition."""
        return _null_safe_join(
            self._read_parts_of(keys_df), keys_df, keys_df.columns, "semi"
        )

    # Creating and overwriting

    def create(self) -> None:
        """Create an empty table if it doesn't already exist."""
        self.folder.make_folder()

    def require(self) -> None:
        """Validate that the table exists and that any data in it matches the declared schema."""
        if not self.folder.exists():
            raise FileNotFoundError(f"Table {self.path} doesn't exist")
        if not self.is_empty():
            existing_df = self.spark.read.load(self.path, self.format, **self.options)
            require_schema(
                existing_df.drop(self._bucket).schema, self.schema, f"Table {self.path}"
            )

    def turn(self) -> AbstractContextManager[None]:
        """Hold the table's exclusive write lease. Every write also acquires it automatically."""
        return self._changes.turn()

    def replace(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite the whole table.

        Rows are rebalanced by partition, splitting large ones, to produce few, evenly sized files.
        Pass ``regroup=False`` to skip the shuffle for data scanned directly in rough time order.
        """
        with self.turn():
            self._overwrite(df, regroup)

    def replace_days(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        self._require_whole_days()
        with self.turn():
            self._overwrite(df, regroup, scope="dynamic")

    def replace_day(self, df: DataFrame, day: Day) -> None:
        """Overwrite one date partition with its rows from ``df``, emptying it if there are none."""
        self._require_whole_days()
        with self.turn():
            day_df = df.filter(col(self.day_column) == lit(str(day)).cast("date"))
            self._overwrite(day_df, day=day)

    def retire_days(self, days: Iterable[Day]) -> None:
        """Move the existing partitions for ``days`` out of the table, to its retired directory."""
        with self.turn():
            self._changes.retire([self.day_folder(day).name for day in days])

    # Appending and merging

    def append(
        self, df: DataFrame, load_id: str | None = None, *, regroup: bool = True
    ) -> int:
        """Append ``df`` and return the number of new files. Idempotent for a given ``load_id``."""
        with self.turn():
            if self._changes.has_load(load_id):
                return 0
            return self._change(APPEND, df, load_id, regroup=regroup)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Insert rows whose ``keys`` aren't in the table and return the number of new files.

        The key columns must determine the partition.
        """
        with self.turn(), written(df) as new:
            return self._change(
                APPEND, _anti_join(new, self.read_matching(new.select(*keys)), keys)
            )

    def insert_surplus(self, df: DataFrame) -> int:
        """Insert ``df`` EXCEPT ALL the existing rows and return the number of new files."""
        with self.turn():
            return self._change(APPEND, self.lacking(df))

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows ``insert_surplus`` would insert, comparing only overlapping dates."""
        df = df.select(self.schema.names)
        if self.is_empty():
            return df
        if self.day_column is None:
            return salted_except_all(df, self.read())
        common_days = set(self.days_in(df)).intersection(self.days())
        if not common_days:
            return df
        overlaps = is_true(col(self.day_column).cast("string").isin(*common_days))
        return df.filter(~overlaps).union(
            salted_except_all(df.filter(overlaps), self.read_days(common_days))
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing any existing rows with the same ``keys``."""
        self.merge(
            df, lambda existing, new: _anti_join(existing, new, keys).unionByName(new)
        )

    def replace_groups(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match ``keys_df`` on all its columns, then insert ``df``."""
        new = df.select(self.schema.names)
        self.merge(
            keys_df,
            lambda existing, keys: _anti_join(existing, keys, keys.columns).unionByName(
                new
            ),
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing_rows, changes)``.

        An unpartitioned table is rewritten in full. Idempotent for a given ``load_id``.
        """
        with self.turn():
            if self._changes.has_load(load_id):
                return
            if self.is_empty():
                self._change(APPEND, merge_fn(self._no_rows(), changes), load_id)
            elif not self._levels:
                self._change(REWRITE, merge_fn(self.read(), changes), load_id)
            else:
                with cached(changes):
                    partitions = self._stored_parts_of(changes)
                    self._change(
                        REWRITE,
                        merge_fn(self._read_folders(partitions), changes),
                        load_id,
                        partitions,
                    )

    def rewrite(
        self,
        df: DataFrame,
        *,
        regroup: bool = True,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Stage ``df``, validate it with ``check`` if given, and swap in its partitions.

        ``df`` may be derived from this table.
        """
        with self.turn():
            self._change(REWRITE, df, regroup=regroup, check=check)

    def has_load(self, load_id: str | None) -> bool:
        """Recover any interrupted write, then return whether ``load_id`` has been committed."""
        self.recover()
        return self._changes.has_load(load_id)

    def recover(self) -> None:
        """Complete a write that an earlier run fully staged but didn't commit."""
        self._changes.recover()

    # Helpers

    @cached_property
    def _changes(self) -> Changes:
        return Changes(self.folder, len(self._levels))

    @property
    def _bucket(self) -> str:
        return f"bucket_of_{self.buckets}"

    @property
    def _levels(self) -> list[str]:
        """The partition columns, outermost first."""
        partition_cols = (
            self.day_column,
            self.by_hour and HOUR,
            self.buckets and self._bucket,
        )
        return [column for column in partition_cols if column]

    def _require_whole_days(self) -> None:
        if self._levels != [self.day_column]:
            raise ValueError(f"Table {self.path} isn't divided by day alone")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.buckets:
            return df
        return df.withColumn(
            self._bucket, pmod(xxhash64("vehicle_id"), lit(self.buckets))
        )

    def _stored_parts_of(self, df: DataFrame) -> list[str]:
        """Return the relative paths of the existing partitions that rows in ``df`` belong to.

        The collect is bounded by the number of dates, hours and buckets.
        """
        segments = [concat(lit(f"{column}="), column) for column in self._levels]
        partitions_df = self._with_bucket(df).select(self._levels).distinct()
        targets = {
            path
            for (path,) in partitions_df.select(concat_ws("/", *segments)).collect()
        }
        existing = self.folder.names()
        if depth := len(self._levels) - 1:
            roots = {path.partition("/")[0] for path in targets}.intersection(existing)
            existing = [
                f"{root}/{sub}"
                for root in roots
                for sub in (self.folder / root).names(depth)
            ]
        if self.buckets and not all(f"{self._bucket}=" in path for path in existing):
            raise SchemaMismatchError(
                f"Table {self.path} wasn't written with {self.buckets} buckets"
            )
        return sorted(targets.intersection(existing))

    def _read_parts_of(self, df: DataFrame) -> DataFrame:
        if self._levels and not self.is_empty():
            return self._read_folders(self._stored_parts_of(df))
        return self.read_or_empty()

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        paths = [(self.folder / name).path for name in names]
        return self._scan(paths, basePath=self.path) if paths else self._no_rows()

    def _scan(self, paths: str | list[str], **options: str) -> DataFrame:
        df = self.spark.read.load(
            paths, self.format, self.schema, **self.options, **options
        )
        return (self.fold(df) if self.fold else df).select(self.schema.names)

    def _no_rows(self) -> DataFrame:
        nulls = [
            f"cast(null as {f.dataType.simpleString()}) as `{f.name}`"
            for f in self.schema
        ]
        return self.spark.range(1).selectExpr(nulls).limit(0)

    def _lay_out(self, df: DataFrame, regroup: bool) -> DataFrame:
        df = df.select(self.schema.names)
        require_schema(df.schema, self.schema, f"The data for {self.path}")
        if not self._levels:
            return df
        df = self._with_bucket(df)
        if regroup:
            df = df.hint("rebalance", _PARTITIONS, *self._levels)
        sort_cols = [name for name in READING_KEY if name in self.schema.names]
        return df.sortWithinPartitions(*self._levels, *sort_cols)

    def _overwrite(
        self,
        df: DataFrame,
        regroup: bool = False,
        scope: str = "static",
        day: Day | None = None,
    ) -> None:
        defaults = _PARQUET_OPTIONS if self.format == "parquet" else {}
        options = {**defaults, **self.options, "partitionOverwriteMode": scope}
        df = self._lay_out(df, regroup)
        if day is None:
            writer = df.write.partitionBy(self._levels)
            path = self.path
        else:
            writer = df.drop(self.day_column).write
            path = self.day_folder(day).path
        with configured(df.sparkSession, *_PARQUET_TIMESTAMP_CONF):
            writer.options(**options).save(path, self.format, "overwrite")

    def _change(
        self,
        mode: str,
        df: DataFrame,
        load_id: str | None = None,
        partitions: Sequence[str] = (),
        regroup: bool = True,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Stage and commit ``df``. Any of ``partitions`` that receive no rows are emptied."""

        def write_staged(staging_dir: Location) -> None:
            staging_table = self.at(staging_dir.path)
            staging_table._overwrite(df, regroup)
            if partitions:
                for partition in set(partitions).difference(
                    staging_dir.names(len(self._levels))
                ):
                    (staging_dir / partition).make_folder()
            if check:
                check(staging_table.read())

        return self._changes.apply(mode, write_staged, load_id)


def _anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _null_safe_join(left, right, keys, "anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join, salted to spread skewed keys across tasks."""
    join_key = struct(*keys).alias("_key")
    keys_df = right.select(join_key).distinct()
    return salted_join(
        left.select("*", join_key), keys_df, ["_key"], left.columns, how
    ).drop("_key")
