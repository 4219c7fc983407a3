"""File and directory operations on any Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property
from posixpath import dirname

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Handles metadata operations only and never reads row data."""

    def __init__(
        self, spark: SparkSession, path: str, fs_source: Location | None = None
    ):
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self._spark = spark
        self._relative = fs_source

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}", self)

    @property
    def parent(self) -> Location:
        return Location(self._spark, dirname(self.path) or ".", self)

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous across clients and machines."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, depth: int = 1) -> list[str]:
        """List the relative paths ``depth`` levels down, excluding those Spark treats as hidden.

        Returns an empty list if this location doesn't exist. The listing is fetched from the JVM
        as a single string to avoid a Py4J call per path.
        """
        if not self.exists():
            return []
        paths = self._path
        for _ in range(depth):
            statuses = self._system.listStatus(paths)
            paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\n")
        )
        suffixes = (path.split("/")[-depth:] for path in listing.splitlines())
        return sorted(
            "/".join(parts)
            for parts in suffixes
            if not any(n[0] in "_." for n in parts)
        )

    def modified(self) -> float | None:
        """Return the modification time in epoch seconds (storage clock), or None if missing."""
        try:
            return self._system.getFileStatus(self._path).getModificationTime() / 1_000
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return None

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path, True).close()

    def move_to(self, target: Location) -> None:
        if not target.parent.exists():
            target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self._spark._jvm, class_name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        if self._relative:
            return self._relative._system
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())


class WorkFolder(Location):
    """A uniquely named temporary directory that only the instance that created it may delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent._spark, f"{parent.path}/{prefix}.{uuid.uuid4().hex}", parent
        )
        self.make_folder()

    def discard(self) -> None:
        self._system.delete(self._path, True)
