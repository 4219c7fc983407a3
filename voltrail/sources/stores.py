"""PyArrow file access from executor tasks, using the Spark session's storage configuration."""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem, S3FileSystem, resolve_s3_region
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from voltrail.sources.files import Location

_S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps each PyArrow S3 option to the equivalent Hadoop config key under ``fs.s3a``.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}

# Pickle Store by value in task closures, so executors don't need this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Store:
    """Adapts a directory for PyArrow, which doesn't support Hadoop's URI schemes or configuration.

    S3 uses the session's credentials, endpoint and region, with per-bucket settings taking
    precedence. Unset options, and all other file systems, fall back to the executor's environment.
    """

    uri: str
    options: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, folder: Location) -> Store:
        uri = folder.uri()
        parsed = urlsplit(uri)
        return cls(
            uri,
            _s3_options(spark, parsed.netloc) if parsed.scheme in _S3_SCHEMES else {},
        )

    @cached_property
    def system(self) -> FileSystem:
        """The PyArrow file system. Access it inside the task so each task creates one client."""
        parsed = urlsplit(self.uri)
        if parsed.scheme not in _S3_SCHEMES:
            return FileSystem.from_uri(self.uri)[0]
        if self.options.keys() & {"region", "endpoint_override"}:
            return S3FileSystem(**self.options)
        return S3FileSystem(**self.options, region=resolve_s3_region(parsed.netloc))

    def path(self, uri: str | None = None) -> str:
        """Convert ``uri`` (by default the store's directory) to the path ``system`` expects."""
        parsed = urlsplit(uri or self.uri)
        if parsed.scheme in _S3_SCHEMES:
            return parsed.netloc + unquote(parsed.path)
        return FileSystem.from_uri(uri or self.uri)[1]


def _s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    values = {
        option: conf.get(f"fs.s3a.bucket.{bucket}.{key}") or conf.get(f"fs.s3a.{key}")
        for option, key in _S3_SETTINGS.items()
    }
    return {option: value for option, value in values.items() if value}
