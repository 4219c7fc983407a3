"""Spark batch, streaming and machine learning jobs for electric vehicle telemetry."""

__version__ = "0.1.0"
