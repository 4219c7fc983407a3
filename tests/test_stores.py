"""Tests for the filesystem clients and paths that tasks use. No remote store is contacted."""

from __future__ import annotations

from unittest.mock import Mock

from voltrail.sources.files import Location
from voltrail.sources.stores import Store


def test_local_store_handles_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "a folder é 100%"
    folder.mkdir()
    (folder / "file").write_bytes(b"content")
    store = Store.of(spark, Location(spark, str(folder)))
    assert store.system.open_input_file(f"{store.path()}/file").read() == b"content"


def test_s3_store_uses_session_config_with_per_bucket_overrides(spark):
    session = spark.newSession()
    # The credentials and endpoint are dummy values.
    settings = {
        "access.key": "general-id",
        "secret.key": "general-secret",
        "endpoint": "https://store.example",
        "endpoint.region": "eu-west-1",
        "bucket.lake.endpoint.region": "ap-south-1",
        "bucket.other.access.key": "other-id",
    }
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    store = Store.of(session, Mock(uri=lambda: "s3a://lake/raw%20zone"))

    assert store.options == {
        "access_key": "general-id",
        "secret_key": "general-secret",
        "endpoint_override": "https://store.example",
        "region": "ap-south-1",
    }
    assert (store.system.type_name, store.system.region) == ("s3", "ap-south-1")
    assert store.path() == "lake/raw zone"
    assert store.path("s3a://lake/raw%20zone/day=1/part") == "lake/raw zone/day=1/part"
    assert "secret" not in repr(store)
