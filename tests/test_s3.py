"""Test S3 bucket access without a server. All hosts, buckets and keys are dummy values."""

import datetime as dt
import io
from contextlib import contextmanager
from functools import partialmethod
from urllib.parse import parse_qsl, quote_plus, urlsplit

import pytest

from spendloom.session import default_settings
from spendloom.sources.s3 import Bucket, StoreSettingsError
from spendloom.sources.storage import Folder
from spendloom.sources.tables import session_for_reading

SETTINGS = {
    "spark.hadoop.fs.s3a.endpoint": "http://store.invalid:9000",
    "spark.hadoop.fs.s3a.path.style.access": "true",
    "spark.hadoop.fs.s3a.access.key": "made-up-id",
    "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
    "fs.s3a.bucket.other.endpoint": "other.invalid",
}


def test_direct_file_access_uses_session_s3_config(spark):
    with default_settings(spark, SETTINGS):
        _, [options] = Folder("s3a://bucket/pages", spark)._files.__reduce__()
        other_bucket = Bucket.of(spark, "other")
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.invalid:9000",
    )
    assert (options["access_key"], options["secret_key"]) == (
        "made-up-id",
        "made-up-secret",
    )
    assert not options["force_virtual_addressing"]
    assert (other_bucket.scheme, other_bucket.host, other_bucket.access_key) == (
        "https",
        "other.invalid",
        "made-up-id",
    )
    assert "made-up" not in repr(other_bucket)


def test_page_reader_session_inherits_s3_config(spark):
    with default_settings(spark, SETTINGS):
        assert Bucket.of(
            session_for_reading(spark, "landed_files"), "other"
        ) == Bucket.of(spark, "other")


@pytest.mark.parametrize(
    "uri, setting",
    [
        ("s3a://bucket", "spark.hadoop.fs.s3a.aws.credentials.provider"),
        ("s3a://bucket", "spark.hadoop.hadoop.security.credential.provider.path"),
        ("gs://bucket", "spark.hadoop.fs.gs.auth.type"),
    ],
)
def test_unsupported_storage_settings_are_rejected(spark, uri, setting):
    with default_settings(spark, SETTINGS | {setting: "unusual"}), pytest.raises(
        StoreSettingsError
    ):
        Folder(uri, spark)


def test_request_signature_matches_aws_example():
    # This is the example secret key from the S3 documentation; it grants no access.
    credentials = {
        "access_key": "made-up-id",
        "secret_key": "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    }
    bucket = Bucket(
        "examplebucket", "s3.amazonaws.com", region="us-east-1", **credentials
    )
    request = bucket.signed_request(
        {"prefix": "J", "max-keys": "2"}, dt.datetime(2013, 5, 24)
    )
    assert (
        request.full_url
        == "https://examplebucket.s3.amazonaws.com/?max-keys=2&prefix=J"
    )
    signature = "34b48302e7b5fa45bde8084f4b7868a86f0a534bc59db6670ed5711ef69dc6f7"
    assert request.get_header("Authorization").endswith(f"Signature={signature}")


def test_key_range_listing_is_paginated(spark, monkeypatch):
    keys = [
        "pages/a",
        "pages/b",
        "pages/c é+",
        "pages/d/",
        "pages/d/e",
        "pages/f",
        "pages/g",
        "pages/h",
    ]
    served = []

    @contextmanager
    def fake_urlopen(request, timeout):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        remaining = [
            key
            for key in keys
            if key > query.get("continuation-token", query["start-after"])
        ]
        served.extend(remaining[:2])
        item = "<Contents><Key>{}</Key><LastModified>2025-03-01T12:00:00.000Z</LastModified><Size>2</Size></Contents>"
        yield io.StringIO(
            f'<ListBucketResult xmlns="urn:s3">{"".join(item.format(quote_plus(key)) for key in remaining[:2])}'
            f"<IsTruncated>{str(len(remaining) > 2).lower()}</IsTruncated>"
            f"<NextContinuationToken>{served[-1]}</NextContinuationToken></ListBucketResult>"
        )

    monkeypatch.setattr(
        Bucket, "objects", partialmethod(Bucket.objects, opener=fake_urlopen)
    )
    with default_settings(spark, SETTINGS):
        folder = Folder("s3a://bucket/pages", spark)
    assert [file.name for file in folder.files("b", "e")] == ["c é+", "d/e"]
    assert served == keys[2:6]
    assert len(folder.names()) == 7
