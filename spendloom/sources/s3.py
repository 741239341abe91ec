"""S3 access configured from the session's ``fs.s3a`` settings, so direct file I/O targets the same store as Spark."""

import datetime as dt
import hashlib
import hmac
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self
from urllib.parse import quote, unquote_plus, urlencode
from urllib.request import Request, urlopen
from xml.etree import ElementTree

from pyspark.sql import SparkSession

_DEFAULT_REGION = "us-east-1"
_TIMEOUT_SECONDS = 120
# Hadoop credential providers that use the same sources as PyArrow: static keys, environment variables or an IAM role.
_KNOWN_PROVIDERS = {
    "TemporaryAWSCredentialsProvider",
    "SimpleAWSCredentialsProvider",
    "EnvironmentVariableCredentialsProvider",
    "IAMInstanceCredentialsProvider",
    "DefaultCredentialsProvider",
    "DefaultAWSCredentialsProviderChain",
}


class StoreSettingsError(RuntimeError):
    """The session uses storage settings that direct file access does not support."""


def hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Look up a filesystem setting in the session config, ``spark-submit`` options or Hadoop config files."""
    session_value = spark.conf.get(key, None) or spark.conf.get(
        f"spark.hadoop.{key}", None
    )
    return (
        session_value or spark.sparkContext._jsc.hadoopConfiguration().get(key) or None
    )


@dataclass(frozen=True)
class Bucket:
    name: str
    host: str | None = None
    scheme: str = "https"
    region: str | None = None
    is_path_style: bool = False
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> Self:
        """Load the bucket's config, preferring per-bucket settings. Rejects unsupported credential providers."""

        def get_conf(key: str) -> str | None:
            return hadoop_setting(
                spark, f"fs.s3a.bucket.{name}.{key}"
            ) or hadoop_setting(spark, f"fs.s3a.{key}")

        providers = (
            (get_conf("aws.credentials.provider") or "").replace(",", " ").split()
        )
        unsupported = [
            provider
            for provider in providers
            if provider.rpartition(".")[2] not in _KNOWN_PROVIDERS
        ]
        keystore_conf = "security.credential.provider.path"
        if (
            unsupported
            or get_conf(keystore_conf)
            or hadoop_setting(spark, f"hadoop.{keystore_conf}")
        ):
            raise StoreSettingsError(
                f"the keys for {name} come from {', '.join(unsupported) or 'a key store'}; give them as "
                "fs.s3a.access.key and fs.s3a.secret.key, in the environment or through the machine's role"
            )
        scheme, _, host = (get_conf("endpoint") or "").rstrip("/").rpartition("://")
        return cls(
            name,
            host or None,
            scheme
            or (
                "http"
                if (get_conf("connection.ssl.enabled") or "").lower() == "false"
                else "https"
            ),
            get_conf("endpoint.region")
            or (
                _DEFAULT_REGION if host and not host.endswith("amazonaws.com") else None
            ),
            (get_conf("path.style.access") or "").lower() == "true",
            *map(get_conf, ("access.key", "secret.key", "session.token")),
        )

    def arrow_options(self) -> dict[str, Any]:
        """Return the keyword arguments for ``pyarrow.fs.S3FileSystem``."""
        return {
            "endpoint_override": self.host,
            "scheme": self.scheme,
            "region": self.region,
            "force_virtual_addressing": not self.is_path_style,
            "access_key": self.access_key,
            "secret_key": self.secret_key,
            "session_token": self.session_token,
        }

    def objects(
        self, prefix: str, after: str, opener: Callable = urlopen
    ) -> Iterator[tuple[str, dt.datetime, int]]:
        """Yield ``(key, modified_at, size)`` for objects with keys greater than ``after``, paginating in key order.

        PyArrow supports neither a start key nor paginated listings. Requires explicit access keys for the bucket.
        """
        query = {
            "list-type": "2",
            "encoding-type": "url",
            "prefix": prefix,
            "start-after": after,
        }
        while True:
            with opener(
                self.signed_request(query, dt.datetime.now(dt.UTC)),
                timeout=_TIMEOUT_SECONDS,
            ) as response:
                page = ElementTree.parse(response)
            for item in page.iterfind("{*}Contents"):
                key, modified_at, size = (
                    item.findtext("{*}" + tag)
                    for tag in ("Key", "LastModified", "Size")
                )
                yield unquote_plus(key), dt.datetime.fromisoformat(modified_at), int(
                    size
                )
            if page.findtext("{*}IsTruncated") != "true":
                return
            query["continuation-token"] = page.findtext("{*}NextContinuationToken")

    def signed_request(self, query: Mapping[str, str], now: dt.datetime) -> Request:
        """Build a bucket-level GET request signed with AWS Signature Version 4."""
        host = self.host or f"s3.{self.region}.amazonaws.com"
        host, path = (
            (host, f"/{self.name}")
            if self.is_path_style
            else (f"{self.name}.{host}", "/")
        )
        query_string = urlencode(sorted(query.items()), quote_via=quote)
        timestamp = f"{now:%Y%m%dT%H%M%SZ}"
        payload_hash = hashlib.sha256().hexdigest()
        headers = {
            "host": host,
            "x-amz-content-sha256": payload_hash,
            "x-amz-date": timestamp,
        }
        if self.session_token:
            headers["x-amz-security-token"] = self.session_token

        names = ";".join(headers)
        scope = f"{now:%Y%m%d}/{self.region}/s3/aws4_request"
        canonical = "\n".join(
            [
                "GET",
                path,
                query_string,
                *map(":".join, headers.items()),
                "",
                names,
                payload_hash,
            ]
        )
        message = "\n".join(
            [
                "AWS4-HMAC-SHA256",
                timestamp,
                scope,
                hashlib.sha256(canonical.encode()).hexdigest(),
            ]
        )
        hmac_inputs = [
            text.encode()
            for text in (f"AWS4{self.secret_key}", *scope.split("/"), message)
        ]
        signature = reduce(
            lambda key, data: hmac.digest(key, data, "sha256"), hmac_inputs
        ).hex()
        auth = f"AWS4-HMAC-SHA256 Credential={self.access_key}/{scope},SignedHeaders={names},Signature={signature}"
        return Request(
            f"{self.scheme}://{host}{path}?{query_string}",
            headers=headers | {"authorization": auth},
        )
