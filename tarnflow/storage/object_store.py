"""Access an S3-compatible object store through Hadoop's S3A connector.

Once a store is attached, every reader and writer in this library accepts `s3a://` paths. The
connector (`hadoop-aws`) must be on Spark's classpath.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Object store endpoint and credentials. Without keys, S3A uses its own credential chain."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True
    tls: bool = True

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> Self | None:
        """Build from the standard AWS environment variables; return `None` if no endpoint is set."""
        endpoint = environment.get("AWS_ENDPOINT_URL")
        if not endpoint:
            return None
        return cls(
            endpoint,
            environment.get("AWS_ACCESS_KEY_ID"),
            environment.get("AWS_SECRET_ACCESS_KEY"),
            tls=not endpoint.startswith("http://"),
        )

    def hadoop_settings(self, bucket: str | None = None) -> dict[str, str]:
        """Return the S3A settings, scoped to `bucket` if one is given."""
        prefix = f"fs.s3a.bucket.{bucket}." if bucket else "fs.s3a."
        settings = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(self.tls).lower(),
        }
        return {
            prefix + name: value
            for name, value in settings.items()
            if value is not None
        }

    def attach(self, spark: SparkSession, bucket: str | None = None) -> None:
        """Configure a running session to use this store. Call before first accessing the bucket."""
        hadoop_conf = spark._jsc.hadoopConfiguration()
        for name, value in self.hadoop_settings(bucket).items():
            hadoop_conf.set(name, value)
