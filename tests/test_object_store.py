"""Test S3-compatible object store settings and the customer job on `s3a://` paths.

The endpoint and credentials are dummy values.
"""

import pytest

from tarnflow.plans import publishing
from tarnflow.storage.object_store import ObjectStore
from tests.support import assert_matches_sql, data_dir, data_files

STORE = ObjectStore(
    "http://store.invalid:9000", "made-up-key", "made-up-secret", tls=False
)


@pytest.fixture
def bucket(spark, tmp_path):
    """Mount a local directory as `s3a://test-lake`, so no S3A connector or server is needed."""
    mount_conf = {
        "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        "fs.viewfs.mounttable.test-lake.linkFallback": tmp_path.as_uri(),
        "mapreduce.outputcommitter.factory.scheme.s3a": "",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_conf = {name: hadoop_conf.get(name, "") for name in mount_conf}
    for name, value in mount_conf.items():
        hadoop_conf.set(name, value)
    yield "test-lake"
    for name, value in original_conf.items():
        hadoop_conf.set(name, value)


def test_hadoop_settings_include_endpoint_credentials_path_style_and_tls():
    assert STORE.hadoop_settings() == {
        "fs.s3a.endpoint": "http://store.invalid:9000",
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }


def test_credentials_are_optional_paired_and_hidden_from_repr():
    assert not any(
        "key" in name for name in ObjectStore("store.invalid").hadoop_settings()
    )
    assert "made-up" not in repr(STORE)
    with pytest.raises(ValueError):
        ObjectStore("store.invalid", access_key="made-up-key")


def test_store_loads_from_environment_variables():
    environment = {
        "AWS_ENDPOINT_URL": "http://store.invalid:9000",
        "AWS_ACCESS_KEY_ID": "made-up-key",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    assert ObjectStore.from_environment(environment) == STORE
    assert ObjectStore.from_environment({}) is None


@pytest.mark.parametrize("half", [{"store": STORE}, {"bucket": "test-lake"}])
def test_partial_store_config_raises(spark, half):
    with pytest.raises(ValueError, match="both"):
        publishing.object_store_etl(spark, data_dir("sf0.001"), **half)


def test_etl_reads_from_and_writes_to_bucket(spark, tmp_path, bucket):
    input_dir = data_dir("sf0.001")
    statistics = publishing.object_store_etl(spark, input_dir, STORE, bucket)
    expected_sql = (
        f"SELECT * REPLACE ('s3a' AS storage) FROM ({publishing.OBJECT_STORE_ETL_SQL})"
    )
    assert_matches_sql(statistics, input_dir, expected_sql)
    assert all(path.startswith("s3a://test-lake/") for path in statistics.inputFiles())
    written_datasets = {name.split("/")[2] for name in data_files(tmp_path)}
    assert written_datasets == {
        "customers.csv",
        "customers_processed",
        "city_statistics",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    assert hadoop_conf.get("fs.s3a.bucket.test-lake.endpoint") == STORE.endpoint
