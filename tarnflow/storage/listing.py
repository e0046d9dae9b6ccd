"""File listings as DataFrames."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tarnflow.functions.columns import column
from tarnflow.session import session_settings

_MIN_LISTING_TASKS = 16


def partition_discovery_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the session settings for partition discovery.

    Listing uses one task per core rather than one per directory. Partition type inference is
    disabled, so a city named `0412` is not read back as the number 412.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        },
    )


def discover_partition_columns(spark: SparkSession, root: str) -> list[str]:
    """Infer the partition columns from the directories under `root`, outermost first."""
    with partition_discovery_settings(spark):
        columns = spark.read.load(root, "binaryFile").columns
    return columns[columns.index("content") + 1 :]


def list_files(
    spark: SparkSession, root: str, partition_schema: StructType | None = None
) -> DataFrame:
    """Recursively list the `path`, `size_bytes` and `modified_at` of data files under `root`.

    Markers, logs, checksums and empty files are excluded, and no file is opened. If
    `partition_schema` is given, its columns are added with values parsed from the directory names.
    """
    with partition_discovery_settings(spark):
        files_df = spark.read.load(
            root, "binaryFile", recursiveFileLookup=not partition_schema
        )
    # Partition columns cannot be discovered when there are no files, so fall back to null.
    partition_cols = [
        (column(field.name) if field.name in files_df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in partition_schema or ()
    ]
    return files_df.select(
        "path",
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
        *partition_cols,
    )
