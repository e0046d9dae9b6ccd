"""Working space in the folder that the cluster shares, named by `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor and lets later steps read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tarnflow.errors import StorageUnavailableError
from tarnflow.functions.columns import column
from tarnflow.storage import files

_BYTES_PER_FIELD = 8

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame, with size metrics collected during the write.

    A task that ran twice may be counted twice, so the metrics are upper bounds. Zero is exact.
    """

    rows: DataFrame
    row_count: int
    memory_bytes: int


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory. If unset, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StorageUnavailableError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory in this application's scratch space."""
    app_dir = f"tarnflow-{spark.sparkContext.applicationId}"
    path = files.child_path(shared_root(spark), app_dir, f"{label}-{uuid.uuid4().hex}")
    files.make_folder(spark, path)
    return path


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory, deleted on success and kept for recovery on failure."""
    path = create_scratch_dir(spark, label)
    yield path
    fs, hadoop_path = files.locate(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results materialized inside the block when it exits successfully.

    Write or collect any results inside the block, as its DataFrames may be unusable afterwards.
    """
    with working_folder(spark, "temporary") as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(rows: DataFrame, parent_dir: str | None = None) -> Materialized:
    """Write `rows` once to a new directory, under `parent_dir` if given, and read them back."""
    spark = rows.sparkSession
    scratch_dir = (
        parent_dir or _temporary_folder.get() or create_scratch_dir(spark, "rows")
    )
    path = files.child_path(scratch_dir, uuid.uuid4().hex)
    observation = Observation()
    rows.observe(
        observation,
        count("*").alias("rows"),
        F.sum(_estimate_row_bytes(rows.schema)).alias("bytes"),
    ).write.parquet(path)
    metrics = observation.get
    return Materialized(
        spark.read.schema(rows.schema).parquet(path),
        metrics["rows"],
        metrics["bytes"] or 0,
    )


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tarnflow-", ignore_cleanup_errors=True)


def _estimate_row_bytes(schema: StructType) -> Column:
    size = lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(column(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(column(field.name).cast("string")))
    return size
