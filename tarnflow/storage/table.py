"""A file-based table, optionally partitioned, that can be read with plain Spark."""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tarnflow.errors import (
    UnsupportedFormatError,
    LayoutMismatchError,
    NoDataError,
    SchemaMismatchError,
)
from tarnflow.functions.columns import column, require_columns
from tarnflow.session import session_settings
from tarnflow.storage import files
from tarnflow.storage.folder_names import (
    FULL_VALUES,
    get_string_partition_columns,
    encode_partition_values,
    decode_partition_values,
)
from tarnflow.storage.listing import (
    partition_discovery_settings,
    list_files,
    discover_partition_columns,
)
from tarnflow.storage.manifest import Manifest
from tarnflow.storage.schemas import SchemaPolicy, conform_to_schema
from tarnflow.storage.staging import StagingArea

log = logging.getLogger(__name__)

# Controls how rows are distributed across tasks, and therefore across output files.
LayoutFn = Callable[[DataFrame], DataFrame]

# Lets a task that reads a few partitions keep a writer open for each one instead of sorting.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}

_METADATA_FILE = "_table.json"
_TABLE_NOT_FOUND_ERRORS = {
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "DELTA_PATH_DOES_NOT_EXIST",
    "DELTA_MISSING_DELTA_TABLE",
    "DELTA_TABLE_NOT_FOUND",
}
_TWO_COLUMN_SCHEMA = StructType().add("partition", "integer").add("value", "integer")
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_TASKS_PER_CORE = 4
_MIN_TASK_BYTES = 2 * 2**20
_TARGET_TASK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Table:
    """A path-based table in any installed Spark data source format.

    Directory names do not preserve the types or positions of partition columns, and an empty table
    has no files to infer a schema from, so each write saves the schema in a small metadata file.
    Without that file, the schema is inferred and partition values are read as strings.
    Delta tables track their own schema. Empty strings in partition columns are stored as null.

    A table supports one writer at a time. New rows are staged next to it, so a failed write leaves
    it unchanged. Only the final file swap is not atomic; if it is interrupted, the next writer
    completes it. Use `AtomicTable` when readers must never see that intermediate state, or when
    renames copy the data, as in object stores.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def schema(self) -> StructType | None:
        """Return the table's schema, or `None` if the table does not exist."""
        if not self._is_delta and (schema_json := self._description().get("schema")):
            return StructType.fromJson(schema_json)
        if files.is_empty(self.spark, self.path):
            return None
        self._require_plain()
        try:
            return self._load(self.path, None).schema
        except AnalysisException as error:
            if error.getCondition() in _TABLE_NOT_FOUND_ERRORS:
                return None
            raise

    def progress(self) -> dict:
        """Complete any interrupted write, then return the last write's recorded input progress."""
        self.finish_interrupted_write()
        return self._description().get("progress", {})

    def read(self) -> DataFrame:
        """Read the table. Filters on partition columns benefit from partition pruning."""
        return self._load(self.path, self._required_schema())

    def data_files(self) -> DataFrame:
        """List the table's data files in the `list_files` format, with their partition values."""
        partition_schema = (
            create_empty_dataframe(self.spark, self._required_schema())
            .select(*self.partition_by)
            .schema
        )
        if self.partition_by:
            self._require_same_layout()
        files_df = list_files(self.spark, self.path, partition_schema)
        if self._may_have_stand_ins(partition_schema):
            data_df = self._stored(self.path, partition_schema)
            return decode_partition_values(files_df, self.partition_by, data_df)
        return files_df

    def overwrite(
        self,
        rows: DataFrame,
        schema_policy: SchemaPolicy = SchemaPolicy.REPLACE,
        progress: dict | None = None,
    ) -> None:
        """Overwrite the entire table, including partitions that are absent from `rows`.

        `rows` may be read from this same table. Writes that violate `schema_policy` are rejected.
        """
        self.finish_interrupted_write()
        if schema_policy is not SchemaPolicy.REPLACE:
            rows = conform_to_schema(rows, self.schema(), schema_policy)
        if self._is_delta:
            option = (
                "overwriteSchema"
                if schema_policy is SchemaPolicy.REPLACE
                else "mergeSchema"
            )
            self.overwrite_in_place(rows, progress, **{option: "true"})
            return
        encoded_df = encode_partition_values(self._balanced(rows), self.partition_by)
        observation = Observation()
        metadata = self._describing(rows.schema, progress)
        if string_cols := get_string_partition_columns(rows.schema, self.partition_by):
            encoded_df = encoded_df.observe(
                observation, (count(FULL_VALUES) > 0).alias("stand_ins")
            )
        with self._staging.in_use() as staging_path:
            self._save_as_given(
                encoded_df, staging_path, "overwrite", partitionOverwriteMode="static"
            )
            metadata |= observation.get if string_cols else {}
            self._publish({"step": "clear", "description": metadata})

    def overwrite_in_place(
        self, rows: DataFrame, progress: dict | None = None, **options: str
    ) -> None:
        """Overwrite without staging. With a plain file format, a failure leaves the table empty."""
        rows = self._balanced(rows)
        self._save(
            rows, self.path, "overwrite", partitionOverwriteMode="static", **options
        )
        self._describe(self._describing(rows.schema, progress))

    def append(self, rows: DataFrame, arrange: LayoutFn | None = None) -> None:
        """Append rows and add any new columns to the schema, leaving existing files untouched."""
        self.finish_interrupted_write()
        rows = self._grow_schema(rows)
        options = {"mergeSchema": "true"} if self._is_delta else {}
        self._save((arrange or self._balanced)(rows), self.path, "append", **options)

    def append_stream(
        self, rows: DataFrame, start_query: Callable[[DataStreamWriter], StreamingQuery]
    ) -> StreamingQuery:
        """Append a stream with exactly-once semantics. It must be the table's only writer."""
        encoded_df = encode_partition_values(
            self._balanced(self._grow_schema(rows)), self.partition_by
        )
        writer = encoded_df.writeStream.format(self.format)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        with self._writing(rows):
            return start_query(writer.option("path", self.path))

    def finish_interrupted_write(self) -> None:
        """Complete any write that was interrupted after staging all of its rows."""
        self._require_plain()
        if pending_commit := self._staging.note():
            metadata = pending_commit["description"]
            write_config = {name: metadata[name] for name in ("partition_by", "format")}
            replace(self, **write_config)._complete(pending_commit)
            log.warning("Completed an interrupted write of %s", self.path)

    @property
    def _is_delta(self) -> bool:
        return self.format.lower() == "delta"

    @property
    def _staging(self) -> StagingArea:
        return StagingArea(self.spark, self.path)

    def _description(self) -> dict:
        saved_metadata = files.read_json(
            self.spark, files.child_path(self.path, _METADATA_FILE)
        )
        return self._staging.note().get("description") or saved_metadata or {}

    def _describing(self, schema: StructType, progress: dict | None = None) -> dict:
        return {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(self.partition_by),
            "format": self.format,
            "progress": progress or {},
        }

    def _describe(self, metadata: dict) -> None:
        files.write_json(
            self.spark, files.child_path(self.path, _METADATA_FILE), metadata
        )

    def _publish(self, pending_commit: dict, arrange: LayoutFn | None = None) -> None:
        """Commit the staged rows. Once `pending_commit` is recorded, a crash is recoverable."""
        self._staging.record(pending_commit)
        self._complete(pending_commit, arrange)

    def _complete(self, pending_commit: dict, arrange: LayoutFn | None = None) -> None:
        """Run the remaining commit steps. Each step is idempotent."""
        staging_path = self._staging.rows_path
        if pending_commit["step"] == "clear":
            self._overwrite_with_nothing(self.path)
            self._staging.record(pending_commit := pending_commit | {"step": "move"})
        if pending_commit["step"] == "move":
            files.move_contents(self.spark, staging_path, self.path)
        if pending_commit["step"] == "swap":
            for partition_dir in pending_commit["emptied"]:
                self._overwrite_with_nothing(files.child_path(self.path, partition_dir))
            schema = StructType.fromJson(pending_commit["description"]["schema"])
            if "first_files" in pending_commit:
                self._replace_by_files(pending_commit["first_files"], schema)
                self._staging.record(
                    pending_commit := pending_commit | {"step": "fill"}
                )
            else:
                staged_df = (arrange or self._balanced)(
                    self.spark.read.schema(schema).parquet(staging_path)
                )
                # Avoid adding a column to an externally written table unless surrogates need it.
                save = (
                    self._save if pending_commit["stand_ins"] else self._save_as_given
                )
                save(
                    staged_df, self.path, "overwrite", partitionOverwriteMode="dynamic"
                )
        if pending_commit["step"] == "fill":
            self._staging.move_files_except(set(pending_commit["first_files"]))
        self._describe(pending_commit["description"])
        self._staging.record({})

    def _replace_by_files(
        self, staged_files: Sequence[str], schema: StructType
    ) -> None:
        """Dynamically overwrite each partition with the rows from one of its staged files."""
        if not staged_files:
            return
        staging_path = self._staging.rows_path
        reader = self.spark.read.schema(schema).option("basePath", staging_path)
        with partition_discovery_settings(self.spark):
            staged_df = reader.parquet(
                *(files.child_path(staging_path, name) for name in staged_files)
            )
        with session_settings(self.spark, CONCURRENT_WRITER_SETTINGS):
            self._save_as_given(
                staged_df, self.path, "overwrite", partitionOverwriteMode="dynamic"
            )

    def _overwrite_with_nothing(self, path: str) -> None:
        """Truncate `path` by overwriting it with an empty DataFrame, without writing any files."""
        if not files.is_empty(self.spark, path):
            writer = create_empty_dataframe(
                self.spark, _TWO_COLUMN_SCHEMA
            ).write.partitionBy(_TWO_COLUMN_SCHEMA.names[0])
            writer.options(
                partitionOverwriteMode="static", **_NO_SUCCESS_MARKER_OPTIONS
            ).parquet(path, "overwrite")

    def _require_plain(self) -> None:
        if Manifest(self.spark, self.path).current():
            raise LayoutMismatchError(
                f"{self.path} holds an atomic table, not a plain one"
            )

    def _required_schema(self) -> StructType:
        schema = self.schema()
        if schema is None:
            raise NoDataError(f"there is no table at {self.path}")
        return schema

    def _require_same_layout(self) -> None:
        partition_cols = self._description().get("partition_by")
        if partition_cols is None:
            partition_cols = discover_partition_columns(self.spark, self.path)
        if partition_cols != list(self.partition_by):
            raise SchemaMismatchError(
                f"the table at {self.path} is partitioned by {partition_cols}"
            )

    def _grow_schema(self, rows: DataFrame) -> DataFrame:
        """Evolve and save the schema before a partial write, so no stored column is ever hidden."""
        require_columns(rows, self.partition_by)
        if existing_schema := self.schema():
            self._require_same_layout()
        rows = conform_to_schema(rows, existing_schema, SchemaPolicy.GROW)
        if (
            existing_schema
            and len(rows.schema) > len(existing_schema)
            and self.format == "parquet"
        ):
            summary_path = files.child_path(self.path, "_common_metadata")
            files.write_bytes(
                self.spark, summary_path, _build_parquet_summary(rows.schema)
            )
        self._describe(self._describing(rows.schema))
        return rows

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split skewed partitions across tasks."""
        require_columns(rows, self.partition_by)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _save(self, rows: DataFrame, path: str, mode: str, **options: str) -> None:
        self._save_as_given(
            encode_partition_values(rows, self.partition_by), path, mode, **options
        )

    def _save_as_given(
        self, rows: DataFrame, path: str, mode: str, **options: str
    ) -> None:
        with self._writing(rows):
            rows.write.partitionBy(*self.partition_by).save(
                path, self.format, mode, **options
            )

    @contextmanager
    def _writing(self, rows: DataFrame) -> Iterator[None]:
        settings = _get_parallel_write_settings(rows) if self.partition_by else {}
        with self._format_installed(), session_settings(rows.sparkSession, settings):
            yield

    def _may_have_stand_ins(self, schema: StructType) -> bool:
        """Return true if a partition column is a string, unless metadata rules out surrogates."""
        has_string_cols = bool(get_string_partition_columns(schema, self.partition_by))
        return has_string_cols and self._description().get("stand_ins", True)

    def _load(self, path: str, schema: StructType | None, **options: str) -> DataFrame:
        return decode_partition_values(
            self._stored(path, schema, **options), self.partition_by
        )

    def _stored(
        self, path: str, schema: StructType | None, **options: str
    ) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**options)
        with self._format_installed(), partition_discovery_settings(self.spark):
            if schema is None or self._is_delta:
                return reader.load(path, mergeSchema=True)
            if self._may_have_stand_ins(schema):
                schema = StructType(list(schema)).add(FULL_VALUES, "string")
            return reader.load(path, schema=schema).select(*map(column, schema.names))

    @contextmanager
    def _format_installed(self) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            if re.search("Failed to find (the )?data source", str(error)):
                message = (
                    f"the table format '{self.format}' is not on Spark's class path"
                )
                raise UnsupportedFormatError(message) from error
            raise


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).where(lit(False)).select(*null_cols)


def _get_parallel_write_settings(rows: DataFrame) -> dict[str, object]:
    """Return AQE settings that keep all cores busy even during a small partitioned write.

    Per-file overhead dominates such writes, so small tasks are not coalesced. If there is too
    little data for several full-size tasks per core, skewed partitions are split more finely.
    """
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1024}
    if not rows.isStreaming:
        estimated_bytes = int(
            str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        num_tasks = _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        bytes_per_task = max(estimated_bytes // num_tasks, _MIN_TASK_BYTES)
        if bytes_per_task < _TARGET_TASK_BYTES:
            settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = bytes_per_task
    return settings


def _build_parquet_summary(schema: StructType) -> bytes:
    """Build a footer-only Parquet summary. Plain readers prefer its schema to any data file's."""
    schema = schema.toNullable()
    spark_metadata = {"org.apache.spark.sql.parquet.row.metadata": schema.json()}
    sink = pa.BufferOutputStream()
    pq.ParquetWriter(
        sink, to_arrow_schema(schema).with_metadata(spark_metadata)
    ).close()
    return sink.getvalue().to_pybytes()
