"""Read, replace, merge and rewrite selected table partitions without affecting the others."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if, struct, to_json

from tarnflow.errors import UnsupportedFormatError
from tarnflow.session import session_settings
from tarnflow.storage import files
from tarnflow.storage.folder_names import (
    partition_dir_name,
    needs_surrogate,
    get_string_partition_columns,
)
from tarnflow.storage.listing import list_files
from tarnflow.storage.schemas import SchemaPolicy, conform_to_schema
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.storage.table import (
    CONCURRENT_WRITER_SETTINGS,
    LayoutFn,
    Table,
    create_empty_dataframe,
)

log = logging.getLogger(__name__)

# Takes the existing rows of the affected partitions and their updates; returns the merged rows.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_RETIREMENT = "retirement"


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table in a plain file format with Hive-style partition directories."""

    def __post_init__(self) -> None:
        if self._is_delta:
            raise UnsupportedFormatError(
                "use Delta's own commands to change part of a Delta table"
            )
        if not self.partition_by:
            raise ValueError("a partitioned table needs at least one partition column")

    @property
    def retired(self) -> Self:
        """The archive of partitions removed by `replace_partitions`. Safe to delete at any time."""
        path = files.child_path(
            files.hidden_sibling_path(self.spark, self.path, "retired"), "rows"
        )
        return replace(self, path=path, partition_by=(_RETIREMENT, *self.partition_by))

    def partition_key(self) -> Column:
        """Return a JSON string column that identifies the partition of a row or listed file."""
        return to_json(struct(*self.partition_by))

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct partition keys of `df` in a `key` column."""
        return (
            df.select(*self.partition_by)
            .distinct()
            .select(self.partition_key().alias("key"))
        )

    def read_partition(self, **partition_values: object) -> DataFrame:
        """Read a single partition without listing or opening any other."""
        if set(partition_values) != set(self.partition_by):
            raise ValueError(f"give a value for each of {list(self.partition_by)}")
        schema = self._required_schema()
        dir_names = [
            partition_dir_name(name, partition_values[name])
            for name in self.partition_by
        ]
        partition_path = files.child_path(self.path, *dir_names)
        if not files.exists(self.spark, partition_path):
            return create_empty_dataframe(self.spark, schema)
        return self._load(partition_path, schema, basePath=self.path)

    def read_partitions(self, keys: Sequence[str]) -> DataFrame:
        """Read the partitions with the given `partition_key` values."""
        return self.read().filter(self.partition_key().isin(list(keys)))

    def replace_partitions(self, df: DataFrame, partition_filter: Column) -> None:
        """Replace only the partitions that match `partition_filter` with `df`.

        `df` must satisfy the filter and must not be read from this table. Matching partitions with
        no rows in `df` are moved to `retired`. Retrying an interrupted call completes it.
        """
        self.finish_interrupted_write()
        df = self._balanced(self._grow_schema(df))
        files_by_partition = (
            self.data_files().filter(partition_filter).groupBy(*self.partition_by)
        )
        with temporary_results(self.spark):
            sample_files = materialize(
                files_by_partition.agg(F.min("path").alias("path")).select("path")
            )
            self._save(df, self.path, "overwrite", partitionOverwriteMode="dynamic")
            if sample_files.row_count:
                # Dynamic overwrite skips partitions with no new rows, so their old files remain.
                self._retire(
                    list_files(self.spark, self.path).join(sample_files.rows, "path")
                )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFn,
        progress: dict | None = None,
        keys: Sequence[str] | None = None,
    ) -> None:
        """Merge a batch into the affected partitions and record its `progress`.

        Only the affected partitions are read, once each, so a batch that touches every partition
        rewrites the table. Their keys are collected to the driver, so partition by day or bucket.
        `updates_df` is read more than once, so materialize it first. It must be a valid table on
        its own. If `keys_of(updates_df)` has already been collected, pass the values as `keys`.
        """
        self.finish_interrupted_write()
        schema = self.schema()
        if schema is None:
            self.overwrite(updates_df, progress=progress)
            return
        updates_df = conform_to_schema(updates_df, schema, SchemaPolicy.FIXED)
        if keys is None:
            keys = [row.key for row in self.keys_of(updates_df).collect()]
        self.rewrite_partitions(
            keys,
            lambda existing_df: merge_fn(existing_df, updates_df),
            progress=progress,
        )

    def rewrite_partitions(
        self,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        arrange: LayoutFn | None = None,
        progress: dict | None = None,
        shuffled: bool = True,
    ) -> None:
        """Rewrite the partitions with the given `partition_key` values, applying `transform`.

        Spark overwrites a partition by deleting it and then moving the new files in. A crash in
        between would lose the input needed for a retry, so the new rows are staged first.
        If no new `progress` is given, the recorded progress is kept.

        The rows are staged as files in their final layout. Spark overwrites each partition with a
        copy of its smallest staged file, and the rest are moved in. All rows are written a second
        time only with `arrange`, a non-Parquet format, or string partition columns, which may need
        surrogates. If `transform` keeps rows in the tasks that read them, pass `shuffled=False` to
        skip rebalancing by partition before the files are staged.
        """
        saved_progress = self.progress()
        metadata = self._describing(self._required_schema(), progress or saved_progress)
        if not keys and progress is None:
            return
        self._require_same_layout()
        df = transform(self.read_partitions(keys))
        observation = Observation()
        string_cols = get_string_partition_columns(df.schema, self.partition_by)
        stage_final_files = self.format == "parquet" and not (arrange or string_cols)
        if stage_final_files and shuffled:
            df = self._balanced(df)
        written_partitions = collect_set(struct(*self.partition_by))
        observed_df = df.observe(
            observation,
            F.transform(written_partitions, lambda values: to_json(values)).alias(
                "keys"
            ),
            count_if(needs_surrogate(df.schema, self.partition_by)).alias("stand_ins"),
        )
        with self._staging.in_use() as staging_path:
            pending_commit = {"step": "swap", "description": metadata}
            if stage_final_files:
                with session_settings(
                    self.spark, {} if shuffled else CONCURRENT_WRITER_SETTINGS
                ):
                    self._stage_files(observed_df, staging_path)
                pending_commit["first_files"] = self._staging.smallest_files()
            else:
                observed_df.write.parquet(staging_path, "overwrite")
                pending_commit["stand_ins"] = observation.get["stand_ins"] > 0
            pending_commit["emptied"] = self._folders(
                set(keys) - set(observation.get["keys"])
            )
            self._publish(pending_commit, arrange)

    def _stage_files(self, df: DataFrame, staging_path: str) -> None:
        """Stage `df` in the table's partition layout, overwriting leftovers from a failed write."""
        writer = df.write.partitionBy(*self.partition_by).options(
            partitionOverwriteMode="static"
        )
        with self._writing(df):
            writer.parquet(staging_path, "overwrite")

    def _folders(self, keys: set[str]) -> list[str]:
        """Return the directories of the given partitions, relative to the table root."""
        if not keys:
            return []
        files_df = self.data_files().filter(self.partition_key().isin(list(keys)))
        sample_files_df = files_df.groupBy(*self.partition_by).agg(
            F.min("path").alias("path")
        )
        return [self._folder_of(row.path) for row in sample_files_df.collect()]

    def _folder_of(self, file_path: str) -> str:
        return "/".join(file_path.split("/")[-1 - len(self.partition_by) : -1])

    def _retire(self, sample_files_df: DataFrame) -> None:
        archive_path = files.child_path(
            self.retired.path, f"{_RETIREMENT}={uuid.uuid4().hex}"
        )
        for row in sample_files_df.select("path").repartition(1).toLocalIterator():
            partition_dir = self._folder_of(row.path)
            files.move(
                self.spark,
                files.child_path(self.path, partition_dir),
                files.child_path(archive_path, partition_dir),
            )
            log.info(
                "%s has no rows any more; its old ones are in %s",
                partition_dir,
                archive_path,
            )
