"""In-place maintenance of partitioned tables: statistics, compaction and customer erasure."""

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, shiftright, xxhash64

from tarnflow.errors import NoDataError, TableMaintenanceError
from tarnflow.functions.columns import column
from tarnflow.operators.joins import is_broadcastable, join_lookup, null_safe_join
from tarnflow.session import session_settings
from tarnflow.storage import files
from tarnflow.storage.partitioned import PartitionedTable
from tarnflow.storage.scratch import Materialized, materialize, temporary_results
from tarnflow.storage.staging import StagingArea

TARGET_FILE_BYTES = 64 * 2**20

# Maximum partitions rewritten per batch. Limits the number of keys collected to the driver.
_PARTITIONS_PER_STEP = 5000
# Compaction moves adjacent rows in chunks of 2^8 to preserve the compression ratio.
_RUN_BITS = 8
# Spark's staging directories. A killed write leaves rows there that stay on disk but are not read.
_STAGING_FOLDERS = "{_temporary,.spark-staging-*}"


def get_partition_sizes(
    table: PartitionedTable, files_df: DataFrame | None = None
) -> DataFrame:
    """Return `file_count` and `total_bytes` per partition, using only the file listing."""
    files_df = table.data_files() if files_df is None else files_df
    return files_df.groupBy(*table.partition_by).agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )


def get_partition_statistics(
    table: PartitionedTable, files_df: DataFrame | None = None
) -> DataFrame:
    """Return `row_count`, `file_count` and `total_bytes` for each non-empty partition."""
    row_counts_df = (
        table.read().groupBy(*table.partition_by).agg(count("*").alias("row_count"))
    )
    return null_safe_join(
        row_counts_df, get_partition_sizes(table, files_df), table.partition_by
    )


def compact(table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact partitions whose average file size is less than half of `target_bytes`.

    Large partitions are rewritten with one task per output file. Small files can shrink
    significantly when merged, so sizes are rechecked until no partition has too many files.
    """
    table.finish_interrupted_write()
    previous_entries = None
    while True:
        with temporary_results(table.spark):
            plan = materialize(_plan_compaction(table, target_bytes))
            if not plan.row_count:
                return
            plan_entries = set(
                plan.rows.select(
                    table.partition_key(), "_old_files", "_files"
                ).collect()
            )
            if plan_entries == previous_entries:
                raise TableMaintenanceError(
                    f"rewriting does not reduce the files of {table.path}"
                )
            previous_entries = plan_entries
            partition_keys, _, file_counts = zip(*plan_entries)
            repartition_fn = partial(
                _pack, table=table, plan=plan, file_count=sum(file_counts)
            )
            with session_settings(
                table.spark, {"spark.sql.files.maxRecordsPerFile": 0}
            ):
                table.rewrite_partitions(partition_keys, arrange=repartition_fn)


def erase_customers(table: PartitionedTable, ids: DataFrame) -> int:
    """Delete all rows whose `id` is in `ids` and return the number of partitions rewritten.

    Affected partitions, including retired ones, are found by scanning only the id column. Other
    partitions are untouched. Files left by killed writes may also contain matching rows. This job
    does not own those files, so it finishes its deletes and then raises `TableMaintenanceError`
    with their paths.
    """
    table.finish_interrupted_write()
    if (schema := table.schema()) is None:
        raise NoDataError(f"there is no table at {table.path}")
    id_type = schema["id"].dataType
    with temporary_results(table.spark):
        ids_to_erase = materialize(
            ids.select(col("id").try_cast(id_type)).dropna().distinct()
        )
        num_rewritten = sum(
            _erase_from_partitions(target, ids_to_erase)
            for target in (table, table.retired)
        )
        if stale_paths := _find_stale_paths(table, ids_to_erase):
            raise TableMaintenanceError(
                f"erased ids may remain in what failed writes left: {stale_paths}"
            )
    return num_rewritten


def _find_stale_paths(table: PartitionedTable, ids_to_erase: Materialized) -> list[str]:
    """List leftover staging paths, except fully staged data verified to contain none of the ids."""
    spark = table.spark
    staging_path = StagingArea(table.spark, table.path).rows_path
    candidate_paths = [
        *files.glob_paths(spark, files.child_path(table.path, _STAGING_FOLDERS)),
        staging_path,
    ]
    if files.exists(spark, files.child_path(staging_path, "_SUCCESS")):
        is_empty = not any(files.iter_part_files(spark, staging_path))
        if (
            is_empty
            or join_lookup(
                spark.read.parquet(staging_path), ids_to_erase, ["id"], "semi"
            ).isEmpty()
        ):
            candidate_paths.remove(staging_path)
    return [path for path in candidate_paths if not files.is_empty(spark, path)]


def _erase_from_partitions(table: PartitionedTable, ids_to_erase: Materialized) -> int:
    table.finish_interrupted_write()
    if table.schema() is None:
        return 0
    affected_keys_df = materialize(
        table.keys_of(join_lookup(table.read(), ids_to_erase, ["id"], "semi"))
    ).rows
    exclude_ids = partial(join_lookup, lookup=ids_to_erase, keys=["id"], how="anti")
    num_rewritten = 0
    for keys in batched(
        (row.key for row in affected_keys_df.toLocalIterator()), _PARTITIONS_PER_STEP
    ):
        table.rewrite_partitions(
            keys, exclude_ids, shuffled=not is_broadcastable(ids_to_erase)
        )
        num_rewritten += len(keys)
    return num_rewritten


def _plan_compaction(table: PartitionedTable, target_bytes: int) -> DataFrame:
    """Plan the output file count and first file index for a batch of fragmented partitions."""
    size_ratio = col("total_bytes") / target_bytes
    cumulative_files = F.sum("_files").over(Window.orderBy(*table.partition_by))
    return (
        get_partition_sizes(table)
        .filter(col("file_count") > 1 + 2 * size_ratio)
        .orderBy(*table.partition_by)
        .limit(_PARTITIONS_PER_STEP)
        .withColumns({"_old_files": col("file_count"), "_files": ceil(size_ratio)})
        .drop("file_count", "total_bytes")
        .withColumn("_first_file", cumulative_files - col("_files"))
    )


def _pack(
    rows: DataFrame, table: PartitionedTable, plan: Materialized, file_count: int
) -> DataFrame:
    """Repartition to one task per output file, hashing row positions for deterministic retries."""
    chunk_hash = xxhash64(
        "_metadata.file_name", shiftright("_metadata.row_index", _RUN_BITS)
    )
    planned_df = join_lookup(
        rows.withColumn("_run", chunk_hash), plan, table.partition_by, "inner"
    )
    file_index = (col("_first_file") + pmod("_run", "_files")).cast("int")
    return planned_df.repartitionById(file_count, file_index).select(
        *map(column, rows.columns)
    )
