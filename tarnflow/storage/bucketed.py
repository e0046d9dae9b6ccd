"""A plain Parquet table hash-partitioned by `id` to support merges on that key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tarnflow.storage.partitioned import MergeFn, PartitionedTable
from tarnflow.storage.table import Table

# The partition column name ends with the bucket count, so the layout is self-describing.
_BUCKET_PREFIX = "id_hash_mod_"


@dataclass(frozen=True)
class BucketedRows:
    """A DataFrame and the partition keys of the buckets its rows hash to."""

    rows: DataFrame
    keys: list[str]


@dataclass(frozen=True)
class BucketedTable:
    """A hash-partitioned table where a merge touches only the buckets for the batch's IDs.

    `buckets` applies when the table is created or overwritten, and defaults to the session's
    shuffle partition count. Choose it so that each bucket holds a few hundred megabytes.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def progress(self) -> dict:
        """Return the input progress metadata recorded by the last write."""
        return self._stored().progress()

    def read(self) -> DataFrame:
        """Read all rows, dropping the bucket column."""
        table = self._stored()
        return table.read().drop(*table.partition_by)

    def locate(self, df: DataFrame) -> BucketedRows:
        """Collect a batch's bucket keys once so that reads and merges can reuse them."""
        table = self._stored()
        return BucketedRows(
            df,
            [
                row.key
                for row in table.keys_of(_with_bucket_column(df, table)).collect()
            ],
        )

    def read_buckets_of(self, ids: DataFrame | BucketedRows) -> DataFrame:
        """Read all rows in the buckets that the given `id` values hash to."""
        table = self._stored()
        bucketed_ids = ids if isinstance(ids, BucketedRows) else self.locate(ids)
        return table.read_partitions(bucketed_ids.keys).drop(*table.partition_by)

    def overwrite(self, df: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the entire table."""
        table = self._new()
        table.overwrite(_with_bucket_column(df, table), progress=progress)

    def merge(
        self,
        updates: DataFrame | BucketedRows,
        merge_fn: MergeFn,
        progress: dict | None = None,
    ) -> None:
        """Merge a materialized batch into the table. See `PartitionedTable.merge`."""
        table = self._stored()
        if isinstance(updates, BucketedRows):
            table.merge(
                _with_bucket_column(updates.rows, table),
                merge_fn,
                progress,
                updates.keys,
            )
        else:
            table.merge(_with_bucket_column(updates, table), merge_fn, progress)

    def _new(self) -> PartitionedTable:
        num_buckets = self.buckets or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return PartitionedTable(
            self.spark, self.path, [f"{_BUCKET_PREFIX}{num_buckets}"]
        )

    def _stored(self) -> PartitionedTable:
        schema = Table(self.spark, self.path).schema() or ()
        bucket_cols = [
            field.name for field in schema if field.name.startswith(_BUCKET_PREFIX)
        ]
        return (
            PartitionedTable(self.spark, self.path, bucket_cols)
            if bucket_cols
            else self._new()
        )


def _with_bucket_column(df: DataFrame, table: PartitionedTable) -> DataFrame:
    (bucket_col,) = table.partition_by
    num_buckets = int(bucket_col.removeprefix(_BUCKET_PREFIX))
    return df.withColumn(bucket_col, pmod(xxhash64("id"), lit(num_buckets)))
