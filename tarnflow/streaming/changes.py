"""Streaming jobs for the CDC feed, which contains duplicate and late-arriving events."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from tarnflow.jobs.customer_book import CurrentCustomerTable
from tarnflow.operators.changes import CHANGE_ORDER, band_alerts, get_salary_band_events
from tarnflow.operators.latest import get_latest_rows
from tarnflow.session import session_settings
from tarnflow.storage import files
from tarnflow.storage.bucketed import BucketedTable
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.storage.table import Table
from tarnflow.streaming.runtime import MicroBatch, BatchLog, StreamConfig

# Keep state on executor disks instead of the heap, and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class CustomerUpsertStream:
    """Merges change events into a new or existing current-customer table at `path`."""

    spark: SparkSession
    path: str
    buckets: int | None = None

    def start(self, changes_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream. Merges are idempotent, so retried batches need no special handling."""
        table = CurrentCustomerTable(self.spark, self.path, self.buckets)
        return config.for_each_batch(
            changes_df, lambda batch_df, _: table.apply(batch_df)
        )

    def read(self) -> DataFrame:
        """Return the current customer records."""
        return CurrentCustomerTable(self.spark, self.path).read()


@dataclass(frozen=True)
class ChangeLogStream:
    """Deduplicates changes by `change_id`, logging each in the batch where it first appears.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires. The state is
    split into `state_partitions` partitions (default: the session's shuffle partition count).
    Spark does not allow that number to change once the stream has first started.
    """

    spark: SparkSession
    path: str
    state_partitions: int | None = None

    def start(self, changes_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream."""

        # Deduplicate each Arrow batch first. Streaming deduplication has no map-side step, so a
        # heavily duplicated ID would otherwise overload a single task.
        @arrow_udf("boolean")
        def is_first_occurrence(ids: pa.Array) -> pa.Array:
            is_first = np.zeros(len(ids), bool)
            # Dictionary-encode: NumPy casts arrays with nulls to float, which rounds large IDs.
            codes = ids.dictionary_encode(null_encoding="encode").indices
            is_first[np.unique(codes, return_index=True)[1]] = True
            return pa.array(is_first)

        prefiltered_df = changes_df.filter(
            is_first_occurrence.asNondeterministic()("change_id")
        )
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            table = Table(self.spark, self.path)
            return table.append_stream(
                prefiltered_df.dropDuplicates(["change_id"]), config.start
            )

    def read(self) -> DataFrame:
        """Return the deduplicated change log."""
        return Table(self.spark, self.path).read()


@dataclass(frozen=True)
class BandAlertStream:
    """Emits an alert when a customer's salary band changes, in the same batch as the change.

    Changes must arrive in `received_at` order. Each customer's latest state is stored in a table
    instead of per-key streaming state, so that a hot key's changes are distributed across tasks.
    That table has `buckets` partitions; see `BucketedTable`.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def start(self, changes_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream."""
        return config.for_each_batch(get_salary_band_events(changes_df), self._advance)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    @property
    def _alerts(self) -> BatchLog:
        return BatchLog(self.spark, files.child_path(self.path, "alerts"))

    def _advance(self, events_df: DataFrame, batch: MicroBatch) -> None:
        state = BucketedTable(
            self.spark, files.child_path(self.path, "positions"), self.buckets
        )
        progress = state.progress()
        if batch.is_in(progress):
            return
        with temporary_results(self.spark):
            latest_df = materialize(
                get_latest_rows(events_df, ["id"], CHANGE_ORDER)
            ).rows
            prev_df = events_df.limit(0)
            if progress:
                prev_df = state.read_buckets_of(latest_df).join(
                    latest_df.select("id"), "id", "semi"
                )
            # Write alerts before updating state: a retry needs the old state to recompute them.
            self._alerts.append(band_alerts(prev_df, events_df), batch)
            state.merge(latest_df, _merge_latest_changes, batch.progress)


def _merge_latest_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    return get_latest_rows(stored.unionByName(new), ["id"], CHANGE_ORDER)
