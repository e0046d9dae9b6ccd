"""Incrementally update the current customer table and its statistics from CDC batches."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnflow.operators.changes import (
    to_versioned_rows,
    get_latest_changes,
    merge_versions,
    get_superseded_versions,
)
from tarnflow.operators.enrich import with_bands
from tarnflow.operators.statistics import (
    CITY_AND_AGE,
    compute_statistics_from_counts,
    sum_counts,
)
from tarnflow.storage import files
from tarnflow.storage.bucketed import BucketedTable, BucketedRows
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.storage.table import Table

_COUNT_KEY_COLUMNS = (*CITY_AND_AGE, "salary")


@dataclass(frozen=True)
class CurrentCustomerTable:
    """Current customer records with their bands. Batch merges are idempotent and order-independent.

    The table is a plain Parquet directory with `buckets` partitions; see `BucketedTable`. For a
    deleted customer it keeps only a tombstone: the delete event, flagged as `deleted`.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def edition(self) -> dict:
        """Return version metadata, which changes on every write and is empty before the first."""
        return self._table.progress()

    def load(self, customers: DataFrame) -> None:
        """Overwrite the table with a full export."""
        self._table.overwrite(
            with_bands(to_versioned_rows(customers)), _new_version_metadata()
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes."""
        with temporary_results(self.spark):
            self.apply_latest(_materialize_updates(changes), _new_version_metadata())

    def apply_latest(
        self, updates: DataFrame | BucketedRows, version_metadata: dict
    ) -> None:
        """Merge a batch already deduplicated by `get_latest_changes`, banded and materialized."""
        self._table.merge(updates, merge_versions, version_metadata)

    def read(self) -> DataFrame:
        """Return non-deleted customers with their latest `change_id` and `changed_at`."""
        return _drop_deleted(self._table.read())

    def locate(self, updates: DataFrame) -> BucketedRows:
        """Find the buckets of a batch once, for reuse by `versions_near` and `apply_latest`."""
        return self._table.locate(updates)

    def versions_near(self, ids: DataFrame | BucketedRows) -> DataFrame:
        """Return all stored rows, including tombstones, in the buckets of the given IDs."""
        return self._table.read_buckets_of(ids)

    @property
    def _table(self) -> BucketedTable:
        return BucketedTable(self.spark, self.path, self.buckets)


@dataclass(frozen=True)
class IncrementalCityStatistics:
    """City statistics for a customer table, stored at `path` and updated incrementally per batch.

    A sibling state table holds the customer count for each city, age band and salary. Each batch
    applies deltas to these counts, so even a minimum can be recomputed after its row is removed.
    """

    book: CurrentCustomerTable
    path: str

    def rebuild(self) -> None:
        """Recompute the statistics from the full customer table."""
        version_metadata = self.book.edition()
        self._counts.overwrite(
            self.book.read().groupBy(*_COUNT_KEY_COLUMNS).count(),
            progress=version_metadata,
        )
        self._publish()

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch into the customer table and apply the resulting deltas to the statistics.

        If the two are out of sync, because a run failed between the writes or the customer table
        was updated independently, the statistics are rebuilt first.
        """
        if self._counts.progress() != self.book.edition():
            self.rebuild()
        with temporary_results(self.book.spark):
            updates = _materialize_updates(changes)
            version_metadata = _new_version_metadata()
            bucketed_updates = self.book.locate(updates)
            projected_updates = updates.drop("name", "age", "salary_category")
            superseded_df = get_superseded_versions(
                self.book.versions_near(bucketed_updates), projected_updates
            )
            count_deltas = _to_signed_counts(updates, +1).union(
                _to_signed_counts(superseded_df, -1)
            )
            self._counts.overwrite(
                sum_counts(self._counts.read(), count_deltas), progress=version_metadata
            )
            self.book.apply_latest(bucketed_updates, version_metadata)
        self._publish()

    def read(self) -> DataFrame:
        """Return the statistics as of the latest batch."""
        return Table(self.book.spark, self.path).read()

    @property
    def _counts(self) -> Table:
        state_path = files.hidden_sibling_path(self.book.spark, self.path, "state")
        return Table(self.book.spark, files.child_path(state_path, "salary_counts"))

    def _publish(self) -> None:
        Table(self.book.spark, self.path).overwrite(
            compute_statistics_from_counts(self._counts.read())
        )


def _new_version_metadata() -> dict:
    return {"edition": uuid.uuid4().hex}


def _materialize_updates(changes: DataFrame) -> DataFrame:
    return materialize(with_bands(get_latest_changes(changes))).rows


def _drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("deleted")).drop("deleted")


def _to_signed_counts(versions: DataFrame, sign: int) -> DataFrame:
    return _drop_deleted(versions).select(
        *_COUNT_KEY_COLUMNS, lit(sign).cast("bigint").alias("count")
    )
