"""Streaming versions of the customer detail and statistics jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tarnflow.jobs.customers import to_customer_detail
from tarnflow.layout import DETAIL_PARTITIONS
from tarnflow.operators.enrich import with_age_band, with_processing_time
from tarnflow.operators.lines import CUSTOMER_HEADER, parse_customers
from tarnflow.operators.statistics import (
    CITY_AND_AGE,
    merge_partials,
    finalize_partials,
    compute_partial_statistics,
)
from tarnflow.storage.partitioned import PartitionedTable
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.storage.table import Table
from tarnflow.streaming.runtime import MicroBatch, StreamConfig

_DAILY_GROUP_KEYS = ("extract_date", *CITY_AND_AGE)


@dataclass(frozen=True)
class DetailStream:
    """Parses CSV lines, adds bands and a processing timestamp, and appends to the detail table."""

    spark: SparkSession
    path: str
    header: Sequence[str] = CUSTOMER_HEADER

    def start(self, lines_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream. Batch timestamps are checkpointed, so retries reuse the same value."""
        customers_df = with_processing_time(
            to_customer_detail(parse_customers(lines_df, self.header)),
            current_timestamp(),
        )
        return self._table.append_stream(customers_df, config.start)

    def read(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return self._table.read()

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path, DETAIL_PARTITIONS)


@dataclass(frozen=True)
class DailyStatisticsStream:
    """Incrementally aggregates snapshot rows into city statistics by `extract_date`.

    Late data is always included. The table of partial aggregates is the only state, and each batch
    rewrites only the date partitions it affects.
    """

    spark: SparkSession
    path: str

    def start(self, snapshots_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream."""
        return config.for_each_batch(snapshots_df, self._add)

    def read(self) -> DataFrame:
        """Return the statistics by date, city and age band."""
        return finalize_partials(self._table.read(), _DAILY_GROUP_KEYS)

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, ["extract_date"])

    def _add(self, snapshots_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_in(self._table.progress()):
            stats_df = compute_partial_statistics(
                with_age_band(snapshots_df), _DAILY_GROUP_KEYS
            )
            with temporary_results(self.spark):
                self._table.merge(
                    materialize(stats_df).rows, _merge_daily_partials, batch.progress
                )


def _merge_daily_partials(stored: DataFrame, new: DataFrame) -> DataFrame:
    return merge_partials(stored.unionByName(new), _DAILY_GROUP_KEYS)
