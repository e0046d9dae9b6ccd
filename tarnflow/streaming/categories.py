"""Streaming activity counts by category and hour."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tarnflow.functions.times import hour_start
from tarnflow.operators.statistics import sum_counts
from tarnflow.storage import files
from tarnflow.storage.partitioned import PartitionedTable
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.streaming.runtime import MicroBatch, BatchLog, StreamConfig


@dataclass(frozen=True)
class HourlyCountStream:
    """Counts records by creation hour and quarantines those that cannot be counted.

    A record is rejected as `too_late` if it landed more than `max_delay` after it was created, or
    as `no_time` if it has no creation time. Both checks depend only on the record itself. The
    counts are partitioned by day, and each batch rewrites only the days it affects.
    """

    spark: SparkSession
    path: str
    max_delay: timedelta = timedelta(hours=24)

    def start(self, records_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream."""
        created_at = col("created_at")
        too_late = col("landed_at") > created_at + lit(self.max_delay)
        reason = when(created_at.isNull(), "no_time").when(too_late, "too_late")
        return config.for_each_batch(records_df.withColumn("reason", reason), self._add)

    def read(self) -> DataFrame:
        """Return the `record_count` per `window_start` and category, including the latest hours."""
        return (
            self._counts.read().drop("day").withColumnRenamed("count", "record_count")
        )

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined records with their rejection `reason`."""
        return self._set_aside.read()

    @property
    def _counts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, files.child_path(self.path, "counts"), ["day"]
        )

    @property
    def _set_aside(self) -> BatchLog:
        return BatchLog(self.spark, files.child_path(self.path, "set_aside"))

    def _add(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(self._counts.progress()):
            return
        self._set_aside.append(batch_df.filter(col("reason").isNotNull()), batch)
        valid_df = batch_df.filter(col("reason").isNull())
        hour = hour_start("created_at")
        counts_df = valid_df.groupBy(hour.alias("window_start"), "category").count()
        with temporary_results(self.spark):
            updates_df = materialize(
                counts_df.withColumn("day", to_date("window_start"))
            ).rows
            self._counts.merge(updates_df, sum_counts, batch.progress)
