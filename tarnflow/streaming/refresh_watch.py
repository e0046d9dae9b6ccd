"""Monitor object events for landed files that were not followed by a detail table refresh."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tarnflow.operators.lake import extract_refresh_events, with_next_commit
from tarnflow.storage import files
from tarnflow.storage.atomic import AtomicTable
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.streaming.runtime import MicroBatch, BatchLog, StreamConfig


@dataclass(frozen=True)
class RefreshWatchStream:
    """Matches each landed CSV file to the first commit in its bucket within `deadline`.

    Objects must arrive in `last_modified` order, within a tolerance of `disorder`. Files whose
    result is final are appended to a log. Only pending files and the latest commits stay in state,
    so the state is bounded to one deadline window regardless of how long the stream runs.
    """

    spark: SparkSession
    path: str
    deadline: timedelta = timedelta(minutes=60)
    disorder: timedelta = timedelta(0)

    def start(self, objects_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the stream."""
        return config.for_each_batch(extract_refresh_events(objects_df), self._advance)

    def read(self) -> DataFrame:
        """Return one row per landed file. Pending files are `overdue` until matched to a commit."""
        pending_df = self._open.read().filter(~col("is_commit"))
        finalized_df = self._settled.read(through=self._open.progress()["number"])
        return finalized_df.unionByName(pending_df).select(
            "bucket_name",
            "object_name",
            col("last_modified").alias("landed_at"),
            "committed_at",
            col("committed_at").isNull().alias("overdue"),
        )

    @property
    def _open(self) -> AtomicTable:
        return AtomicTable(self.spark, files.child_path(self.path, "open"))

    @property
    def _settled(self) -> BatchLog:
        return BatchLog(self.spark, files.child_path(self.path, "settled"))

    def _advance(self, events_df: DataFrame, batch: MicroBatch) -> None:
        progress = self._open.progress()
        if batch.is_in(progress):
            return
        if progress:
            events_df = self._open.read().drop("committed_at").unionByName(events_df)
        event_time = col("last_modified")
        is_commit = col("is_commit")
        watermark = events_df.select(F.max(event_time) - lit(self.disorder)).scalar()
        resolved_at = ifnull("committed_at", event_time + lit(self.deadline))
        is_open = when(is_commit, event_time).otherwise(resolved_at) >= watermark
        with temporary_results(self.spark):
            matched_df = with_next_commit(events_df, self.deadline)
            flagged_df = materialize(matched_df.withColumn("open", is_open)).rows
            self._settled.append(
                flagged_df.filter(~col("open") & ~is_commit).drop("open"), batch
            )
            self._open.overwrite(
                flagged_df.filter("open").drop("open"), progress=batch.progress
            )
