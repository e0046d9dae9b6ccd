"""Utilities for starting streaming queries and making micro-batch writes idempotent."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tarnflow.errors import StreamMismatchError
from tarnflow.storage import files


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. Spark retries a failed batch with the same batch ID and rows."""

    stream_id: str
    number: int

    @property
    def progress(self) -> dict:
        """The progress metadata that a table commits together with this batch's rows."""
        return asdict(self)

    def is_in(self, progress: dict) -> bool:
        """Return whether a table's `progress` shows that this batch is already committed."""
        if not progress:
            return False
        if progress["stream_id"] != self.stream_id:
            raise StreamMismatchError(
                "the table was fed from another checkpoint, and would count twice"
            )
        return self.number <= progress["number"]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval` such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamingQuery:
        """Start a stream that calls `handler` for each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = files.read_json(
                stream_df.sparkSession, files.child_path(self.checkpoint, "metadata")
            )
            handler(batch_df, MicroBatch(metadata["id"], batch_id))

        return self.start(stream_df.writeStream.foreachBatch(process_batch))


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write a batch's rows, unless a previous attempt already completed the write."""
        partition_path = files.child_path(self.path, f"batch={batch.number}")
        marker_path = files.child_path(partition_path, "_batch.json")
        if not batch.is_in(files.read_json(self.spark, marker_path) or {}):
            df.write.mode("overwrite").parquet(partition_path)
            files.write_json(self.spark, marker_path, batch.progress)

    def read(self, through: int | None = None) -> DataFrame:
        """Return the rows of all batches, optionally up to and including batch ID `through`."""
        df = self.spark.read.parquet(self.path)
        if through is not None:
            df = df.filter(col("batch").cast("bigint") <= through)
        return df.drop("batch")


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads files oldest first, about `batch_bytes` per trigger."""
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
