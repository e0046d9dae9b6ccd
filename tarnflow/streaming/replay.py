"""Replay a stored table through a stream in arrival order, for backfills or restart testing."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tarnflow.storage import files
from tarnflow.streaming.runtime import StreamConfig, create_stream_reader

StartStreamFn = Callable[[DataFrame, StreamConfig], StreamingQuery]


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_splits: int = 3
) -> list[DataFrame]:
    """Split `df` into consecutive, similarly sized ranges of the non-null column `arrival_col`."""
    if num_splits < 2:
        return [df]
    quantiles = percentile_approx(
        arrival_col, [i / num_splits for i in range(1, num_splits)], 100
    )
    # Collect the boundaries as strings to avoid time zone conversion.
    (bounds,) = df.agg(quantiles.cast("array<string>")).first()
    above = (
        col(arrival_col) > lit(b).cast(df.schema[arrival_col].dataType)
        for b in bounds or ()
    )
    split_index = sum((is_above.cast("int") for is_above in above), lit(0))
    return [df.filter(split_index == i) for i in range(num_splits)]


def replay(
    batches: Iterable[DataFrame], folder: str, start_stream: StartStreamFn
) -> None:
    """Append each batch to a source directory under `folder` and run the stream to process it.

    The stream stops after every batch and resumes using only its checkpoint.
    """
    source = files.child_path(folder, "inbox")
    config = StreamConfig(files.child_path(folder, "checkpoint"))
    for df in batches:
        df.write.mode("append").parquet(source)
        stream_df = (
            create_stream_reader(df.sparkSession).schema(df.schema).parquet(source)
        )
        start_stream(stream_df, config).awaitTermination()
