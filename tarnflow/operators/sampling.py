"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tarnflow.operators.joins import join_lookup
from tarnflow.storage.scratch import materialize

_COPIES_PER_TASK = 100_000
# A sampling key's leading bits are its bucket id. Use enough for about 2^20 rows per bucket.
_MIN_BUCKET_BITS = 6
_ROWS_PER_BUCKET_BITS = 20


def stratified_sample(
    df: DataFrame, keys: Sequence[str], one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample `ceil(n / one_in)` of each stratum's n rows and add their `sample_weight`.

    Each row gets a sampling key: a hash of the seed, its values and its index among duplicates.
    The lowest keys are selected, so the sample is independent of input order and partitioning.
    Per-bucket counts locate the bucket where the quota is reached, so no stratum is fully sorted.
    """
    keyed = _assign_sampling_keys(df, seed)
    with_quotas = join_lookup(
        keyed, _compute_stratum_quotas(keyed, keys, one_in), keys, "inner"
    )
    bucket = col("_slice")
    cutoff_bucket = col("_last_slice")
    rank = row_number().over(
        Window.partitionBy(*keys, bucket).orderBy("_ticket", *df.columns)
    )
    return (
        with_quotas.filter(bucket <= cutoff_bucket)
        .withColumn("_place", rank)
        .filter((bucket < cutoff_bucket) | (col("_place") <= col("_places_left")))
        .select(*df.columns, "sample_weight")
    )


def _assign_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    distinct = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    ).rows
    copies = col("_copies")
    chunk_start = col("_first")
    (row_count,) = distinct.agg(zeroifnull(F.sum(copies))).first()
    bucket_bits = max(row_count.bit_length() - _ROWS_PER_BUCKET_BITS, _MIN_BUCKET_BITS)
    unskewed = distinct.filter(copies <= _COPIES_PER_TASK).withColumn("_first", lit(1))
    # Number heavily duplicated rows in chunks, distributed across the cluster to avoid skew.
    skewed = (
        distinct.filter(copies > _COPIES_PER_TASK)
        .withColumn("_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_TASK))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, chunk_start)
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_TASK - 1), copies)
    )
    return (
        unskewed.unionByName(skewed)
        .select(*df.columns, explode(copy_indices).alias("_copy"))
        .select(*df.columns, _ticket(df.columns, seed).alias("_ticket"))
        .withColumn("_slice", shiftright("_ticket", 64 - bucket_bits))
    )


def _ticket(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(lit(seed), "_copy", *columns, *map(isnull, columns))


def _compute_stratum_quotas(
    keyed: DataFrame, keys: Sequence[str], one_in: int
) -> DataFrame:
    """Find each stratum's cutoff bucket and the number of rows to take from that bucket."""
    stratum_window = Window.partitionBy(*keys)
    count, size, cumulative_count, quota = map(
        col, ("count", "_size", "_through", "_quota")
    )
    return (
        keyed.groupBy(*keys, "_slice")
        .count()
        .withColumn("_size", F.sum(count).over(stratum_window))
        .withColumn("_through", F.sum(count).over(stratum_window.orderBy("_slice")))
        .withColumn("_quota", expr(f"(_size + {one_in - 1}) div {one_in}"))
        .filter((cumulative_count - count < quota) & (quota <= cumulative_count))
        .select(
            *keys,
            col("_slice").alias("_last_slice"),
            (quota - cumulative_count + count).alias("_places_left"),
            (size / quota).alias("sample_weight"),
        )
    )
