"""Null-safe joins with skew handling for hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tarnflow.storage.scratch import Materialized, materialize

# Session config key for the maximum in-memory size of a broadcast lookup, in bytes.
BROADCAST_LIMIT_SETTING = "spark.tarnflow.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_SAMPLE_FRACTION = 0.01
_HOT_KEY_THRESHOLD = 0.002
_NUM_SALTS = 1024


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `rows`.

    Spark broadcasts `other` if its statistics show it is small. Otherwise each side gets its own
    shuffle, which is the plan shape that adaptive query execution needs to split skewed partitions.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Materialized,
    keys: Sequence[str],
    how: str = "left",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join a large table with a derived lookup that has one row per key.

    The lookup is materialized first to measure its size. A small lookup is broadcast to avoid
    shuffling `rows`. Otherwise the hot keys of `rows` are salted. `how` is `inner`, `left`, `semi`
    or `anti`, and the join keys must have the same types on both sides.

    Hot keys are detected by sampling `rows`, which costs an extra scan, unless `rows_per_key`
    names a lookup column that holds each key's row count.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return null_safe_join(rows, broadcast(lookup.rows), keys, how)
    key_hash = xxhash64(*keys).alias("key")
    if rows_per_key:
        key_counts = lookup.rows.select(key_hash, col(rows_per_key).alias("count"))
    else:
        key_counts = (
            rows.select(key_hash)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
    salted_rows, salted_lookup = _salt_hot_keys(
        rows, lookup.rows, xxhash64(*keys).isin(_find_hot_keys(key_counts))
    )
    return null_safe_join(salted_rows, salted_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def is_broadcastable(lookup: Materialized) -> bool:
    """Return whether `join_lookup` would broadcast this lookup and so avoid a shuffle."""
    conf = lookup.rows.sparkSession.conf
    limit_bytes = int(conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))
    return lookup.memory_bytes <= limit_bytes


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, is_hot_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys to spread their rows across tasks, and replicate their lookup rows per salt.

    The salt is derived from the input partition id. A row hash would keep exact duplicates
    together, and a random salt would change when a failed task is retried.
    """
    salt = when(is_hot_key, spark_partition_id() % _NUM_SALTS).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot_key, _NUM_SALTS - 1).otherwise(0))
    )
    return rows.withColumn("_salt", salt), lookup.withColumn("_salt", exploded_salts)


def _find_hot_keys(key_counts: DataFrame) -> list[int]:
    """Return the hashes of keys whose share of the total count exceeds `_HOT_KEY_THRESHOLD`.

    At most `1 / _HOT_KEY_THRESHOLD` keys qualify. They affect partitioning, never the join result.
    """
    total = key_counts.select(F.sum("count")).scalar()
    return [
        row.key
        for row in key_counts.filter(
            col("count") > total * _HOT_KEY_THRESHOLD
        ).collect()
    ]
