"""Unique surrogate keys for rows, including those with null or duplicate ids.

Operators that hash-partition rows need these to avoid skew: rows with the same hash would all be
sent to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, xxhash64

from tarnflow.functions.columns import column
from tarnflow.operators.joins import join_lookup
from tarnflow.storage.scratch import materialize

_COPIES_PER_RUN = 2**10


def with_row_key(df: DataFrame, id_column: str) -> DataFrame:
    """Add `row_key`, a 64-bit hash that is independent of partitioning and task retries.

    Rows with a unique id get a hash of that id; identifying them only reads the id column. Rows
    with duplicate or null ids get a hash of their content and their index among identical rows.
    No rows are dropped or added.
    """
    df = df.drop("row_key")
    keyed_df = df.withColumn("row_key", xxhash64(column(id_column)))
    duplicate_keys = materialize(
        keyed_df.groupBy("row_key").count().filter("count > 1").select("row_key")
    )
    if not duplicate_keys.row_count:
        return keyed_df
    colliding_df = join_lookup(keyed_df, duplicate_keys, ["row_key"], "semi").drop(
        "row_key"
    )
    rekeyed_df = materialize(_with_content_key(colliding_df)).rows
    return join_lookup(keyed_df, duplicate_keys, ["row_key"], "anti").union(rekeyed_df)


def _with_content_key(df: DataFrame) -> DataFrame:
    """Add a `row_key` hashed from each row's content and its index among identical rows.

    Identical rows are aggregated before the shuffle, then exploded in chunks across all cores.
    """
    value_columns = [f"value_{position}" for position in range(len(df.columns))]
    num_copies = col("count")
    chunk_start = col("first")
    copy_indices = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_RUN, num_copies) - 1
    )
    return (
        df.toDF(*value_columns)
        .groupBy(value_columns)
        .count()
        .withColumn("content", xxhash64(struct(*value_columns).cast("string")))
        .withColumn(
            "first", explode(sequence(lit(0), num_copies - 1, lit(_COPIES_PER_RUN)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "content", "first"
        )
        .withColumn("copy", explode(copy_indices))
        .select(*value_columns, xxhash64("content", "copy").alias("row_key"))
    )
