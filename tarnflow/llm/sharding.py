"""Stratified sharding that interleaves sources so every shard has the same source mixture.

Rows within each source are shuffled by a seeded hash and ranked. Rank r of n maps to the fraction
(r + phase) / n, which spreads each source evenly over [0, 1). Sorting by that fraction interleaves
the sources, so any contiguous range of rows matches the overall mixture.

Both rankings are computed per slice and offset by cumulative slice counts, so neither a large
source nor the full table ends up in a single task. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tarnflow.functions.columns import column
from tarnflow.llm.columns import row_as_struct
from tarnflow.llm.row_keys import with_row_key
from tarnflow.operators.running import with_running_aggregates

_ROWS_PER_SLICE = 20_000
_MIN_SLICES = 2**11
_MAX_SLICES = 2**21
_FRACTION_BITS = 53


def assign_shards(
    documents: DataFrame, shards: int, stratum_column: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row. Null is treated as a regular stratum. Exact duplicates
    and rows with a duplicate or null `doc_id` are shuffled normally and each get their own slot.
    The result depends only on the rows and the seed, not on partitioning or task retries.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows = max(documents.count(), 1)
    num_slices = min(max(num_rows // _ROWS_PER_SLICE, _MIN_SLICES), _MAX_SLICES)
    df = documents.select(
        "doc_id",
        column(stratum_column).alias("stratum"),
        row_as_struct(documents.drop("shard", "slot")),
    )
    random_draw = _uniform_hash(lit(seed), col("row_key"))
    keyed_df = with_row_key(df, "doc_id").drop("doc_id").withColumn("draw", random_draw)

    # Slice offsets can be computed from strata and ids alone. The result has one row per slice.
    preceding_slices = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        _with_fractional_rank(keyed_df.drop("row"), num_slices, seed)
        .groupBy("slice")
        .count()
        .select(
            "slice",
            zeroifnull(F.sum("count").over(preceding_slices)).alias("beginning"),
        )
    )

    slice_window = Window.partitionBy("slice").orderBy("fraction", "stratum")
    return (
        _with_fractional_rank(keyed_df, num_slices, seed)
        .join(broadcast(slice_offsets), "slice")
        .withColumn("place", col("beginning") + row_number().over(slice_window) - 1)
        .withColumn("shard", expr(f"place * {shards} div {num_rows}"))
        .withColumn(
            "slot", expr(f"place - (shard * {num_rows} + {shards - 1}) div {shards}")
        )
        .select("row.*", col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard.

    No additional shuffle is needed. Each file holds runs of consecutive slots in ascending order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_fractional_rank(keyed_df: DataFrame, num_slices: int, seed: int) -> DataFrame:
    """Add each row's fractional rank within its stratum and the `slice` containing that rank."""
    ranked_df = with_running_aggregates(
        keyed_df,
        {"rows": lit(1)},
        F.sum,
        keys=["stratum"],
        slice_by=floor(col("draw") * num_slices),
        order_by=["draw", "row_key"],
    )
    # A per-stratum phase offset prevents tiny strata from all landing in the middle shard.
    phase = _uniform_hash(lit(seed), lit("phase"), col("stratum"))
    fraction = (zeroifnull("rows_before") + phase) / col("rows_total")
    return ranked_df.withColumns(
        {"fraction": fraction, "slice": floor(fraction * num_slices)}
    )


def _uniform_hash(*values: Column) -> Column:
    """Hash the values to a uniformly distributed number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*values), 64 - _FRACTION_BITS) / 2.0**_FRACTION_BITS
    )
