"""Approximate aggregates from bounded-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tarnflow.operators.categories import filter_dated_records, trailing_week_window

# 2^15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
_REGISTER_BITS = 15
# Table-wide sketches are merged in two stages, first within this many groups of partitions.
_MERGE_GROUPS = 256
# A frequent-items sketch that tracks k items undercounts by less than this factor times n / k.
_UNDERCOUNT_FACTOR = 4


def build_daily_customer_sketches(records: DataFrame) -> DataFrame:
    """Compute the exact `record_count` and a HyperLogLog `customers` sketch by category and day."""
    valid_records = filter_dated_records(records).filter(col("customer_id").isNotNull())
    return valid_records.groupBy("category", "created_on").agg(
        count("*").alias("record_count"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day and trailing week using only the daily sketches."""
    week_sketch = hll_union_agg("customers").over(trailing_week_window())
    return sketches.select(
        "category",
        "created_on",
        "record_count",
        hll_sketch_estimate("customers").alias("day_customers"),
        hll_sketch_estimate(week_sketch).alias("week_customers"),
    )


def estimate_quantiles(
    customers: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each group's exact `salary_count` and an approximate `pN` column per percentile.

    Each estimate is an actual salary in the group, with relative rank error at most `rank_error`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("salary", probabilities, math.ceil(1 / rank_error))
    groups = customers.filter(col("salary").isNotNull()).groupBy(*keys)
    return groups.agg(
        count("*").alias("salary_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_values(
    df: DataFrame, col_name: str, min_support: float = 0.01, tolerance: float = 0.1
) -> DataFrame:
    """Find the values that make up at least `min_support` of a column's non-null rows, in one scan.

    There are no false negatives. The error in `estimated_count` is below `tolerance * min_support`
    of `total_rows`, and no reported value falls short of `min_support` by more than that.
    """
    error = tolerance * min_support / 2
    max_tracked = math.ceil(_UNDERCOUNT_FACTOR / error)
    k = math.ceil(1 / (min_support - 2 * error))
    sketch = call_function("approx_top_k_accumulate", col(col_name), lit(max_tracked))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        df.filter(col(col_name).isNotNull())
        .select(col_name, (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group"))
        .groupBy("_merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("total_rows"))
        # Group by a constant: a global aggregate would try to merge zero sketches on empty input.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(inline(top_k), "total_rows")
        .filter(col("count") >= col("total_rows") * (min_support - error))
        .toDF(col_name, "estimated_count", "total_rows")
    )
