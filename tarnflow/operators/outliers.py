"""Outlier-robust salary statistics using iterative sigma clipping.

Rows are counted once per group and distinct salary. Each iteration is then a single aggregation
over the counts of the groups that have not converged. Bounds use exact integer arithmetic,
because a salary exactly on the boundary must be retained.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    lit,
    max_by,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from tarnflow.operators.distribution import salary_counts
from tarnflow.operators.joins import join_lookup, null_safe_join
from tarnflow.storage.scratch import materialize, working_folder

_NEXT_BOUNDS_TYPE = pa.struct(
    {"mean": pa.float64(), "low": pa.int64(), "high": pa.int64()}
)


def sigma_clip_salaries(
    customers: DataFrame, keys: Sequence[str], sigma: float = 3, max_rounds: int = 10
) -> DataFrame:
    """Compute salary statistics per group after iteratively removing outliers.

    Each iteration drops salaries strictly more than `sigma` population standard deviations from
    the mean of those remaining. `rounds` counts the iterations that dropped rows from the group.
    """
    if sigma < 1:
        raise ValueError("below one deviation, a pass could drop every salary")
    low, high = col("next.low"), col("next.high")
    has_outliers = (low > col("min_salary")) | (high < col("max_salary"))
    with working_folder(customers.sparkSession, "clipping") as scratch_dir:
        remaining = counts = materialize(
            salary_counts(customers, keys), scratch_dir
        ).rows
        iteration_stats = []
        for iteration in range(max_rounds + 1):
            stats = materialize(
                _compute_group_statistics(remaining, keys, sigma), scratch_dir
            )
            iteration_stats.append(stats.rows.withColumn("rounds", lit(iteration)))
            if not stats.row_count:
                break
            with_bounds = join_lookup(
                counts, stats, keys, "inner", rows_per_key="salaries"
            )
            remaining = with_bounds.where(
                has_outliers & col("salary").between(low, high)
            )

        summary = (
            reduce(DataFrame.union, iteration_stats)
            .groupBy(*keys)
            .agg(
                F.min("kept").alias("kept_count"),
                (F.max("kept") - F.min("kept")).alias("dropped_count"),
                max_by("next.mean", "rounds").alias("avg_salary"),
                F.max("min_salary").alias("min_salary"),
                F.min("max_salary").alias("max_salary"),
                F.max("rounds").alias("rounds"),
            )
        )
        return materialize(summary).rows


def get_outlier_rows(
    customers: DataFrame, clipped: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the customers dropped by `sigma_clip_salaries`, with the retained salary range."""
    ranges = clipped.where(col("dropped_count") > 0).select(
        *keys, "min_salary", "max_salary"
    )
    in_range = col("salary").between(col("min_salary"), col("max_salary"))
    return null_safe_join(customers, ranges, keys).where(~in_range)


def _compute_group_statistics(
    counts: DataFrame, keys: Sequence[str], sigma: float
) -> DataFrame:
    """Compute each group's counts, min and max salary, and the `next` iteration's bounds."""
    salary = col("salary").cast("bigint")
    # Split into 32-bit halves before summing, as squaring the full value would overflow a decimal.
    upper = shiftright(salary, 32).cast("decimal(10,0)")
    lower = salary.bitwiseAND(2**32 - 1).cast("decimal(10,0)")
    weight = col("count").cast("decimal(16,0)")
    terms = (upper, lower, upper * upper, upper * lower, lower * lower)
    moments = counts.groupBy(*keys).agg(
        count("*").alias("salaries"),
        F.sum("count").alias("kept"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        array(*(F.sum(term * weight) for term in terms)).alias("sums"),
    )
    group_stats = struct("kept", "min_salary", "max_salary", "sums")
    return moments.withColumn("next", _compute_next_bounds(group_stats, sigma)).drop(
        "sums"
    )


def _compute_next_bounds(group_stats: Column, sigma: float) -> Column:
    """Compute each group's mean and clipping bounds.

    Uses a UDF to take the exact square root of a number too large for Spark's decimals.
    """
    sigma_squared = Fraction(str(sigma)) ** 2

    def compute_bounds(
        kept: int, min_salary: int, max_salary: int, sums: list
    ) -> tuple:
        upper, lower, upper_squared, cross_term, lower_squared = map(int, sums)
        total = (upper << 32) + lower
        sum_of_squares = (upper_squared << 64) + (cross_term << 33) + lower_squared
        margin = math.isqrt(
            math.floor(sigma_squared * (kept * sum_of_squares - total * total))
        )
        low = -((margin - total) // kept)
        high = (total + margin) // kept
        return total / kept, max(low, min_salary), min(high, max_salary)

    @arrow_udf(from_arrow_type(_NEXT_BOUNDS_TYPE))
    def compute_bounds_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_bounds(**stats) for stats in batch.to_pylist()], _NEXT_BOUNDS_TYPE
        )

    return compute_bounds_udf(group_stats)
