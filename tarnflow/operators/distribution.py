"""Exact salary distribution statistics per group: percentiles, ranks and quantile bands.

Customer rows are never sorted. They are counted per distinct salary or salary bucket, the
statistics are computed from those counts, and only the result is joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    expr,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import magnitude_slice
from tarnflow.operators.joins import join_lookup, null_safe_join
from tarnflow.operators.running import with_running_aggregates
from tarnflow.storage.scratch import materialize


def salary_counts(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row `count` for each group and non-null salary."""
    return customers.filter(col("salary").isNotNull()).groupBy(*keys, "salary").count()


def exact_percentiles(
    customers: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute each group's `salary_count` and a `pN` column per nearest-rank salary percentile.

    The first pass counts rows per salary bucket to locate the buckets containing the target ranks.
    The second pass aggregates only those buckets.
    """
    count = col("count")
    group_size = col("peers")
    cum_count = col("through")
    bucketed = _slice_salaries(customers, keys)
    bucket_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "peers": F.sum(count).over(group_window),
                "through": F.sum(count).over(group_window.orderBy("slice")),
            }
        )
    )
    contains_percentile = exists(
        lit(list(percentiles)),
        lambda p: (p * group_size).between((cum_count - count) * 100, cum_count * 100),
    )
    target_buckets = histogram.filter(contains_percentile).select(
        *bucket_keys, group_size, (cum_count - count).alias("below")
    )

    candidates = join_lookup(bucketed, target_buckets, bucket_keys, "inner")
    counts = candidates.groupBy(*target_buckets.columns, "salary").count()
    position = col("below") + F.sum(count).over(
        Window.partitionBy(*bucket_keys).orderBy("salary")
    )
    percentile_exprs = [
        F.min(when(cum_count * 100 >= group_size * p, col("salary"))).alias(f"p{p}")
        for p in percentiles
    ]
    grouped = counts.withColumn("through", position).groupBy(*keys)
    return grouped.agg(F.max(group_size).alias("salary_count"), *percentile_exprs)


def compare_with_peers(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's `peer_avg_salary`, the row's `salary_ratio` to it, and `share_below`.

    Peers are the group's rows with a non-null salary; `share_below` is the fraction earning less.
    """
    salary = col("salary")
    peer_stats = _compute_cumulative_salary_counts(
        customers, keys, keep_unknown=True
    ).select(
        *keys,
        salary,
        try_divide("payroll", "peers").alias("peer_avg_salary"),
        when(salary.isNotNull(), try_divide("below", "peers")).alias("share_below"),
    )
    return join_lookup(customers, peer_stats, [*keys, "salary"]).select(
        *customers.columns,
        "peer_avg_salary",
        try_divide(salary, "peer_avg_salary").alias("salary_ratio"),
        "share_below",
    )


def with_quantile_band(
    customers: DataFrame, num_bands: int = 10, output_col: str = "decile"
) -> DataFrame:
    """Add each row's salary quantile out of `num_bands`, and that band's min and max salary.

    Equal salaries share a band, so ties can leave a band empty. The bounds, one row per band, are
    collected and inlined as a CASE expression, so the customer rows are not shuffled.
    """
    band_number = (expr(f"below * {num_bands} div peers") + 1).cast("int")
    by_band = _compute_cumulative_salary_counts(customers, []).groupBy(
        band_number.alias("number")
    )
    bounds = by_band.agg(
        F.min("salary").alias("least"), F.max("salary").alias("most")
    ).collect()
    return customers.withColumns(
        {
            output_col: _band_field(bounds, "number").cast("int"),
            f"{output_col}_min": _band_field(bounds, "least").cast("bigint"),
            f"{output_col}_max": _band_field(bounds, "most").cast("bigint"),
        }
    )


def get_top_ranked(
    customers: DataFrame, keys: Sequence[str], max_rank: int = 3
) -> DataFrame:
    """Return each group's distinct rows with `salary_rank` up to `max_rank`, including ties.

    These rows fall in the group's top `max_rank` salary buckets. Filtering to those buckets first
    limits full-row comparisons, and even a very large tie is never shuffled to a single task.
    """
    bucket_keys = [*keys, "slice"]
    salary = col("salary")
    bucket_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("slice")))
    buckets = _slice_salaries(customers, keys).select(*bucket_keys).distinct()
    top_buckets = buckets.withColumn("place", bucket_rank).filter(
        col("place") <= max_rank
    )
    bucketed = customers.withColumn("slice", magnitude_slice(salary))
    candidates = materialize(
        join_lookup(bucketed, top_buckets, bucket_keys, "semi").distinct()
    ).rows

    rank_window = Window.partitionBy(*keys).orderBy(salary.desc())
    count_above = F.sum("count").over(rank_window) - col("count")
    ranked = (
        salary_counts(candidates, keys)
        # Spark applies this limit within each task, before the window's shuffle.
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_rank)
        .select(*keys, salary, (count_above + 1).alias("salary_rank"))
        .filter(col("salary_rank") <= max_rank)
    )
    return null_safe_join(candidates, ranked, [*keys, "salary"]).select(
        *customers.columns, col("salary_rank").cast("int")
    )


def _slice_salaries(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    salary = col("salary")
    with_salary = customers.filter(salary.isNotNull())
    return with_salary.select(*keys, salary, magnitude_slice(salary).alias("slice"))


def _compute_cumulative_salary_counts(
    customers: DataFrame, keys: Sequence[str], keep_unknown: bool = False
) -> DataFrame:
    """Return each salary's `count` and rows `below` it, with group totals `peers` and `payroll`."""
    salary = col("salary")
    df = customers if keep_unknown else customers.filter(salary.isNotNull())
    counts = df.groupBy(*keys, salary).agg(F.count(salary).alias("count"))
    agg_inputs = {"rows": col("count"), "pay": salary.cast("double") * col("count")}
    return with_running_aggregates(
        counts, agg_inputs, F.sum, keys, magnitude_slice(salary), [salary]
    ).select(
        *counts.columns,
        zeroifnull("rows_before").alias("below"),
        col("rows_total").alias("peers"),
        col("pay_total").alias("payroll"),
    )


def _band_field(bounds: Sequence[Row], field: str) -> Column:
    """Build a CASE expression that returns `field` from the band containing the row's salary."""
    case_expr = when(col("salary").isNull(), None)
    for band in sorted(bounds):
        case_expr = case_expr.when(col("salary") <= band.most, band[field])
    return case_expr
