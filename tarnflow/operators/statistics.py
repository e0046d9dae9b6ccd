"""Counts and salary statistics per group. Null and empty keys are treated as regular groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    grouping,
    try_divide,
    when,
    zeroifnull,
)

from tarnflow.functions.bands import SALARY_BANDS, UNKNOWN
from tarnflow.functions.columns import column
from tarnflow.functions.numbers import exact_sum, measure
from tarnflow.operators.enrich import with_age_band, with_bands

CITY_AND_AGE = ("city", "age_category")

_ADDITIVE_COLUMNS = ("customer_count", "salary_count", "salary_sum")


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count`."""
    return df.agg(F.count("*").alias("row_count"))


def count_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row `count` for each distinct combination of keys."""
    return df.groupBy(*map(column, keys)).count()


def compute_salary_statistics(
    customers: DataFrame, keys: Sequence[str] = CITY_AND_AGE
) -> DataFrame:
    """Compute each group's row count and the mean, min and max of its non-null salaries."""
    salary = measure(customers, "salary")
    return customers.groupBy(*keys).agg(
        F.count("*").alias("customer_count"),
        avg(salary).alias("avg_salary"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
    )


def compute_partial_statistics(
    customers: DataFrame, keys: Sequence[str] = CITY_AND_AGE
) -> DataFrame:
    """Compute partial aggregates of integer salaries that can be merged exactly in any order."""
    return customers.groupBy(*keys).agg(
        F.count("*").alias("customer_count"),
        F.count("salary").alias("salary_count"),
        exact_sum(col("salary")).alias("salary_sum"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def merge_partials(
    partials: DataFrame, keys: Sequence[str] = CITY_AND_AGE
) -> DataFrame:
    """Merge partial aggregates into one partial row per group."""
    return partials.groupBy(*keys).agg(*_partial_merge_exprs())


def finalize_partials(
    partials: DataFrame, keys: Sequence[str] = CITY_AND_AGE
) -> DataFrame:
    """Convert one partial row per group to the output of `compute_salary_statistics`."""
    mean = try_divide(col("salary_sum").cast("double"), "salary_count").alias(
        "avg_salary"
    )
    return partials.select(*keys, "customer_count", mean, "min_salary", "max_salary")


def compute_statistics_from_counts(
    counts: DataFrame, keys: Sequence[str] = CITY_AND_AGE
) -> DataFrame:
    """Derive `compute_salary_statistics` output from the `count` per group and integer salary."""
    salary, count = col("salary"), col("count")
    salary_sum = F.sum(salary.cast("decimal(19,0)") * count.cast("decimal(18,0)")).cast(
        "double"
    )
    return counts.groupBy(*keys).agg(
        F.sum(count).alias("customer_count"),
        (salary_sum / F.sum(when(salary.isNotNull(), count))).alias("avg_salary"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
    )


def sum_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sum `count` across two DataFrames, grouping by all other columns.

    Counts may be negative. Groups that sum to zero are dropped.
    """
    groups = first.unionByName(second).groupBy(first.drop("count").columns)
    return groups.agg(F.sum("count").alias("count")).filter(col("count") != 0)


def roll_up_provinces(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute salary statistics at four grains: `age_band`, `city`, `province` and `total`.

    Customers are pre-aggregated, so only one row per group is joined and rolled up.
    """
    levels = ("province", *CITY_AND_AGE)
    grain = (
        when(grouping("province") == 1, "total")
        .when(grouping("city") == 1, "province")
        .when(grouping("age_category") == 1, "city")
        .otherwise("age_band")
    )
    partials = compute_partial_statistics(with_age_band(customers)).join(
        cities, "city", "left"
    )
    rolled_up = partials.rollup(*levels).agg(
        grain.alias("grain"), *_partial_merge_exprs()
    )
    return finalize_partials(rolled_up, ("grain", *levels))


def crosstab_bands(customers: DataFrame) -> DataFrame:
    """Count the customers in each salary band per city and age band. Nulls count as `Unknown`."""
    band_counts = [
        count_if(col("salary_category") == label).alias(f"{label.lower()}_count")
        for label in (*SALARY_BANDS.labels, UNKNOWN)
    ]
    groups = with_bands(customers, UNKNOWN).groupBy(*CITY_AND_AGE)
    return groups.agg(*band_counts, F.count("*").alias("customer_count"))


def reconcile_statistics(
    detail: DataFrame, stored_stats: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile stored statistics against those recomputed from the banded detail rows.

    A group's `status` is `only_detail`, `only_stored`, `match` or `differs`. Means match if they
    differ by less than `tolerance`.
    """

    def expected(name: str) -> Column:
        return col(f"fresh.{name}")

    def stored(name: str) -> Column:
        return col(f"kept.{name}")

    def equal(name: str) -> Column:
        return expected(name).eqNullSafe(stored(name))

    means_match = equal("avg_salary") | (
        F.abs(expected("avg_salary") - stored("avg_salary")) < tolerance
    )
    all_match = (
        equal("customer_count")
        & equal("min_salary")
        & equal("max_salary")
        & means_match
    )
    status = (
        when(stored("customer_count").isNull(), "only_detail")
        .when(expected("customer_count").isNull(), "only_stored")
        .when(all_match, "match")
        .otherwise("differs")
    )
    join_condition = [equal(key) for key in CITY_AND_AGE]
    joined = (
        compute_salary_statistics(detail)
        .alias("fresh")
        .join(stored_stats.alias("kept"), join_condition, "full")
    )
    return joined.select(
        *(coalesce(expected(key), stored(key)).alias(key) for key in CITY_AND_AGE),
        zeroifnull(expected("customer_count")).alias("detail_count"),
        zeroifnull(stored("customer_count")).alias("stored_count"),
        status.alias("status"),
    )


def _partial_merge_exprs() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    ]
