"""Tests comparing sketches and samples against exact results computed row by row."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length

from tarnflow.operators.enrich import with_age_band
from tarnflow.operators.sampling import stratified_sample
from tarnflow.operators.sketches import (
    build_daily_customer_sketches,
    estimate_distinct_customers,
    estimate_quantiles,
    find_frequent_values,
)
from tarnflow.plans import categories, salaries
from tarnflow.sources.feeds import CATEGORY_RECORDS, EXTRACT, SNAPSHOTS
from tests.support import to_multiset


def test_distinct_customers_per_day_and_week(spark, feeds_dir):
    ids_by_group = defaultdict(list)
    records = CATEGORY_RECORDS.read(spark, feeds_dir)
    for row in records.dropna(subset=["created_at", "customer_id"]).collect():
        ids_by_group[row.category, row.created_at.date()].append(row.customer_id)
    estimates = categories.approx_distinct_customers(spark, feeds_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    for row in estimates:
        daily_ids = [
            ids_by_group.get((row.category, row.created_on - timedelta(lag)), ())
            for lag in range(7)
        ]
        assert row.day_customers == pytest.approx(
            len(set(daily_ids[0])), rel=0.05, abs=2
        )
        assert row.week_customers == pytest.approx(
            len(set().union(*daily_ids)), rel=0.05, abs=2
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    records = spark.range(900_000).selectExpr(
        "'food' AS category",
        "id % 600000 AS customer_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(id / 300000)) AS created_at",
    )
    sketches = build_daily_customer_sketches(records)
    assert sketches.agg(F.max(length("customers"))).first()[0] < 33_000
    weekly_estimates = [
        row.week_customers
        for row in estimate_distinct_customers(sketches).orderBy("created_on").collect()
    ]
    assert weekly_estimates == pytest.approx([300_000, 600_000, 600_000], rel=0.03)


def test_quantiles_are_within_rank_error_bound(spark, feeds_dir):
    groups = defaultdict(list)
    salaries_df = SNAPSHOTS.read(spark, feeds_dir).filter("salary IS NOT NULL")
    for row in salaries_df.orderBy("salary").collect():
        groups[row.city, f"{row.extract_date:%Y-%m}"].append(row.salary)
    estimates = salaries.approx_salary_quantiles(spark, feeds_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in estimates:
        values, tolerance = (
            groups[row.city, row.year_month],
            0.002 * row.salary_count + 1,
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_stay_accurate_across_many_partitions(spark):
    df = spark.range(0, 10**6, numPartitions=100).selectExpr(
        "id * 7919 % 1000000 AS salary"
    )
    assert estimate_quantiles(df, []).first()[1:] == pytest.approx(
        (5e5, 9e5, 9.9e5), abs=2000
    )


def assert_frequent_items(estimates, exact_counts):
    total = exact_counts.total()
    assert {value for value, count in exact_counts.items() if count * 100 >= total} <= {
        row[0] for row in estimates
    }
    for value, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[value] >= 0.009 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_frequent_categories(spark, feeds_dir):
    category_rows = (
        CATEGORY_RECORDS.read(spark, feeds_dir).select("category").dropna().collect()
    )
    estimates = categories.approx_frequent_categories(spark, feeds_dir).collect()
    assert_frequent_items(estimates, Counter(value for (value,) in category_rows))


def test_finds_frequent_values_at_threshold_in_long_tailed_data(spark):
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        """CASE WHEN id % 10000 < 100 THEN 'just in' WHEN id % 10000 < 189 THEN 'just out'
            WHEN id % 10000 < 3500 THEN '' ELSE string(id) END AS value"""
    )
    exact_counts = Counter(df.toArrow()["value"].to_pylist())
    assert_frequent_items(find_frequent_values(df, "value").collect(), exact_counts)


def test_sample_draws_ten_percent_per_stratum_with_inverse_probability_weights(
    spark, feeds_dir
):
    customers = with_age_band(EXTRACT.read(spark, feeds_dir)).collect()
    sample = salaries.stratified_customer_sample(spark, feeds_dir).collect()
    stratum_sizes = Counter((row.city, row.age_category) for row in customers)
    assert to_multiset(row[:-1] for row in sample) <= to_multiset(customers)
    assert Counter(
        (row.city, row.age_category, row.sample_weight) for row in sample
    ) == {
        (*stratum, size / math.ceil(size / 10)): math.ceil(size / 10)
        for stratum, size in stratum_sizes.items()
    }

    def filter_low_salary(rows):
        return [row for row in rows if row.salary is not None and row.salary < 40000]

    error = sum(row.sample_weight for row in filter_low_salary(sample)) - len(
        filter_low_salary(customers)
    )
    assert abs(error) * math.sqrt(len(sample)) <= 2.5 * len(customers)


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    customers = EXTRACT.read(spark, awkward_dir)
    baseline = to_multiset(stratified_sample(customers, ["city"], seed=1))
    assert (
        to_multiset(
            stratified_sample(customers.repartition(7, "age"), ["city"], seed=1)
        )
        == baseline
    )
    assert to_multiset(stratified_sample(customers, ["city"], seed=2)) != baseline


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(750_001).selectExpr("'A' AS city", "if(id % 3 = 0, -1, id) AS id")
    sample = stratified_sample(df, ["city"])
    sample_size, duplicate_count = sample.agg(
        F.count("*"), count_if(col("id") == -1)
    ).first()
    assert sample_size == 75_001
    assert duplicate_count == pytest.approx(25_000, abs=600)
