"""Test the operators that mitigate data skew caused by hot keys."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id

from tarnflow.operators.changes import (
    band_alerts,
    get_salary_band_events,
    build_version_history,
)
from tarnflow.operators.joins import join_lookup, null_safe_join
from tarnflow.operators.latest import get_latest_rows
from tarnflow.operators.lines import validate_customers
from tarnflow.operators.running import assign_range_bucket, with_running_aggregates
from tarnflow.session import session_settings
from tests.support import to_multiset, track_evaluations, get_final_plan, create_df

ROW_COUNT = 96_000


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def skewed(spark, hot_key="0"):
    """Return a DataFrame in which a third of the rows have the key `hot_key`."""
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )


def get_largest_task_share(df):
    sizes = df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash(*df.columns)))
    return max(size for _, size, _ in sizes.collect()) / ROW_COUNT


@pytest.mark.usefixtures("many_tasks", "without_broadcasts")
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_large_lookup_join_salts_hot_key_even_for_duplicate_rows(spark, hot):
    df = skewed(spark, hot).drop("id")
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert get_largest_task_share(joined) < 0.12
    assert to_multiset(joined.groupBy("count").agg(count("*"))) == to_multiset(
        [(32_000, 32_000), (1, 64_000)]
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "how, rows", [("inner", 32_002), ("semi", 32_002), ("anti", 63_998)]
)
def test_salting_does_not_drop_or_duplicate_rows(spark, how, rows):
    assert (
        join_lookup(skewed(spark), spark.range(3).toDF("key"), ["key"], how).count()
        == rows
    )


def test_small_lookup_uses_broadcast_join_without_shuffle(spark):
    plan = get_final_plan(
        join_lookup(skewed(spark), spark.range(1, 3).toDF("key"), ["key"], "inner")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("many_tasks", "without_broadcasts")
def test_aqe_splits_skewed_partitions_in_join_with_aggregate(spark):
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = skewed(spark, "NULL")
    with session_settings(spark, aqe_settings):
        assert "skew=true" in get_final_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


def test_get_latest_rows_returns_entire_latest_row_per_key(spark):
    rows = [
        ("a", None, 2, 1),
        ("a", "old", 1, 9),
        (None, "x", 1, 1),
        (None, "y", 1, 2),
    ] * 2
    df = create_df(spark, "key string, value string, time int, number int", rows)
    assert to_multiset(get_latest_rows(df, ["key"], ["time", "number"])) == to_multiset(
        [rows[0], rows[3]]
    )


def test_running_sums_match_sequential_reference(spark):
    rng = random.Random(0)
    rows = [
        (key, position, rng.randrange(9))
        for key in (None, "", "a")
        for position in range(-20, 50)
    ]
    df = create_df(
        spark, "key string, place int, amount int", rng.sample(rows, len(rows))
    )
    bucket_expr = floor(col("place") / 7)
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        sums = [None, *accumulate(row[2] for row in group)]
        expected += [
            (*row, preceding_sum, sums[-1]) for row, preceding_sum in zip(group, sums)
        ]
    result = with_running_aggregates(
        df, {"x": col("amount")}, F.sum, ["key"], bucket_expr, ["place"]
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.usefixtures("many_tasks")
def test_running_aggregate_distributes_hot_key_across_partitions(spark):
    bucket_expr = floor(col("id") / 500)
    result = with_running_aggregates(
        skewed(spark), {"x": col("id")}, F.max, ["key"], bucket_expr, ["id"]
    )
    assert get_largest_task_share(result) < 0.06


@pytest.mark.usefixtures("foreign_settings")
def test_range_buckets_preserve_sort_order_and_are_balanced(spark):
    df = spark.range(20_000).selectExpr(
        "timestamp_ntz '2024-03-10 02:30:00' + make_dt_interval(0, 0, 0, id % 3 / 1e6) AS time",
        "concat('\",', id) AS name",
    )
    bucketed = df.withColumn("slice", assign_range_bucket(df, ["time", "name"]))
    buckets = [row.slice for row in bucketed.orderBy("time", "name").collect()]
    assert (
        buckets == sorted(buckets)
        and max(to_multiset(bucketed.select("slice")).values()) < 200
    )


@pytest.mark.usefixtures("many_tasks")
def test_change_burst_for_one_customer_is_distributed_across_partitions(spark):
    changes = skewed(spark).selectExpr(
        "id AS change_id",
        "key AS id",
        "'update' AS op",
        "'Ada' AS name",
        "36 AS age",
        "'A' AS city",
        "id % 2 * 90000 AS salary",
        "timestamp_ntz '2024-01-01' + make_dt_interval(0, 0, 0, id / 1e4) AS changed_at",
        "timestamp_ntz '2024-01-02' AS received_at",
    )
    assert get_largest_task_share(build_version_history(changes)) < 0.1
    band_events = get_salary_band_events(changes)
    assert get_largest_task_share(band_alerts(band_events.limit(0), band_events)) < 0.05


@pytest.mark.usefixtures("without_broadcasts")
def test_large_lookup_join_skips_hot_key_scan_with_precomputed_counts(
    spark, many_tasks
):
    df, get_eval_count = track_evaluations(skewed(spark))
    joined = join_lookup(
        df, skewed(spark).groupBy("key").count(), ["key"], rows_per_key="count"
    )
    assert get_largest_task_share(joined) < 0.12 and get_eval_count() == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_lines_are_validated_in_single_pass(spark):
    lines, get_eval_count = track_evaluations(
        skewed(spark).selectExpr("id AS line_id", "concat(key, ',Ada,36,A,1') AS line")
    )
    assert validate_customers(lines).filter("status = 'duplicate_id'").count() == 31_999
    assert get_eval_count() == 1
