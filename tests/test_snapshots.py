"""Test shuffle behaviour and edge cases when diffing daily exports."""

from datetime import date, datetime

import pytest

from tarnflow.operators import snapshots
from tarnflow.operators.snapshots import diff_exports
from tarnflow.plans.history import SNAPSHOT_DIFF_SQL, snapshot_diff
from tarnflow.sources.feeds import SNAPSHOTS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    track_evaluations,
    get_final_plan,
    create_df,
)


def create_exports_df(spark, id_expr="id div 10"):
    """Create ten daily exports, using `id_expr` to map each row number to a customer id."""
    return spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id AS row_id",
        f"{id_expr} AS id",
        "'Ada' AS name",
        "36 AS age",
        "'A' AS city",
        "id div 25 AS salary",
        "date '2024-01-01' + int(id % 10) AS extract_date",
        "timestamp_ntz '2024-02-01' + make_dt_interval(0, 0, 0, id % 7) AS landed_at",
    )


@pytest.mark.parametrize("customer", ["id div 10", "if(id % 3 = 0, NULL, id div 10)"])
def test_diff_shuffles_by_customer_id_once(spark, customer):
    plan = get_final_plan(diff_exports(create_exports_df(spark, customer)))
    assert plan.count("Exchange hashpartitioning(id") == 1


def test_hot_key_detection_adds_no_extra_scan(spark):
    df, get_eval_count = track_evaluations(create_exports_df(spark))
    diff_exports(df).collect()
    assert get_eval_count() == 2


def test_hot_key_is_deduplicated_to_one_row_per_day_before_grouping(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path)
    hot_key_counts = []
    daily_customers = snapshots.daily_customers

    def daily_customers_spy(df, values):
        hot_key_counts.append(df.filter("id = 7").count())
        return daily_customers(df, values)

    monkeypatch.setattr(snapshots, "daily_customers", daily_customers_spy)
    id_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 101 > 0 THEN id div 10 END"
    create_exports_df(spark, id_expr).write.parquet(SNAPSHOTS.path(input_dir))
    assert_matches_sql(snapshot_diff(spark, input_dir), input_dir, SNAPSHOT_DIFF_SQL)
    assert hot_key_counts == [10]


def test_diff_handles_nulls_and_duplicates_and_counts_day_with_only_null_ids(spark):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    landed_at = datetime(2024, 1, 4)
    null_fields = (None,) * 4
    rows = [
        (1, 1, "Ada", 36, "A", 5, day1, landed_at),
        (2, 1, "Ada", 36, "A", 6, day1, None),
        (3, None, "Bo", 20, "B", 7, day2, landed_at),
        (4, 1, *null_fields, day3, landed_at),
        (5, 2, "Cy", 50, "C", 8, None, landed_at),
    ]
    assert to_multiset(
        diff_exports(create_df(spark, SNAPSHOTS.schema, rows * 2))
    ) == to_multiset(
        [
            (day2, 1, "removed", None, "Ada", 36, "A", 5),
            (day3, 1, "added", None, *null_fields),
        ]
    )


def test_diff_is_empty_without_exports(spark, empty_dir):
    assert_matches_sql(snapshot_diff(spark, empty_dir), empty_dir, SNAPSHOT_DIFF_SQL)
    undated = create_df(spark, SNAPSHOTS.schema, [(1, 1, *[None] * 6)])
    assert (
        diff_exports(undated).collect()
        == diff_exports(undated.limit(0)).collect()
        == []
    )
