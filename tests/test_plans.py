"""Test that every plan with equivalent SQL matches the result of that SQL in DuckDB."""

from pathlib import Path

import pytest

from tarnflow.plans import basics
from tarnflow.plans.catalog import discover_plans, get_equivalent_sql
from tests.support import assert_matches_sql, data_dir, get_final_plan

WITH_SQL = [
    pytest.param(plan, id=name)
    for name, plan in discover_plans().items()
    if get_equivalent_sql(plan)
]


@pytest.mark.parametrize("plan", WITH_SQL)
def test_plan_matches_sql_on_typical_feeds(spark, plan):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(plan(spark, input_dir), input_dir, get_equivalent_sql(plan))


@pytest.mark.usefixtures("foreign_settings", "without_broadcasts")
@pytest.mark.parametrize("plan", WITH_SQL)
def test_plan_matches_sql_on_edge_case_feeds(spark, awkward_dir, plan):
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, get_equivalent_sql(plan))


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in discover_plans() if f"| `{name}` |" not in plan_docs] == []


def test_city_statistics_reads_three_columns_and_shuffles_once(spark):
    plan = get_final_plan(basics.city_statistics(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<age:int,city:string,salary:bigint>" in plan
    assert plan.count("Exchange ") == 1
    assert "partial_avg" in plan


def test_schema_report_lists_inferred_and_added_columns(spark):
    report = basics.schema_report(spark, data_dir("sf0.01")).collect()
    assert [row.ordinal for row in report] == list(range(1, 11))
    assert ", ".join(f"{row.column_name} {row.data_type}" for row in report) == (
        "id bigint, age int, city string, salary bigint, tier string, joined_on date, "
        "age_category string, salary_category string, processed_date timestamp, year_month string"
    )
