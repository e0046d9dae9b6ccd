"""Reports on customer activity by category."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.categories import count_by_band, compute_daily_trend
from tarnflow.operators.sketches import (
    build_daily_customer_sketches,
    estimate_distinct_customers,
    find_frequent_values,
)
from tarnflow.plans import _sql
from tarnflow.sources.feeds import CATEGORY_RECORDS, SNAPSHOTS
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.storage.table import Table


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category and day, with daily share, rank and rolling 7-day total."""
    return compute_daily_trend(CATEGORY_RECORDS.read(spark, data_dir))


CATEGORY_DAILY_TREND_SQL = """
SELECT *, record_count / sum(record_count) OVER (PARTITION BY created_on) AS day_share,
    rank() OVER (PARTITION BY created_on ORDER BY record_count DESC)::INT AS day_rank,
    sum(record_count) OVER (
        PARTITION BY category ORDER BY created_on RANGE INTERVAL 6 DAY PRECEDING)::BIGINT
        AS week_count
FROM (SELECT category, created_at::DATE AS created_on, count(*) AS record_count
    FROM category_records WHERE created_at IS NOT NULL GROUP BY ALL)
"""


def category_by_band_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by category and the customer's bands as of each record's creation date."""
    return count_by_band(
        CATEGORY_RECORDS.read(spark, data_dir), SNAPSHOTS.read(spark, data_dir)
    )


CATEGORY_BY_BAND_ASOF_SQL = f"""
SELECT category, if(id IS NULL, 'Unmatched', {_sql.AGE_BAND}) AS age_category,
    if(id IS NULL, 'Unmatched', {_sql.SALARY_BAND}) AS salary_category,
    count(*) AS record_count, count(DISTINCT customer_id) AS customer_count
FROM category_records ASOF LEFT JOIN {_sql.DAILY_CUSTOMERS}
    ON customer_id = id AND created_at::DATE >= extract_date
GROUP BY ALL
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per category and day, then estimate daily and weekly distinct customers."""
    sketch_table = Table(spark, create_scratch_dir(spark, "customer_sketches"))
    sketch_table.overwrite(
        build_daily_customer_sketches(CATEGORY_RECORDS.read(spark, data_dir))
    )
    return estimate_distinct_customers(sketch_table.read())


def approx_frequent_categories(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent categories and their approximate counts, without counting the long tail."""
    return find_frequent_values(
        CATEGORY_RECORDS.read(spark, data_dir), "category", min_share
    )
