"""Data quality checks for exports and published tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnflow.jobs.intake import validate_and_route_exports
from tarnflow.operators.cities import standardize_cities, count_unmatched_cities
from tarnflow.operators.enrich import with_age_band
from tarnflow.operators.inspection import profile_columns
from tarnflow.operators.quality import check_deliveries, measure_delays, measure_drift
from tarnflow.operators.snapshots import list_export_dates, filter_by_export_dates
from tarnflow.operators.statistics import (
    reconcile_statistics,
    compute_salary_statistics,
)
from tarnflow.plans import _sql
from tarnflow.sources.feeds import CATEGORY_RECORDS, CHANGES, CITIES, EXTRACT, SNAPSHOTS
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.storage.table import Table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: null, blank and distinct counts, value range and max length."""
    return profile_columns(EXTRACT.read(spark, data_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({string_expr}, ' ') = '') AS blank_count,
        count(DISTINCT {name}) AS distinct_count, min({numeric_expr})::BIGINT AS min_value,
        max({numeric_expr})::BIGINT AS max_value, max(length({string_expr})) AS max_length
    FROM customer_extract"""
    for name, numeric_expr, string_expr in (
        ("id", "id", "NULL::VARCHAR"),
        ("name", "NULL", "name"),
        ("age", "age", "NULL::VARCHAR"),
        ("city", "NULL", "city"),
        ("salary", "salary", "NULL::VARCHAR"),
    )
)


def quality_gate(
    spark: SparkSession, data_dir: str, max_failure_rate: float = 0.2
) -> DataFrame:
    """Publish or quarantine each daily export based on five quality rules and return the report."""
    report = Table(spark, create_scratch_dir(spark, "quality_report"))
    published = Table(spark, create_scratch_dir(spark, "published"), ["extract_date"])
    quarantine = Table(spark, create_scratch_dir(spark, "held"), ["extract_date"])
    snapshots = SNAPSHOTS.read(spark, data_dir)
    cities = CITIES.read(spark, data_dir)
    validate_and_route_exports(
        snapshots, cities, report, published, quarantine, max_failure_rate
    )
    return report.read()


QUALITY_GATE_SQL = """
WITH flagged AS (
    SELECT extract_date, id IS NULL AS id_present,
        id IS NOT NULL AND count(*) OVER (PARTITION BY extract_date, id) > 1 AS id_unique,
        (age BETWEEN 0 AND 120) IS NOT TRUE AS age_valid, (salary > 0) IS NOT TRUE AS salary_valid,
        (city IN (SELECT city FROM cities)) IS NOT TRUE AS city_known
    FROM customer_snapshots)
SELECT extract_date, rule_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
    failed_rows * 5 <= checked_rows AS passed
FROM (UNPIVOT flagged ON COLUMNS(* EXCLUDE (extract_date)) INTO NAME rule_name VALUE fails)
GROUP BY 1, 2
"""


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize city names against the lookup table and save the unmatched names."""
    customers = EXTRACT.read(spark, data_dir)
    cities = CITIES.read(spark, data_dir)
    unmatched_table = Table(spark, create_scratch_dir(spark, "unmatched_cities"))
    unmatched_table.overwrite(count_unmatched_cities(customers, cities))
    return standardize_cities(
        customers.select("id", "name", "age", "salary", "city"), cities
    )


CITY_NAME_CLEANUP_SQL = """
WITH known AS (
    SELECT *, lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')) AS spelling FROM cities
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY city) = 1)
SELECT id, name, age, salary, e.city AS raw_city, known.city, province
FROM customer_extract e
LEFT JOIN known ON spelling = lower(regexp_replace(trim(e.city, ' '), ' +', ' ', 'g'))
"""


def daily_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily exports that are missing, late, or have unusually low or high row counts."""
    return check_deliveries(SNAPSHOTS.read(spark, data_dir))


DAILY_DELIVERY_CHECK_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series({_sql.FIRST_DAY}, {_sql.LAST_DAY}, INTERVAL 1 DAY))::DATE
        AS extract_date),
days AS (
    SELECT extract_date, count(row_id) AS row_count, count(DISTINCT id) AS customer_count,
        count(*) FILTER (landed_at::DATE > extract_date) AS late_rows,
        count(*) FILTER (date_trunc('month', landed_at) > extract_date) AS next_month_rows
    FROM calendar LEFT JOIN customer_snapshots USING (extract_date) GROUP BY 1)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
    WHEN row_count < 0.5 * avg(nullif(row_count, 0)) OVER recent THEN 'short'
    WHEN row_count > 1.5 * avg(nullif(row_count, 0)) OVER recent THEN 'surplus'
    ELSE 'ok' END AS status
FROM days WINDOW recent AS (ORDER BY extract_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's arrival delay distribution to show how long to wait for late data."""
    time_columns_by_feed = {
        CHANGES: ("changed_at", "received_at"),
        CATEGORY_RECORDS: ("created_at", "landed_at"),
        SNAPSHOTS: ("extract_date", "landed_at"),
    }
    reports = []
    for feed, time_columns in time_columns_by_feed.items():
        event_time, arrival_time = (
            col(name).cast("timestamp_ntz") for name in time_columns
        )
        delays = measure_delays(feed.read(spark, data_dir), event_time, arrival_time)
        reports.append(delays.select(lit(feed.name).alias("feed"), "*"))
    return reduce(DataFrame.union, reports)


FEED_ARRIVAL_DELAYS_SQL = """
WITH waits AS (
    SELECT 'customer_changes' AS feed, received_at - changed_at AS wait FROM customer_changes
    UNION ALL SELECT 'category_records', landed_at - created_at FROM category_records
    UNION ALL SELECT 'customer_snapshots', landed_at - extract_date FROM customer_snapshots)
SELECT feed, CASE WHEN wait < INTERVAL 0 SECOND THEN 'early'
        WHEN wait < INTERVAL 1 MINUTE THEN 'under_a_minute'
        WHEN wait < INTERVAL 1 HOUR THEN 'under_an_hour'
        WHEN wait < INTERVAL 1 DAY THEN 'under_a_day'
        WHEN wait < INTERVAL 7 DAY THEN 'under_a_week' ELSE 'later' END AS delay,
    count(*) AS row_count,
    sum(row_count) OVER (PARTITION BY feed ORDER BY min(wait))
        / sum(row_count) OVER (PARTITION BY feed) AS cumulative_share
FROM waits WHERE wait IS NOT NULL GROUP BY 1, 2
"""


def band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the age and salary band distributions to detect a broken feed."""
    return measure_drift(SNAPSHOTS.read(spark, data_dir))


BAND_DRIFT_SQL = """
WITH binned AS (
    SELECT extract_date, 'age' AS column_name, (age >= 30)::INT + (age >= 50)::INT AS bin
    FROM customer_snapshots
    UNION ALL
    SELECT extract_date, 'salary', (salary >= 40000)::INT + (salary >= 70000)::INT
    FROM customer_snapshots),
shares AS (
    SELECT extract_date, column_name, wanted,
        (count(*) FILTER (coalesce(bin, 3) = wanted) + 1) / (count(*) + 4) AS p
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS wanted FROM binned) GROUP BY 1, 2, 3),
paired AS (
    SELECT *, lag(extract_date) OVER days AS previous_date, lag(p) OVER days AS q FROM shares
    WINDOW days AS (PARTITION BY column_name, wanted ORDER BY extract_date))
SELECT extract_date, column_name, previous_date, sum((p - q) * ln(p / q)) AS drift
FROM paired WHERE previous_date IS NOT NULL GROUP BY ALL
"""


def stale_statistics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest export against statistics computed from the previous export."""
    snapshots = with_age_band(SNAPSHOTS.read(spark, data_dir))
    export_dates = list_export_dates(snapshots)
    stale_stats = compute_salary_statistics(
        filter_by_export_dates(snapshots, export_dates[-2:-1])
    )
    return reconcile_statistics(
        filter_by_export_dates(snapshots, export_dates[-1:]), stale_stats
    )


STALE_STATISTICS_AUDIT_SQL = f"""
WITH daily AS (
    SELECT dense_rank() OVER (ORDER BY extract_date DESC) AS recency, *
    FROM (SELECT extract_date, {_sql.CITY_AND_AGE}, {_sql.STATISTICS}
        FROM customer_snapshots GROUP BY ALL))
SELECT coalesce(d.city, s.city) AS city, coalesce(d.age_category, s.age_category) AS age_category,
    coalesce(d.customer_count, 0) AS detail_count, coalesce(s.customer_count, 0) AS stored_count,
    CASE WHEN stored_count = 0 THEN 'only_detail' WHEN detail_count = 0 THEN 'only_stored'
        WHEN detail_count = stored_count AND d.min_salary IS NOT DISTINCT FROM s.min_salary
            AND d.max_salary IS NOT DISTINCT FROM s.max_salary
            AND coalesce(abs(d.avg_salary - s.avg_salary), 0) < 0.000001 THEN 'match'
        ELSE 'differs' END AS status
FROM (FROM daily WHERE recency = 1) d FULL JOIN (FROM daily WHERE recency = 2) s
    ON d.city IS NOT DISTINCT FROM s.city AND d.age_category = s.age_category
"""
