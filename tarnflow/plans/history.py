"""Track customer history using daily snapshots and the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnflow.functions.times import year_month
from tarnflow.jobs.customer_book import IncrementalCityStatistics, CurrentCustomerTable
from tarnflow.jobs.history import backfill_statistics
from tarnflow.operators.changes import CHANGE_ORDER, build_version_history
from tarnflow.operators.identity import cluster_identities
from tarnflow.operators.snapshots import count_band_transitions, diff_exports
from tarnflow.plans import _sql
from tarnflow.sources.feeds import CHANGES, EXTRACT, SNAPSHOTS
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.storage.table import Table


def statistics_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Backfill city statistics for each export date, optionally within a date range."""
    path = create_scratch_dir(spark, "daily_statistics")
    return backfill_statistics(
        SNAPSHOTS.read(spark, data_dir), path, start_date, end_date
    ).read()


STATISTICS_BACKFILL_SQL = f"""
SELECT extract_date, {_sql.CITY_AND_AGE}, {_sql.STATISTICS} FROM {_sql.DAILY_CUSTOMERS} GROUP BY ALL
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed customers from the daily snapshots."""
    return diff_exports(SNAPSHOTS.read(spark, data_dir))


SNAPSHOT_DIFF_SQL = f"""
WITH days AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM customer_snapshots GROUP BY 1),
later AS (
    SELECT extract_date, id, struct_pack(name, age, city, salary) AS b FROM {_sql.DAILY_CUSTOMERS}),
earlier AS (SELECT next_date AS extract_date, id, b AS a FROM later JOIN days USING (extract_date))
SELECT extract_date, id,
    CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
        CASE WHEN a.age IS DISTINCT FROM b.age THEN 'age' END,
        CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
        CASE WHEN a.salary IS DISTINCT FROM b.salary THEN 'salary' END) END AS changed_columns,
    unnest(coalesce(b, a))
FROM earlier FULL JOIN later USING (extract_date, id)
WHERE extract_date > {_sql.FIRST_DAY} AND a IS DISTINCT FROM b
"""


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly salary band transitions, including unchanged, new and departed customers."""
    return count_band_transitions(SNAPSHOTS.read(spark, data_dir))


BAND_TRANSITIONS_SQL = f"""
WITH later AS (
    SELECT id, {_sql.EXPORT_MONTH}, {_sql.SALARY_BAND} AS b
    FROM customer_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year_month ORDER BY extract_date DESC, landed_at DESC, row_id DESC) = 1),
months AS (
    SELECT year_month, lead(year_month) OVER (ORDER BY year_month) AS next_month
    FROM later GROUP BY 1),
earlier AS (SELECT id, next_month AS year_month, b AS a FROM later JOIN months USING (year_month))
SELECT year_month, coalesce(a, 'Absent') AS from_category, coalesce(b, 'Absent') AS to_category,
    count(*) AS customer_count
FROM earlier FULL JOIN later USING (id, year_month)
WHERE year_month > (SELECT min(year_month) FROM months) GROUP BY ALL
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed as an SCD Type 2 table with one row per customer version."""
    history_table = Table(spark, create_scratch_dir(spark, "customer_history"))
    history_table.overwrite(build_version_history(CHANGES.read(spark, data_dir)))
    return history_table.read()


CUSTOMER_HISTORY_SQL = """
WITH kept AS (
    SELECT id, changed_at,
        CASE WHEN op <> 'delete' THEN struct_pack(name, age, city, salary) END AS state
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1),
effective AS (
    FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at))
SELECT id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current, state.name, state.age, state.city, state.salary
FROM effective QUALIFY state IS NOT NULL
"""


def customer_upsert(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 2, 15)
) -> DataFrame:
    """Load the export, then merge changes in two batches split by arrival at `split_date`."""
    customer_table = _load_customer_table(spark, data_dir)
    changes = CHANGES.read(spark, data_dir)
    is_before_split = col("received_at") < lit(split_date).cast("timestamp_ntz")
    customer_table.apply(changes.filter(is_before_split))
    customer_table.apply(changes.filter(~is_before_split))
    return customer_table.read().drop(*CHANGE_ORDER)


CUSTOMER_UPSERT_SQL = f"SELECT *, {_sql.BANDS} FROM {_sql.CURRENT_CUSTOMERS}"


def incremental_city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build city statistics from the export, then update them incrementally in monthly batches."""
    customers = _load_customer_table(spark, data_dir)
    changes = CHANGES.read(spark, data_dir)
    statistics = IncrementalCityStatistics(
        customers, create_scratch_dir(spark, "book_statistics")
    )
    statistics.rebuild()
    received_month = year_month("received_at")
    for (month,) in sorted(changes.select(received_month).distinct().collect()):
        statistics.apply(changes.filter(received_month == month))
    return statistics.read()


INCREMENTAL_CITY_STATISTICS_SQL = f"""
SELECT {_sql.CITY_AND_AGE}, {_sql.STATISTICS} FROM {_sql.CURRENT_CUSTOMERS} GROUP BY ALL
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the IDs of duplicate registrations so that each person is counted once."""
    return cluster_identities(EXTRACT.read(spark, data_dir))


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY lower(trim(name, ' ')), age, city) AS other
    FROM customer_extract
    WHERE id IS NOT NULL AND trim(name, ' ') <> '' AND age IS NOT NULL AND city <> ''),
edges AS (SELECT id, other FROM links UNION SELECT other, id FROM links),
reached(id, origin) AS (
    SELECT id, id FROM customer_extract WHERE id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN edges USING (id) WHERE origin < other)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY id
"""


def _load_customer_table(spark: SparkSession, data_dir: str) -> CurrentCustomerTable:
    num_buckets = EXTRACT.task_count(spark, data_dir)
    table = CurrentCustomerTable(
        spark, create_scratch_dir(spark, "customer_book"), num_buckets
    )
    table.load(EXTRACT.read(spark, data_dir))
    return table
