"""Replay each feed through its streaming query, restarting the query between input batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.snapshots import CUSTOMER_VALUES
from tarnflow.plans import _sql
from tarnflow.sources.feeds import (
    CATEGORY_RECORDS,
    CHANGES,
    LAKE_OBJECTS,
    LINES,
    SNAPSHOTS,
)
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.streaming.categories import HourlyCountStream
from tarnflow.streaming.changes import (
    BandAlertStream,
    ChangeLogStream,
    CustomerUpsertStream,
)
from tarnflow.streaming.customers import DailyStatisticsStream, DetailStream
from tarnflow.streaming.refresh_watch import RefreshWatchStream
from tarnflow.streaming.replay import StartStreamFn, replay, split_by_arrival


def stream_customer_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming CSV lines, add age and salary bands, and append to the detail table."""
    stream = DetailStream(spark, create_scratch_dir(spark, "streamed_detail"))
    _replay(LINES.read(spark, data_dir), "line_id", stream.start)
    return stream.read().drop("object_name", "processed_date", "year_month")


STREAM_CUSTOMER_ETL_SQL = f"""
SELECT line_id, id, name, age, city, salary, {_sql.BANDS} FROM {_sql.PARSED_LINES}
"""


def stream_city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily city statistics as export rows arrive, including late-arriving rows."""
    stream = DailyStatisticsStream(spark, create_scratch_dir(spark, "daily_statistics"))
    _replay(SNAPSHOTS.read(spark, data_dir), "landed_at", stream.start)
    return stream.read()


STREAM_CITY_STATISTICS_SQL = f"""
SELECT extract_date, {_sql.CITY_AND_AGE}, {_sql.STATISTICS} FROM customer_snapshots GROUP BY ALL
"""


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC stream into a table of current customers with age and salary bands."""
    num_buckets = CHANGES.task_count(spark, data_dir)
    stream = CustomerUpsertStream(
        spark, create_scratch_dir(spark, "customer_book"), num_buckets
    )
    _replay(CHANGES.read(spark, data_dir), "received_at", stream.start)
    band_cols = ("age_category", "salary_category")
    return stream.read().select(
        "id", *CUSTOMER_VALUES, *band_cols, "change_id", "changed_at"
    )


STREAM_CUSTOMER_UPSERT_SQL = f"""
SELECT id, name, age, city, salary, {_sql.BANDS}, change_id, changed_at
FROM {_sql.LATEST_CHANGES} WHERE op <> 'delete'
"""


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once CDC feed into a log with one row per change."""
    num_partitions = CHANGES.task_count(spark, data_dir)
    stream = ChangeLogStream(
        spark, create_scratch_dir(spark, "change_log"), num_partitions
    )
    _replay(CHANGES.read(spark, data_dir), "received_at", stream.start)
    return stream.read()


STREAM_CHANGE_DEDUP_SQL = "SELECT DISTINCT * FROM customer_changes"


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming change moves a customer to a different salary band."""
    num_buckets = CHANGES.task_count(spark, data_dir)
    stream = BandAlertStream(
        spark, create_scratch_dir(spark, "band_alerts"), num_buckets
    )
    _replay(CHANGES.read(spark, data_dir), "received_at", stream.start)
    return stream.read()


STREAM_BAND_ALERTS_SQL = f"""
WITH applied AS (
    SELECT *, CASE WHEN op <> 'delete' THEN {_sql.SALARY_BAND} END AS band
    FROM (SELECT DISTINCT * FROM customer_changes)
    QUALIFY (changed_at, change_id)
        = max((changed_at, change_id)) OVER (PARTITION BY id ORDER BY received_at, change_id))
SELECT change_id, id, changed_at,
    lag(band) OVER (PARTITION BY id ORDER BY received_at, change_id) AS from_category,
    band AS to_category
FROM applied QUALIFY from_category <> to_category
"""


def stream_category_counts(
    spark: SparkSession, data_dir: str, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count records per category and hour, quarantining any that are late or lack a timestamp."""
    stream = HourlyCountStream(
        spark, create_scratch_dir(spark, "hourly_counts"), max_delay
    )
    _replay(CATEGORY_RECORDS.read(spark, data_dir), "landed_at", stream.start)
    return stream.read()


STREAM_CATEGORY_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, category, count(*) AS record_count
FROM category_records WHERE landed_at <= created_at + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_refresh_watch(
    spark: SparkSession, data_dir: str, deadline: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Report whether the detail table was refreshed within `deadline` of each CSV file landing."""
    stream = RefreshWatchStream(
        spark, create_scratch_dir(spark, "refresh_watch"), deadline
    )
    _replay(LAKE_OBJECTS.read(spark, data_dir), "last_modified", stream.start)
    return stream.read()


STREAM_REFRESH_WATCH_SQL = """
WITH landings AS (
    SELECT bucket_name, object_name, last_modified AS landed_at FROM lake_objects
    WHERE starts_with(object_name, 'raw/') AND ends_with(object_name, '.csv')),
commits AS (
    SELECT bucket_name AS bucket, last_modified FROM lake_objects
    WHERE starts_with(object_name, 'processed/customers_processed/_delta_log/')
        AND ends_with(object_name, '.json'))
SELECT landings.*,
    CASE WHEN last_modified <= landed_at + INTERVAL 60 MINUTE THEN last_modified END
        AS committed_at,
    committed_at IS NULL AS overdue
FROM landings ASOF LEFT JOIN commits ON bucket_name = bucket AND landed_at <= last_modified
"""


def _replay(feed_df: DataFrame, arrival_col: str, start_stream: StartStreamFn) -> None:
    replay(
        split_by_arrival(feed_df, arrival_col),
        create_scratch_dir(feed_df.sparkSession, "replay"),
        start_stream,
    )
