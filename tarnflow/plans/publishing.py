"""ETL jobs that transform raw files into published tables."""

import logging
import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnflow.jobs.counts import run_count_job
from tarnflow.jobs.customers import run_customer_job
from tarnflow.jobs.refresh import Lake, refresh_with_export, refresh_with_lines
from tarnflow.plans import _sql
from tarnflow.plans.basics import RUN_TIME
from tarnflow.sources.csv_files import write_csv
from tarnflow.sources.feeds import CATEGORY_RECORDS, EXTRACT, LINES
from tarnflow.storage import files
from tarnflow.storage.object_store import ObjectStore
from tarnflow.storage.scratch import create_scratch_dir

log = logging.getLogger(__name__)


def customer_etl(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the customer job on raw CSV files and return the published detail table."""
    lake = Lake(spark, create_scratch_dir(spark, "customer_etl"))
    refresh_with_lines(lake, LINES.read(spark, data_dir), run_time)
    return lake.tables.detail.read()


CUSTOMER_ETL_SQL = f"""
SELECT id, name, age, city, salary, {_sql.BANDS},
    TIMESTAMP '2024-03-05 02:00:00' AS processed_date, '2024-03' AS year_month
FROM {_sql.PARSED_LINES}
"""


def object_store_etl(
    spark: SparkSession,
    data_dir: str,
    store: ObjectStore | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Run the customer job against an S3-compatible bucket and return the published statistics.

    `store` and `bucket` default to values from the environment; setting only one is an error.
    If neither is set, the job falls back to the cluster's shared scratch directory. The `storage`
    column holds the URI scheme used. Object stores do not support renames, so the tables are
    published in atomic mode.
    """
    store = store or ObjectStore.from_environment()
    bucket = bucket or os.getenv("TARNFLOW_BUCKET")
    if bool(store) != bool(bucket):
        raise ValueError("give both an object store and a bucket, or neither")
    if store:
        store.attach(spark, bucket)
        root = f"s3a://{bucket}/tarnflow-{uuid.uuid4().hex}"
    else:
        root = create_scratch_dir(spark, "object_store_etl")
        log.warning("No object store and bucket are configured; using %s instead", root)
    lake = Lake(spark, root, atomic=True)
    refresh_with_lines(lake, LINES.read(spark, data_dir), RUN_TIME)
    scheme = files.qualify_path(spark, root).partition(":")[0]
    return lake.tables.statistics.read().withColumn("storage", lit(scheme))


# Expected result when the job falls back to a local directory.
OBJECT_STORE_ETL_SQL = f"""
SELECT {_sql.CITY_AND_AGE}, {_sql.STATISTICS}, 'file' AS storage
FROM {_sql.PARSED_LINES} GROUP BY ALL
"""


def customer_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV, run the customer job on it, and return the run report."""
    lake = Lake(spark, create_scratch_dir(spark, "customer_run_report"))
    export = EXTRACT.read(spark, data_dir)
    write_csv(export, lake.landing_path)
    report = run_customer_job(
        lake.landing_path, lake.tables, multiline=True, schema=export.schema
    )
    return report.sections().drop("processed_date", "year_month")


CUSTOMER_RUN_REPORT_SQL = f"""
WITH landed AS (
    SELECT id, nullif(name, '') AS name, age, nullif(city, '') AS city, salary
    FROM customer_extract),
leading_rows AS (
    SELECT row_number() OVER (ORDER BY id, name, age, city, salary) AS row_no, *
    FROM landed QUALIFY row_no <= 10),
figures AS (SELECT {_sql.CITY_AND_AGE}, {_sql.STATISTICS} FROM landed GROUP BY ALL)
SELECT *, (SELECT count(*) FROM landed) AS total_records FROM (
    SELECT 'raw' AS section, * FROM leading_rows
    UNION ALL BY NAME
    SELECT 'processed' AS section, *, {_sql.BANDS} FROM leading_rows
    UNION ALL BY NAME
    SELECT 'statistics' AS section, row_number() OVER (ORDER BY city, age_category) AS row_no, *
    FROM figures)
"""


def extract_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on the customer export and return the published statistics."""
    lake = Lake(spark, create_scratch_dir(spark, "extract_refresh"))
    refresh_with_export(lake, EXTRACT.read(spark, data_dir))
    return lake.tables.statistics.read()


EXTRACT_REFRESH_SQL = f"""
SELECT nullif(city, '') AS city, {_sql.AGE_BAND} AS age_category, {_sql.STATISTICS}
FROM customer_extract GROUP BY 1, 2
"""


def category_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity records per category and return the published counts."""
    output_path = create_scratch_dir(spark, "category_count_job")
    return run_count_job(spark, CATEGORY_RECORDS.path(data_dir), output_path).read()


CATEGORY_COUNT_JOB_SQL = (
    "SELECT category, count(*) AS count FROM category_records GROUP BY ALL"
)
