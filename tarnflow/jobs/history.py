"""Incrementally refresh selected daily or monthly partitions, leaving the others unchanged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tarnflow.jobs.customers import to_customer_detail
from tarnflow.layout import DETAIL_PARTITIONS
from tarnflow.operators.enrich import with_age_band, with_export_month
from tarnflow.operators.snapshots import daily_customers
from tarnflow.operators.statistics import CITY_AND_AGE, compute_salary_statistics
from tarnflow.storage.partitioned import PartitionedTable


def backfill_statistics(
    snapshots_df: DataFrame,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> PartitionedTable:
    """Backfill daily statistics from `start_date` to `end_date` inclusive (default: all dates).

    All dates are computed in one job, and each customer is counted once per day.
    """
    date_filter = lit(True)
    if start_date:
        date_filter &= col("extract_date") >= start_date
    if end_date:
        date_filter &= col("extract_date") <= end_date
    customers_df = daily_customers(
        snapshots_df.filter(date_filter), ["age", "city", "salary"]
    )
    stats_df = compute_salary_statistics(
        with_age_band(customers_df), ["extract_date", *CITY_AND_AGE]
    )
    history_table = PartitionedTable(snapshots_df.sparkSession, path, ["extract_date"])
    history_table.replace_partitions(stats_df, date_filter)
    return history_table


def refresh_months(exports_df: DataFrame, path: str) -> PartitionedTable:
    """Overwrite all detail partitions for the exported months, even for cities not exported."""
    detail_df = with_export_month(to_customer_detail(exports_df))
    months = [month for (month,) in detail_df.select("year_month").distinct().collect()]
    table = PartitionedTable(exports_df.sparkSession, path, DETAIL_PARTITIONS)
    table.replace_partitions(detail_df, col("year_month").isin(months))
    return table
