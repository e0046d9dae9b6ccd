"""Write, overwrite, read and maintain tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    xxhash64,
)

from tarnflow.jobs.history import refresh_months
from tarnflow.jobs.upkeep import (
    TARGET_FILE_BYTES,
    compact,
    erase_customers,
    get_partition_sizes,
    get_partition_statistics,
)
from tarnflow.layout import DETAIL_PARTITIONS
from tarnflow.operators.changes import get_deleted_ids
from tarnflow.operators.enrich import with_export_month
from tarnflow.operators.snapshots import list_export_dates, filter_by_export_dates
from tarnflow.plans import _sql
from tarnflow.sources.csv_files import read_exported_csv, write_csv
from tarnflow.sources.feeds import CHANGES, EXTRACT, EXTRACT_V2, SNAPSHOTS
from tarnflow.storage.partitioned import PartitionedTable
from tarnflow.storage.scratch import materialize, create_scratch_dir
from tarnflow.storage.table import Table


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to CSV and read it back, preserving every value."""
    customers_df = EXTRACT.read(spark, data_dir)
    path = create_scratch_dir(spark, "csv_export")
    write_csv(customers_df, path)
    return read_exported_csv(spark, path, customers_df.schema)


CSV_EXPORT_ROUND_TRIP_SQL = "SELECT * FROM customer_extract"


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest daily export, then fully overwrite it with the latest."""
    snapshots = with_export_month(SNAPSHOTS.read(spark, data_dir))
    table = Table(
        spark, create_scratch_dir(spark, "partitioned_overwrite"), DETAIL_PARTITIONS
    )
    export_dates = list_export_dates(snapshots)
    for dates in (export_dates[:1], export_dates[-1:]):
        table.overwrite(
            filter_by_export_dates(snapshots, dates).drop("extract_date", "landed_at")
        )
    return table.read()


PARTITIONED_OVERWRITE_SQL = f"""
SELECT row_id, id, name, age, nullif(city, '') AS city, salary, {_sql.EXPORT_MONTH}
FROM customer_snapshots WHERE extract_date = {_sql.LAST_DAY}
"""


def schema_merge_append(
    spark: SparkSession, data_dir: str, months: tuple[str, str] = ("2024-02", "2024-03")
) -> DataFrame:
    """Append both export versions to one table, one per month, merging their schemas."""
    table = Table(
        spark, create_scratch_dir(spark, "schema_merge_append"), ["year_month"]
    )
    for feed, month in zip((EXTRACT, EXTRACT_V2), months):
        table.append(feed.read(spark, data_dir).withColumn("year_month", lit(month)))
    return table.read()


SCHEMA_MERGE_APPEND_SQL = """
SELECT *, '2024-02' AS year_month FROM customer_extract
UNION ALL BY NAME
SELECT *, '2024-03' AS year_month FROM customer_extract_v2
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily exports and a file listing; return row, file and byte counts per partition."""
    table = _write_by_city_and_month(SNAPSHOTS.read(spark, data_dir))
    listing_table = Table(spark, create_scratch_dir(spark, "file_listing"))
    listing_table.overwrite(table.data_files())
    return get_partition_statistics(table, listing_table.read())


def partition_slice_read(
    spark: SparkSession, data_dir: str, city_and_month: tuple[str, str] | None = None
) -> DataFrame:
    """Write daily exports and read one partition, by default the largest city's latest month."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    table = _write_by_city_and_month(snapshots)
    city, month = city_and_month or _get_largest_city_and_last_month(snapshots)
    partition_df = table.read_partition(city=city, year_month=month)
    return partition_df.drop("landed_at")


PARTITION_SLICE_READ_SQL = f"""
WITH stored AS (SELECT * EXCLUDE (landed_at), {_sql.EXPORT_MONTH} FROM customer_snapshots),
wanted AS (
    SELECT city, max(year_month) AS year_month FROM stored WHERE city <> ''
    GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT * FROM stored SEMI JOIN wanted USING (city, year_month)
"""


def table_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write each daily export to separate files, compact each month, and return the metrics."""
    snapshots = with_export_month(SNAPSHOTS.read(spark, data_dir))
    table = PartitionedTable(
        spark, create_scratch_dir(spark, "table_compaction"), ["year_month"]
    )
    table.append(
        snapshots,
        partial(_repartition_by_day, shards=SNAPSHOTS.shard_count(spark, data_dir)),
    )
    before_df = get_partition_sizes(table).select(
        "year_month", col("file_count").alias("files_before")
    )
    before_df = materialize(before_df).rows
    compact(table, target_bytes)
    grouped_by_month = table.read().groupBy("year_month")
    return (
        grouped_by_month.agg(
            count("*").alias("row_count"), count_distinct("id").alias("customer_count")
        )
        .join(before_df, "year_month")
        .join(
            get_partition_sizes(table).toDF("year_month", "files_after", "bytes_after"),
            "year_month",
        )
    )


def monthly_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each month's last export, then overwrite only the latest export's partition."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    path = create_scratch_dir(spark, "monthly_refresh")
    export_dates = list_export_dates(snapshots)
    last_date_by_month = {(day.year, day.month): day for day in export_dates[:-1]}
    refresh_months(
        filter_by_export_dates(snapshots, list(last_date_by_month.values())), path
    )
    table = refresh_months(filter_by_export_dates(snapshots, export_dates[-1:]), path)
    return table.read().drop("extract_date", "landed_at")


MONTHLY_PARTITION_REFRESH_SQL = f"""
SELECT row_id, id, name, age, nullif(city, '') AS city, salary, {_sql.BANDS}, {_sql.EXPORT_MONTH}
FROM customer_snapshots QUALIFY extract_date = max(extract_date) OVER (PARTITION BY year_month)
"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily exports, then erase all rows of customers deleted in the CDC feed."""
    table = PartitionedTable(
        spark, create_scratch_dir(spark, "customer_erasure"), ["extract_date"]
    )
    table.overwrite(SNAPSHOTS.read(spark, data_dir))
    erase_customers(table, get_deleted_ids(CHANGES.read(spark, data_dir)))
    return table.read().drop("landed_at")


CUSTOMER_ERASURE_SQL = f"""
SELECT * EXCLUDE (landed_at) FROM customer_snapshots
ANTI JOIN (SELECT id FROM {_sql.LATEST_CHANGES} WHERE op = 'delete') USING (id)
"""


def _write_by_city_and_month(snapshots: DataFrame) -> PartitionedTable:
    spark = snapshots.sparkSession
    table = PartitionedTable(
        spark, create_scratch_dir(spark, "snapshots"), DETAIL_PARTITIONS
    )
    table.overwrite(with_export_month(snapshots))
    return table


def _get_largest_city_and_last_month(
    snapshots: DataFrame,
) -> tuple[str | None, str | None]:
    grouped_by_city = snapshots.filter(col("city") != "").groupBy("city")
    counts_df = grouped_by_city.agg(
        count("*").alias("rows"), F.max("extract_date").alias("extract_date")
    )
    largest = with_export_month(counts_df).orderBy(desc("rows"), "city").first()
    return (largest.city, largest.year_month) if largest else (None, None)


def _repartition_by_day(snapshots: DataFrame, shards: int) -> DataFrame:
    """Assign each export date its own Spark partitions to simulate separate daily loads."""
    export_dates = list_export_dates(snapshots)
    if not export_dates:
        return snapshots
    partitions_per_day = -(-shards // len(export_dates))
    offset = (
        array_position(lit(export_dates), col("extract_date")) - 1
    ) * partitions_per_day
    partition_id = offset + pmod(xxhash64("row_id"), lit(partitions_per_day))
    return snapshots.repartitionById(
        len(export_dates) * partitions_per_day, partition_id.cast("int")
    )
