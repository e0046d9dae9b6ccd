"""Individual steps of the customer job: scan, band, timestamp, count and inspect."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.enrich import (
    with_age_band,
    with_bands,
    with_export_month,
    with_salary_band,
    with_processing_time,
)
from tarnflow.operators.inspection import PREVIEW_ROWS, get_schema_report, preview
from tarnflow.operators.statistics import (
    count_groups,
    count_rows,
    compute_salary_statistics,
)
from tarnflow.plans import _sql
from tarnflow.sources.csv_files import read_csv, write_csv
from tarnflow.sources.feeds import EXTRACT, EXTRACT_V2, SNAPSHOTS
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.storage.table import Table

# Default processing timestamp, fixed so that plan results are reproducible.
RUN_TIME = datetime(2024, 3, 5, 2, tzinfo=UTC)


def city_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean, min and max salary per city and age band."""
    return compute_salary_statistics(with_age_band(EXTRACT.read(spark, data_dir)))


CITY_STATISTICS_SQL = f"""
SELECT {_sql.CITY_AND_AGE}, {_sql.STATISTICS} FROM customer_extract GROUP BY ALL
"""


def customer_preview(
    spark: SparkSession, data_dir: str, size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of customers with their bands and the total record count."""
    customers = EXTRACT.read(spark, data_dir)
    return preview(with_bands(customers), size, order_by=customers.columns)


CUSTOMER_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY id, name, age, city, salary)::INT AS row_no, *, {_sql.BANDS},
    count(*) OVER () AS total_records
FROM customer_extract QUALIFY row_no <= 10
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v2 export as CSV and read it back with a header and schema inference."""
    csv_df = _load_landed_export(spark, data_dir)
    return csv_df.withColumns(
        {name: csv_df[name].cast("bigint") for name in ("id", "salary")}
    )


CSV_SCAN_SQL = """
SELECT * REPLACE (nullif(city, '') AS city, nullif(tier, '') AS tier) FROM customer_extract_v2
"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the v2 export using the schema embedded in its Parquet files."""
    return Table(spark, EXTRACT_V2.path(data_dir)).read()


PARQUET_SCAN_SQL = "SELECT * FROM customer_extract_v2"


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV export's inferred schema after adding band and processing time columns."""
    return get_schema_report(
        with_processing_time(with_bands(_load_landed_export(spark, data_dir)))
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an age band to each customer record."""
    return with_age_band(EXTRACT.read(spark, data_dir))


AGE_BAND_SQL = f"SELECT *, {_sql.AGE_BAND} AS age_category FROM customer_extract"


def salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a salary band to each customer record."""
    return with_salary_band(EXTRACT.read(spark, data_dir))


SALARY_BAND_SQL = (
    f"SELECT *, {_sql.SALARY_BAND} AS salary_category FROM customer_extract"
)


def processing_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Add the processing timestamp and its UTC month to each customer record."""
    return with_processing_time(EXTRACT.read(spark, data_dir), run_time)


PROCESSING_STAMP_SQL = """
SELECT *, TIMESTAMP '2024-03-05 02:00:00' AS processed_date, '2024-03' AS year_month
FROM customer_extract
"""


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the export month for each row of the daily exports."""
    return with_export_month(
        SNAPSHOTS.read(spark, data_dir).select("row_id", "extract_date")
    )


YEAR_MONTH_SQL = (
    f"SELECT row_id, extract_date, {_sql.EXPORT_MONTH} FROM customer_snapshots"
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows across all daily exports."""
    return count_rows(SNAPSHOTS.read(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM customer_snapshots"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city and service tier."""
    return count_groups(EXTRACT_V2.read(spark, data_dir), ["city", "tier"])


GROUP_COUNT_SQL = (
    "SELECT city, tier, count(*) AS count FROM customer_extract_v2 GROUP BY ALL"
)


def _load_landed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_path = create_scratch_dir(spark, "csv_scan")
    write_csv(EXTRACT_V2.read(spark, data_dir), landing_path)
    return read_csv(spark, landing_path, multiLine=True, lineSep="\n")
