"""Daily lake refresh: check connectivity, land customers as CSV, publish and validate output."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tarnflow.functions.columns import require_columns
from tarnflow.jobs.customers import (
    REQUIRED_COLUMNS,
    CustomerTables,
    RunReport,
    publish_customers,
    run_customer_job,
)
from tarnflow.jobs.output_check import OutputSize, require_non_empty_output
from tarnflow.layout import DETAIL_PREFIX, LANDED_CUSTOMERS, STATISTICS_PREFIX
from tarnflow.operators.lines import CUSTOMER_HEADER
from tarnflow.sources.csv_files import read_exported_csv, write_csv, write_lines
from tarnflow.sources.samples import SAMPLE_SIZE, generate_sample_customers
from tarnflow.storage import files

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Lake:
    """A data lake with the standard directory layout under `root`."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    atomic: bool = False

    @property
    def landing_path(self) -> str:
        """The landing directory for CSV files."""
        return files.child_path(self.root, LANDED_CUSTOMERS)

    @property
    def tables(self) -> CustomerTables:
        """The published tables."""
        paths = (
            files.child_path(self.root, prefix)
            for prefix in (DETAIL_PREFIX, STATISTICS_PREFIX)
        )
        return CustomerTables.at(self.spark, *paths, self.table_format, self.atomic)


def refresh_with_samples(
    lake: Lake, sample_size: int = SAMPLE_SIZE, run_time: datetime | None = None
) -> OutputSize:
    """Run the full pipeline on generated customers as an end-to-end smoke test of the lake."""
    files.require_reachable(lake.spark, lake.root)
    sample_df = generate_sample_customers(lake.spark, sample_size)
    write_csv(sample_df, lake.landing_path)
    # Inferred types vary with the sample size, so pass a schema to keep the stored types stable.
    run_customer_job(
        lake.landing_path,
        lake.tables,
        run_time,
        infer_types=True,
        schema=sample_df.schema,
    )
    return validate_tables(lake.tables)


def refresh_with_export(
    lake: Lake, export_df: DataFrame, run_time: datetime | None = None
) -> OutputSize:
    """Land a typed export, which may contain dirty strings, and publish from the landed files."""
    require_columns(export_df, REQUIRED_COLUMNS)
    files.require_reachable(lake.spark, lake.root)
    write_csv(export_df, lake.landing_path)
    landed_df = read_exported_csv(lake.spark, lake.landing_path, export_df.schema)
    return publish_and_validate(landed_df, lake.tables, run_time)


def refresh_with_lines(
    lake: Lake, lines_df: DataFrame, run_time: datetime | None = None
) -> RunReport:
    """Land raw CSV lines that have the standard columns, and run the customer job on the files."""
    files.require_reachable(lake.spark, lake.root)
    write_lines(lines_df, lake.landing_path, CUSTOMER_HEADER)
    return run_customer_job(
        lake.landing_path, lake.tables, run_time, header=CUSTOMER_HEADER
    )


def publish_and_validate(
    customers_df: DataFrame,
    tables: CustomerTables,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> OutputSize:
    """Publish the customer tables, then check them with `validate_tables`."""
    publish_customers(customers_df, tables, run_time, run_id)
    return validate_tables(tables)


def validate_tables(tables: CustomerTables) -> OutputSize:
    """Return the detail table's size, or raise `NoDataError` if either table is empty."""
    detail_size = require_non_empty_output(tables.detail)
    require_non_empty_output(tables.statistics)
    return detail_size


def with_retries(
    func: Callable[[], Result],
    max_retries: int = 1,
    delay: timedelta = timedelta(minutes=5),
) -> Result:
    """Call `func`, retrying up to `max_retries` times on failure with `delay` between attempts."""
    for attempt in range(1, max_retries + 1):
        try:
            return func()
        except Exception as error:
            log.error(
                "Attempt %d failed and will be repeated in %s: %s",
                attempt,
                delay,
                error,
            )
            time.sleep(delay.total_seconds())
    return func()
