"""Post-run validation that output tables are not empty."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tarnflow.errors import NoDataError
from tarnflow.storage.atomic import AtomicTable
from tarnflow.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputSize:
    """File and row counts of a table that passed validation."""

    file_count: int
    row_count: int


def check_output(table: Table | AtomicTable) -> DataFrame:
    """Return a single-row report with the table's `file_count`, `row_count` and `passed` flag.

    The check passes only if the table has readable rows; marker files, logs and empty data files
    are not enough. A missing table is treated as empty.
    """
    try:
        files_df = table.data_files()
        df = table.read()
    except NoDataError:
        files_df = df = table.spark.range(0)
    return df.agg(count("*").alias("row_count")).select(
        files_df.select(count("*")).scalar().alias("file_count"),
        "row_count",
        (col("row_count") > 0).alias("passed"),
    )


def check_outputs(tables: Mapping[str, Table | AtomicTable]) -> DataFrame:
    """Union the `check_output` reports of several tables, with each table's name in `target`."""
    report_dfs = (
        check_output(table).select(lit(name).alias("target"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def require_non_empty_output(table: Table | AtomicTable) -> OutputSize:
    """Return the table's file and row counts, or raise `NoDataError` if it has no rows."""
    report = check_output(table).first()
    if not report.passed:
        raise NoDataError(f"no rows at {table.path}, in {report.file_count} data files")
    log.info(
        "%s holds %d rows in %d files", table.path, report.row_count, report.file_count
    )
    return OutputSize(report.file_count, report.row_count)
