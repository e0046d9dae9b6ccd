"""Ingest valid input into the data lake and quarantine invalid input with a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every

from tarnflow.operators.lines import ACCEPTED, CUSTOMER_HEADER, validate_customers
from tarnflow.operators.quality import check_rules
from tarnflow.operators.snapshots import filter_by_export_dates
from tarnflow.operators.uploads import get_latest_uploads, parse_records_by_header
from tarnflow.storage import files
from tarnflow.storage.scratch import temporary_results
from tarnflow.storage.table import Table

UPLOAD_COLUMNS = (*CUSTOMER_HEADER, "tier")


def quarantine_lines(
    lines_df: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Write valid CSV lines as typed customers; quarantine the rest with raw text and `reason`.

    Both tables retain `line_id` and `object_name`, so every row can be traced to its source file.
    """
    spark = lines_df.sparkSession
    files.require_disjoint_paths(spark, accepted_table.path, quarantine_table.path)
    lineage_cols = ("line_id", "object_name")
    status = col("status")
    with temporary_results(spark):
        validated_df = validate_customers(lines_df)
        accepted_table.overwrite(
            validated_df.filter(status == ACCEPTED).select(
                *lineage_cols, *CUSTOMER_HEADER
            )
        )
        rejected_df = validated_df.filter(status != ACCEPTED)
        quarantine_table.overwrite(
            rejected_df.select(*lineage_cols, "line", status.alias("reason"))
        )


def load_uploads(
    uploads_df: DataFrame, raw_table: Table, columns: Sequence[str] = UPLOAD_COLUMNS
) -> None:
    """Load the latest uploads into the raw table as strings, mapping columns by header name."""
    raw_table.overwrite(
        parse_records_by_header(get_latest_uploads(uploads_df), columns)
    )


def validate_and_route_exports(
    snapshots_df: DataFrame,
    cities_df: DataFrame,
    report_table: Table,
    published_table: Table,
    quarantine_table: Table,
    max_failure_rate: float = 0.2,
) -> None:
    """Write the `check_rules` report, publish dates that pass all rules and quarantine the rest."""
    files.require_disjoint_paths(
        snapshots_df.sparkSession,
        report_table.path,
        published_table.path,
        quarantine_table.path,
    )
    report_table.overwrite(check_rules(snapshots_df, cities_df, max_failure_rate))
    results = report_table.read().groupBy("extract_date").agg(every("passed")).collect()
    published_table.overwrite(
        filter_by_export_dates(snapshots_df, [day for day, passed in results if passed])
    )
    quarantine_table.overwrite(
        filter_by_export_dates(
            snapshots_df, [day for day, passed in results if not passed]
        )
    )
