"""Incrementally refresh the customer tables from CSV files that branches upload and replace."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarnflow.jobs.customers import REQUIRED_COLUMNS, CustomerTables, to_customer_detail
from tarnflow.jobs.intake import UPLOAD_COLUMNS
from tarnflow.operators.enrich import with_processing_time
from tarnflow.operators.lines import cast_numeric_columns
from tarnflow.operators.statistics import compute_salary_statistics
from tarnflow.operators.uploads import (
    get_latest_uploads,
    validate_uploads,
    parse_records_by_header,
)
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.storage.table import Table


@dataclass(frozen=True)
class BranchRefresh:
    """Publishes the latest accepted upload of each object and records every upload in `ledger`.

    The ledger is written last, so the next run reprocesses the uploads of an interrupted run.
    """

    tables: CustomerTables
    ledger: Table

    def __post_init__(self) -> None:
        self.tables.require_apart_from(self.ledger.path)

    def run(self, uploads: DataFrame, run_time: datetime | None = None) -> None:
        """Ingest uploads that are not yet in the ledger; only their bodies are parsed.

        After an interrupted run, `uploads` must include all of that run's uploads.
        """
        ledger_df = self.ledger.read() if self.ledger.progress() else None
        if ledger_df is not None:
            uploads = uploads.join(ledger_df.select("upload_id"), "upload_id", "anti")
        with temporary_results(uploads.sparkSession):
            new_entries = materialize(validate_uploads(uploads, REQUIRED_COLUMNS))
            if ledger_df is not None and not new_entries.row_count:
                return
            updated_ledger_df = (
                new_entries.rows
                if ledger_df is None
                else ledger_df.unionByName(new_entries.rows)
            )
            active_ids = get_latest_uploads(
                updated_ledger_df.filter(col("accepted"))
            ).select("upload_id")
            active_ids = materialize(active_ids).rows

            records = parse_records_by_header(
                uploads.join(active_ids, "upload_id", "semi"), UPLOAD_COLUMNS
            )
            detail = with_processing_time(
                to_customer_detail(cast_numeric_columns(records)), run_time
            )
            if ledger_df is not None:
                self.tables.detail.finish_interrupted_write()
                retained_ids = active_ids.join(ledger_df, "upload_id", "semi")
                retained_df = self.tables.detail.read().join(
                    retained_ids, "upload_id", "semi"
                )
                detail = retained_df.unionByName(detail, allowMissingColumns=True)
            self.tables.replace_detail(detail)
            self.tables.replace_statistics(
                compute_salary_statistics(self.tables.detail.read())
            )
            self.ledger.overwrite(
                updated_ledger_df, progress={"new_uploads": new_entries.row_count}
            )
