"""Run customer data lake jobs. The exit code is 0 on success and 1 on failure."""

import argparse
import dataclasses
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.errors import NoDataError
from tarnflow.jobs.branches import BranchRefresh
from tarnflow.jobs.counts import run_count_job
from tarnflow.jobs.customer_book import IncrementalCityStatistics, CurrentCustomerTable
from tarnflow.jobs.customers import CustomerTables, run_customer_job
from tarnflow.jobs.history import backfill_statistics, refresh_months
from tarnflow.jobs.output_check import require_non_empty_output
from tarnflow.jobs.refresh import (
    Lake,
    refresh_with_export,
    refresh_with_samples,
    with_retries,
)
from tarnflow.jobs.upkeep import TARGET_FILE_BYTES, compact, erase_customers
from tarnflow.layout import UPLOAD_LEDGER
from tarnflow.operators.changes import get_deleted_ids
from tarnflow.operators.lines import CUSTOMER_HEADER
from tarnflow.plans.catalog import discover_plans
from tarnflow.session import DELTA_SETTINGS, build_session
from tarnflow.sources import feeds
from tarnflow.sources.csv_files import read_records
from tarnflow.sources.samples import SAMPLE_SIZE
from tarnflow.storage import files
from tarnflow.storage.atomic import open_table
from tarnflow.storage.object_store import ObjectStore
from tarnflow.storage.partitioned import PartitionedTable
from tarnflow.storage.scratch import temporary_results
from tarnflow.storage.table import Table
from tarnflow.streaming.categories import HourlyCountStream
from tarnflow.streaming.changes import (
    BandAlertStream,
    ChangeLogStream,
    CustomerUpsertStream,
)
from tarnflow.streaming.customers import DailyStatisticsStream, DetailStream
from tarnflow.streaming.refresh_watch import RefreshWatchStream
from tarnflow.streaming.runtime import StreamConfig, create_stream_reader

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

# Maps each stream name to its class and Parquet input feed. A feed of None means CSV input.
_STREAM_REGISTRY = {
    "customer-etl": (DetailStream, None),
    "city-statistics": (DailyStatisticsStream, feeds.SNAPSHOTS),
    "customer-book": (CustomerUpsertStream, feeds.CHANGES),
    "change-log": (ChangeLogStream, feeds.CHANGES),
    "band-alerts": (BandAlertStream, feeds.CHANGES),
    "category-counts": (HourlyCountStream, feeds.CATEGORY_RECORDS),
    "refresh-watch": (RefreshWatchStream, feeds.LAKE_OBJECTS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, reusing the active Spark session if there is one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarnflow").setLevel(logging.INFO)
    try:
        spark = _create_spark_session(arguments)
        delay = timedelta(seconds=arguments.retry_delay)
        with_retries(lambda: arguments.run(spark, arguments), arguments.retries, delay)
    except Exception:
        log.exception("%s failed", arguments.command)
        return 1
    return 0


def _run_customer_etl(spark: SparkSession, arguments: Arguments) -> None:
    """Publish raw customer CSV as a detail table and city statistics."""
    paths = (arguments.output_path, arguments.statistics_path)
    run_customer_job(
        arguments.input_path,
        CustomerTables.at(spark, *paths, arguments.format, arguments.atomic),
        arguments.run_time,
        arguments.run_id,
        infer_types=arguments.infer_types,
        multiline=arguments.multiline,
        schema=StructType.fromDDL(arguments.schema) if arguments.schema else None,
    )


def _run_branch_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest new branch uploads into a lake, replacing data from superseded files."""
    tables = _build_lake(spark, arguments).tables
    tables.require_apart_from(arguments.input_path)
    ledger = Table(spark, files.child_path(arguments.lake_root, UPLOAD_LEDGER))
    BranchRefresh(tables, ledger).run(
        _read_input(spark, arguments, ledger.path), arguments.run_time
    )


def _run_daily_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Land generated customers in a lake, publish them and check the output."""
    refresh_with_samples(
        _build_lake(spark, arguments), arguments.customers, arguments.run_time
    )


def _run_extract_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Land a Parquet export in a lake as CSV, publish it and check the output."""
    lake = _build_lake(spark, arguments)
    lake.tables.require_apart_from(arguments.input_path)
    refresh_with_export(
        lake, _read_input(spark, arguments, lake.landing_path), arguments.run_time
    )


def _run_category_count(spark: SparkSession, arguments: Arguments) -> None:
    """Count rows per category in a Parquet dataset."""
    run_count_job(spark, arguments.input_path, arguments.output_path, arguments.column)


def _run_backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill city statistics for a date range from the daily snapshots."""
    snapshots = _read_input(spark, arguments, arguments.output_path)
    backfill_statistics(
        snapshots, arguments.output_path, arguments.first_day, arguments.last_day
    )


def _refresh_months(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite only the months of the detail table covered by a dated export."""
    refresh_months(
        _read_input(spark, arguments, arguments.output_path), arguments.output_path
    )


def _load_current_customers(spark: SparkSession, arguments: Arguments) -> None:
    """Initialize the current customer table from a full export."""
    table = CurrentCustomerTable(spark, arguments.output_path, arguments.buckets)
    table.load(_read_input(spark, arguments, table.path))


def _merge_changes(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a batch of changes into the current customer table."""
    table = CurrentCustomerTable(spark, arguments.output_path)
    if not table.edition():
        raise NoDataError(f"there is no book at {table.path}; run load-book first")
    target = (
        IncrementalCityStatistics(table, arguments.statistics_path)
        if arguments.statistics_path
        else table
    )
    target.apply(_read_input(spark, arguments, table.path))


def _check_output(spark: SparkSession, arguments: Arguments) -> None:
    """Fail if a table is missing or empty."""
    require_non_empty_output(open_table(spark, arguments.table_path, arguments.format))


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files of a partitioned table in place."""
    compact(_build_partitioned_table(spark, arguments), arguments.target_bytes)


def _erase(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a change feed's customer deletions to a partitioned table in place."""
    deleted_ids = get_deleted_ids(spark.read.parquet(arguments.changes_path))
    log.info(
        "Rewrote %d partitions",
        erase_customers(_build_partitioned_table(spark, arguments), deleted_ids),
    )


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming query over files arriving in a directory."""
    files.require_disjoint_paths(
        spark, arguments.input_path, arguments.output_path, arguments.checkpoint
    )
    stream_cls, feed = _STREAM_REGISTRY[arguments.name]
    reader = create_stream_reader(spark, arguments.batch_bytes)
    input_path = arguments.input_path
    if feed:
        stream_df = reader.schema(feed.schema).parquet(input_path)
    else:
        stream_df = read_records(reader, input_path, CUSTOMER_HEADER)
    config = StreamConfig(arguments.checkpoint, arguments.interval)
    stream_cls(spark, arguments.output_path).start(stream_df, config).awaitTermination()


def _run_plan(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined plan on a directory of feeds, and show or write its result."""
    if arguments.output_path:
        files.require_disjoint_paths(spark, arguments.data_dir, arguments.output_path)
    with temporary_results(spark):
        result = discover_plans()[arguments.name](spark, arguments.data_dir)
        if arguments.output_path:
            Table(spark, arguments.output_path).overwrite(result)
        else:
            result.show()


def _create_spark_session(arguments: Arguments) -> SparkSession:
    settings = DELTA_SETTINGS if getattr(arguments, "format", None) == "delta" else {}
    spark = SparkSession.getActiveSession() or build_session(
        f"tarnflow {arguments.command}", arguments.master, settings
    )
    env_overrides = (
        {"AWS_ENDPOINT_URL": arguments.s3_endpoint} if arguments.s3_endpoint else {}
    )
    if store := ObjectStore.from_environment({**os.environ, **env_overrides}):
        tls = store.tls if arguments.s3_tls is None else arguments.s3_tls
        dataclasses.replace(store, path_style=arguments.s3_path_style, tls=tls).attach(
            spark
        )
    return spark


def _read_input(
    spark: SparkSession, arguments: Arguments, output_path: str
) -> DataFrame:
    files.require_disjoint_paths(spark, arguments.input_path, output_path)
    return spark.read.parquet(arguments.input_path)


def _build_lake(spark: SparkSession, arguments: Arguments) -> Lake:
    return Lake(spark, arguments.lake_root, arguments.format, arguments.atomic)


def _build_partitioned_table(
    spark: SparkSession, arguments: Arguments
) -> PartitionedTable:
    return PartitionedTable(
        spark, arguments.table_path, arguments.partition_by, arguments.format
    )


def _build_parser() -> argparse.ArgumentParser:
    def create_parent_parser(
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    bool_action = argparse.BooleanOptionalAction
    common_opts = create_parent_parser()
    common_opts.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_opts.add_argument(
        "--retries", type=int, default=0, help="further attempts after a failure"
    )
    common_opts.add_argument(
        "--retry-delay", type=float, default=300, help="seconds between attempts"
    )
    common_opts.add_argument(
        "--s3-endpoint", help="S3-compatible store; by default AWS_ENDPOINT_URL"
    )
    common_opts.add_argument(
        "--s3-path-style", action=bool_action, default=True, help="bucket in the path"
    )
    common_opts.add_argument(
        "--s3-tls", action=bool_action, help="by default, as the endpoint's scheme says"
    )

    path_opts = create_parent_parser()
    path_opts.add_argument("--input-path", required=True)
    path_opts.add_argument("--output-path", required=True)
    format_opts = create_parent_parser()
    format_opts.add_argument(
        "--format", default="parquet", help="table format, such as orc or delta"
    )
    publish_opts = create_parent_parser(format_opts)
    publish_opts.add_argument(
        "--atomic", action="store_true", help="publish without renaming files"
    )
    publish_opts.add_argument(
        "--run-time", type=datetime.fromisoformat, help="by default now, in UTC"
    )
    lake_opts = create_parent_parser(publish_opts)
    lake_opts.add_argument("--lake-root", required=True)
    table_opts = create_parent_parser(format_opts)
    table_opts.add_argument("--table-path", required=True)
    partition_opts = create_parent_parser(table_opts)
    partition_opts.add_argument(
        "--partition-by", nargs="+", required=True, metavar="COLUMN"
    )

    parser = argparse.ArgumentParser(prog="tarnflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        command = subparsers.add_parser(
            name, parents=[*parents, common_opts], **help_kwargs
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("customer-etl", _run_customer_etl, path_opts, publish_opts)
    command.add_argument(
        "--statistics-path", help="by default city_statistics beside the output"
    )
    command.add_argument(
        "--run-id", help="lets a retry of this run skip a finished detail write"
    )
    command.add_argument(
        "--infer-types", action="store_true", help="take types from the values"
    )
    command.add_argument(
        "--schema", help="types to store, such as 'age int, joined_on date'"
    )
    command.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )
    command = add_command("branch-refresh", _run_branch_refresh, lake_opts)
    command.add_argument("--input-path", required=True)
    command = add_command("daily-refresh", _run_daily_refresh, lake_opts)
    command.add_argument(
        "--customers", type=int, default=SAMPLE_SIZE, help="how many to generate"
    )
    command = add_command("extract-refresh", _run_extract_refresh, lake_opts)
    command.add_argument("--input-path", required=True)
    command = add_command("category-count", _run_category_count, path_opts)
    command.add_argument("--column", default="category", help="the column to group by")
    command = add_command("backfill", _run_backfill, path_opts)
    command.add_argument("--first-day", type=date.fromisoformat)
    command.add_argument("--last-day", type=date.fromisoformat)
    add_command("refresh-months", _refresh_months, path_opts)
    command = add_command("load-book", _load_current_customers, path_opts)
    command.add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )
    command = add_command("merge-changes", _merge_changes, path_opts)
    command.add_argument(
        "--statistics-path", help="also keep the city statistics current there"
    )
    add_command("check-output", _check_output, table_opts)
    command = add_command("compact", _compact, partition_opts)
    command.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    command = add_command("erase", _erase, partition_opts)
    command.add_argument("--changes-path", required=True)
    command = add_command("stream", _run_stream, path_opts)
    command.add_argument(
        "name", choices=_STREAM_REGISTRY, metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--checkpoint", required=True, help="where the stream saves its progress"
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; by default catch up and stop"
    )
    command.add_argument(
        "--batch-bytes", type=int, help="the most input to take per batch"
    )
    command = add_command("plan", _run_plan)
    command.add_argument(
        "name", choices=sorted(discover_plans()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--data-dir", required=True)
    command.add_argument(
        "--output-path", help="store the result as Parquet instead of showing it"
    )
    return parser
