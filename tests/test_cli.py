"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import tarnflow
from tarnflow.cli import main
from tarnflow.jobs.customer_book import IncrementalCityStatistics, CurrentCustomerTable
from tarnflow.jobs.refresh import Lake
from tarnflow.plans import basics, history, intake, publishing, tables
from tarnflow.sources.feeds import (
    CATEGORY_RECORDS,
    CHANGES,
    EXTRACT,
    SNAPSHOTS,
    UPLOADS,
)
from tarnflow.storage.table import Table
from tests.support import assert_matches_sql, to_multiset, data_dir, data_files

pytestmark = pytest.mark.usefixtures("spark")


def run(*args, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([*args, *flags])


@pytest.fixture
def folder():
    return data_dir("sf0.001")


def test_failed_job_exits_with_code_1(tmp_path):
    paths = [f"--input-path={tmp_path}/absent.csv", f"--output-path={tmp_path}/detail"]
    command = [
        sys.executable,
        "-m",
        "tarnflow",
        "customer-etl",
        "--master=local[1]",
        *paths,
    ]
    source_root = Path(tarnflow.__file__).parents[1]
    result = subprocess.run(
        command, cwd=source_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1 and "customer-etl failed" in result.stderr


@pytest.mark.parametrize("flags", [[], ["--atomic"], ["--format=orc"]])
def test_customer_etl_logs_report_and_passes_output_check(tmp_path, caplog, flags):
    (tmp_path / "in.csv").write_text("id,name,age,city,salary\n1,Ada,36,A,50000\n")
    paths = {"input_path": tmp_path / "in.csv", "output_path": tmp_path / "detail"}
    check_args = ["check-output", *(flag for flag in flags if flag != "--atomic")]
    assert run(*check_args, table_path=tmp_path / "city_statistics") == 1
    assert run("customer-etl", *flags, **paths) == 0
    assert "Records: 1" in caplog.text and "'name': 'Ada'" in caplog.text
    assert run(*check_args, table_path=tmp_path / "city_statistics") == 0


def test_daily_and_extract_refresh_share_a_lake(spark, tmp_path, folder):
    lake = Lake(spark, str(tmp_path))
    assert (
        run(
            "daily-refresh",
            lake_root=tmp_path,
            customers=7,
            run_time="2024-02-01T03:00+07:00",
        )
        == 0
    )
    assert to_multiset(lake.tables.detail.read().select("year_month")) == to_multiset(
        [("2024-01",)] * 7
    )
    assert (
        run("extract-refresh", lake_root=tmp_path, input_path=EXTRACT.path(folder)) == 0
    )
    assert_matches_sql(
        lake.tables.statistics.read(), folder, publishing.EXTRACT_REFRESH_SQL
    )


def test_branch_refresh_ingests_uploads(spark, tmp_path, folder):
    assert (
        run("branch-refresh", lake_root=tmp_path, input_path=UPLOADS.path(folder)) == 0
    )
    statistics_df = Lake(spark, str(tmp_path)).tables.statistics.read()
    assert_matches_sql(statistics_df, folder, intake.BRANCH_UPLOAD_REFRESH_SQL)


def test_category_count_replaces_output_and_never_overwrites_input(
    spark, tmp_path, folder
):
    for column in ("customer_id", "category"):
        source = CATEGORY_RECORDS.path(folder)
        assert (
            run(
                "category-count", input_path=source, output_path=tmp_path, column=column
            )
            == 0
        )
    assert run("category-count", input_path=tmp_path, output_path=tmp_path) == 1
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), folder, publishing.CATEGORY_COUNT_JOB_SQL
    )


def test_backfill_writes_partitions_in_date_range(tmp_path, awkward_dir):
    paths = {"input_path": SNAPSHOTS.path(awkward_dir), "output_path": tmp_path}
    assert run("backfill", first_day="2024-02-27", last_day="2024-03-01", **paths) == 0
    partitions = sorted(path.name for path in tmp_path.glob("extract_date=*"))
    assert partitions == ["extract_date=2024-02-27", "extract_date=2024-02-29"]


def test_refresh_months_writes_all_snapshot_rows(spark, tmp_path, folder):
    assert (
        run("refresh-months", input_path=SNAPSHOTS.path(folder), output_path=tmp_path)
        == 0
    )
    assert (
        Table(spark, str(tmp_path)).read().count()
        == SNAPSHOTS.read(spark, folder).count()
    )


def test_merge_changes_succeeds_only_after_initial_load(spark, tmp_path, folder):
    table_path = str(tmp_path / "book")
    statistics_path = str(tmp_path / "statistics")
    merge_options = {
        "input_path": CHANGES.path(folder),
        "output_path": table_path,
        "statistics_path": statistics_path,
    }
    assert run("merge-changes", **merge_options) == 1
    assert (
        run("load-book", input_path=EXTRACT.path(folder), output_path=table_path) == 0
    )
    assert run("merge-changes", **merge_options) == 0
    statistics_df = IncrementalCityStatistics(
        CurrentCustomerTable(spark, table_path), statistics_path
    ).read()
    assert_matches_sql(statistics_df, folder, history.INCREMENTAL_CITY_STATISTICS_SQL)


def test_compact_and_erase_support_externally_written_table(
    spark, tmp_path, awkward_dir
):
    snapshots = SNAPSHOTS.read(spark, awkward_dir).drop("landed_at")
    snapshots.repartition(3).write.parquet(str(tmp_path), "append", "extract_date")
    table_options = {"table_path": tmp_path, "partition_by": "extract_date"}
    assert run("compact", **table_options) == 0
    assert len(data_files(tmp_path)) == len(list(tmp_path.glob("extract_date=*")))
    assert run("erase", changes_path=CHANGES.path(awkward_dir), **table_options) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), awkward_dir, tables.CUSTOMER_ERASURE_SQL
    )


def test_compact_rejects_mismatched_partition_columns(spark, tmp_path):
    df = spark.range(40).selectExpr("id", "id % 2 AS a", "id % 3 AS b")
    df.write.parquet(str(tmp_path), "append", ["a", "b"])
    files_before = data_files(tmp_path)
    for columns in (["a"], ["b", "a"], ["id"]):
        assert run("compact", "--partition-by", *columns, table_path=tmp_path) == 1
    assert data_files(tmp_path) == files_before


def test_stream_ingests_each_csv_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    detail_path = str(tmp_path / "detail")
    paths = {
        "input_path": input_dir,
        "output_path": detail_path,
        "checkpoint": tmp_path / "progress",
    }
    input_dir.mkdir()
    for customer_id in (1, 2):
        (input_dir / f"{customer_id}.csv").write_text(
            f"id,name,age,city,salary\r\n{customer_id},Al,9,A,5\r\n"
        )
        assert run("stream", "customer-etl", **paths) == 0
    (input_dir / "3.csv").write_text("id,name,salary,city,age\n3,Al,90000,A,25\n")
    assert run("stream", "customer-etl", **paths) == 1
    assert to_multiset(
        spark.read.parquet(detail_path).select("id", "salary")
    ) == to_multiset([(1, 5), (2, 5)])


def test_stream_ingests_parquet_feed(spark, tmp_path, folder):
    input_dir = str(tmp_path / "inbox")
    log_path = str(tmp_path / "log")
    CHANGES.read(spark, folder).write.parquet(input_dir)
    paths = {
        "input_path": input_dir,
        "output_path": log_path,
        "checkpoint": tmp_path / "progress",
    }
    assert run("stream", "change-log", **paths) == 0
    assert to_multiset(spark.read.parquet(log_path)) == to_multiset(
        CHANGES.read(spark, folder).distinct()
    )


def test_plan_command_prints_or_writes_result(spark, tmp_path, folder, capsys):
    assert run("plan", "city_statistics", data_dir=folder) == 0
    assert "avg_salary" in capsys.readouterr().out
    assert run("plan", "city_statistics", data_dir=folder, output_path=tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), folder, basics.CITY_STATISTICS_SQL
    )
