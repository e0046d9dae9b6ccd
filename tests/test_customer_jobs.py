"""Tests for the customer ETL job, the daily refresh, and output validation."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tarnflow.errors import (
    StorageUnavailableError,
    NoDataError,
    OverlappingPathsError,
    SchemaMismatchError,
)
from tarnflow.jobs.customers import CustomerTables, publish_customers, run_customer_job
from tarnflow.jobs.output_check import (
    OutputSize,
    check_outputs,
    require_non_empty_output,
)
from tarnflow.jobs.refresh import (
    Lake,
    publish_and_validate,
    refresh_with_export,
    refresh_with_samples,
    with_retries,
)
from tarnflow.session import session_settings
from tarnflow.sources.samples import generate_sample_customers
from tarnflow.storage.table import Table
from tests.support import (
    to_multiset,
    data_files,
    fail_once,
    inject_task_failure,
    create_df,
)

RUN_TIME = datetime(2024, 2, 1, 0, 30, tzinfo=UTC)

# Expected statistics for the 1,000 sample customers, with means rounded to four decimal places.
SAMPLE_STATISTICS = [
    ("Bangkok", "Young", 67, 78726.8657, 30100, 130000),
    ("Bangkok", "Middle", 134, 79450.0, 31000, 127900),
    ("Bangkok", "Senior", 133, 81321.0526, 33100, 129700),
    ("Chiang Mai", "Young", 67, 78213.4328, 30200, 125900),
    ("Chiang Mai", "Middle", 133, 79321.0526, 31100, 127700),
    ("Chiang Mai", "Senior", 133, 81578.9474, 33200, 129800),
    ("Phuket", "Young", 66, 78409.0909, 30300, 125700),
    ("Phuket", "Middle", 133, 79578.9474, 31200, 127800),
    ("Phuket", "Senior", 134, 81450.0, 33000, 129900),
]


@pytest.fixture
def tables(spark, tmp_path):
    return CustomerTables.at(spark, str(tmp_path / "out" / "detail"))


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "customers.csv"


@pytest.mark.parametrize("atomic", [False, True])
def test_daily_refresh_produces_expected_statistics_on_rerun(spark, tmp_path, atomic):
    lake = Lake(spark, str(tmp_path / "lake"), atomic=atomic)
    refresh_with_samples(lake, 5000, RUN_TIME - timedelta(days=1))
    assert refresh_with_samples(lake, run_time=RUN_TIME) == OutputSize(
        file_count=3, row_count=1000
    )
    statistics_df = lake.tables.statistics.read().withColumn(
        "avg_salary", F.round("avg_salary", 4)
    )
    assert to_multiset(statistics_df) == to_multiset(SAMPLE_STATISTICS)
    band_counts = (
        lake.tables.detail.read().groupBy("year_month", "salary_category").count()
    )
    assert to_multiset(band_counts) == to_multiset(
        [("2024-02", "Low", 99), ("2024-02", "Medium", 300), ("2024-02", "High", 601)]
    )


def test_empty_refresh_fails(spark, tmp_path):
    with pytest.raises(NoDataError):
        refresh_with_samples(Lake(spark, str(tmp_path)), 0)


def test_empty_refresh_does_not_block_next_run(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    with pytest.raises(NoDataError):
        refresh_with_samples(lake, 0)
    assert refresh_with_samples(lake, 10).row_count == 10


def test_refresh_fails_when_storage_is_unavailable(spark, raw):
    raw.write_text("a file, not a folder")
    for root in ("no-such-scheme://lake", str(raw)):
        with pytest.raises(StorageUnavailableError):
            refresh_with_samples(Lake(spark, root))


def test_export_missing_required_column_writes_nothing(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="missing columns: salary"):
        refresh_with_export(
            Lake(spark, str(tmp_path)), generate_sample_customers(spark).drop("salary")
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.usefixtures("foreign_settings")
@pytest.mark.parametrize("infer_types", [False, True])
def test_malformed_numbers_are_banded_and_extra_columns_pass_through(
    tables, raw, infer_types
):
    # Synthetic CSV with deliberately malformed values.
    raw.write_bytes(
        b"\xef\xbb\xbfcity,age,salary,acct.no\r\nA,n/a,9000,x\r\nA,50,80000,y\r\n\r\n,29.5,?,z\r\n"
    )
    report = run_customer_job(str(raw), tables, RUN_TIME, infer_types=infer_types)
    detail_df = tables.detail.read().select(
        "`acct.no`", "age_category", "salary_category", "year_month"
    )
    assert to_multiset(detail_df) == to_multiset(
        [
            ("x", "Senior", "Low", "2024-02"),
            ("y", "Senior", "High", "2024-02"),
            ("z", "Young", "High", "2024-02"),
        ]
    )
    assert to_multiset(tables.statistics.read()) == to_multiset(
        [("A", "Senior", 2, 44500, 9000, 80000), (None, "Young", 1, None, None, None)]
    )
    assert (report.record_count, len(report.preview)) == (3, 3)
    assert report.input_schema.names == ["city", "age", "salary", "acct.no"]
    assert "processed_date: timestamp" in str(report)


@pytest.mark.parametrize("infer_types", [False, True])
def test_unnamed_index_column_passes_through(tables, raw, infer_types):
    raw.write_text(",age,city,salary\nfirst,30,A,1\n")
    run_customer_job(str(raw), tables, infer_types=infer_types)
    assert to_multiset(tables.detail.read().select("_c0", "age")) == to_multiset(
        [("first", 30)]
    )


def test_quoted_header_is_not_read_as_data(tables, raw):
    raw.write_text('"age","city","salary"\n"30","A","1"\n')
    assert run_customer_job(str(raw), tables).record_count == 1


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize("index", ["", ","])
def test_rejects_files_with_mismatched_headers(tables, tmp_path, infer_types, index):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{index}age,city,salary\n{index}30,A,1\n")
    (tmp_path / "in" / "b.csv").write_text(f"{index}salary,city,age\n{index}1,B,30\n")
    with pytest.raises(Exception, match="header"):
        run_customer_job(str(tmp_path / "in"), tables, infer_types=infer_types)


@pytest.mark.parametrize("split_bytes", [20, 2**20])
def test_header_validation_checks_only_first_line_of_each_file(
    spark, tables, tmp_path, split_bytes
):
    (tmp_path / "in").mkdir()
    header_like_lines = "AGE,CITY,SALARY\nsalary,city,age\n" * 3
    (tmp_path / "in" / "a.csv").write_text(
        f"age,city,salary\n{header_like_lines}age,city,salary\n30,A,1\n"
    )
    (tmp_path / "in" / "b.csv").write_text('\n"Age", City,SALARY\r\n31,B,2\r\n')
    split_settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 1,
        "minPartitionNum": 1,
    }
    with session_settings(
        spark, {f"spark.sql.files.{name}": v for name, v in split_settings.items()}
    ):
        report = run_customer_job(
            str(tmp_path / "in"), tables, header=["age", "city", "salary"]
        )
    assert report.record_count == 8


@pytest.mark.parametrize("options", [{}, {"infer_types": True}, {"multiline": True}])
def test_job_preserves_existing_schema_and_rejects_lossy_casts(
    spark, tmp_path, raw, options
):
    lake = Lake(spark, str(tmp_path / "lake"))
    refresh_with_samples(lake, 50)
    original_schema = lake.tables.detail.schema()
    assert (
        run_customer_job(lake.landing_path, lake.tables, **options).record_count == 50
    )

    raw.write_text(f"id,name,age,city,salary\n1,,36.0,A,{2**63 - 2}\n2,,,A,\n")
    run_customer_job(str(raw), lake.tables, **options)
    raw.write_text("id,name,age,city,salary\n3,Al,29.5,A,1\n")
    with pytest.raises(Exception, match="'age' is of type int and cannot hold 29.5"):
        run_customer_job(str(raw), lake.tables, **options)
    stored_df = lake.tables.detail.read().select("id", "age", "salary")
    assert to_multiset(stored_df) == to_multiset([(1, 36, 2**63 - 2), (2, None, None)])
    assert lake.tables.detail.schema() == original_schema


def test_report_shows_raw_rows_processed_rows_and_statistics_in_order(tables, raw):
    records = "".join(f"{i},30,c{i:02},5\n" for i in range(25, 0, -1))
    raw.write_text(f"id,age,city,salary\n{records}")
    report_text = str(run_customer_job(str(raw), tables, RUN_TIME))
    expected_parts = [
        str(raw),
        "{'id': 1, 'age': 30.0, 'city': 'c01', 'salary': 5.0}",
        "Records: 25",
        tables.detail.path,
        "'year_month': '2024-02'",
        tables.statistics.path,
        "{'city': 'c20', 'age_category': 'Middle', 'customer_count': 1,",
    ]
    assert sorted(expected_parts, key=report_text.index) == expected_parts
    assert report_text.count("{'id': ") == 20 and "'c21'" not in report_text


def test_rerun_is_idempotent_and_preserves_existing_columns(tables, raw):
    raw.write_text("id,name,age,city,salary\n1,Ada,36,A,50000\n")
    run_customer_job(str(raw), tables, RUN_TIME)
    raw.write_text("id,age,city,salary,tier\n2,41,B,1,gold\n")
    run_outputs = []
    for _ in range(2):
        run_customer_job(str(raw), tables, RUN_TIME)
        run_outputs.append(
            (to_multiset(tables.detail.read()), to_multiset(tables.statistics.read()))
        )
    assert run_outputs[0] == run_outputs[1]
    assert to_multiset(
        tables.detail.read().select("id", "name", "tier")
    ) == to_multiset([(2, None, "gold")])


def test_statistics_path_defaults_to_sibling_of_detail_table(spark):
    assert (
        CustomerTables.at(spark, "/lake/detail/").statistics.path
        == "/lake/city_statistics"
    )


@pytest.mark.parametrize(
    "other", ["/lake/d", "/lake/d/", "file:/lake/x/../d", "/lake/d/s", "/lake", "/"]
)
def test_rejects_equal_or_nested_output_paths(spark, other):
    CustomerTables.at(spark, "/lake/d", "/lake/d2")
    with pytest.raises(OverlappingPathsError):
        CustomerTables.at(spark, "/lake/d", other)


def test_rejects_input_path_inside_output_path(tables):
    with pytest.raises(OverlappingPathsError):
        run_customer_job(tables.detail.path + "/raw.csv", tables)


def test_retry_resumes_after_detail_write(spark, tables, monkeypatch):
    publish_customers(generate_sample_customers(spark, 30), tables, run_id="monday")
    fail_once(monkeypatch, CustomerTables, "replace_statistics")
    with pytest.raises(RuntimeError):
        publish_and_validate(generate_sample_customers(spark), tables, run_id="tuesday")
    assert {row.status for row in tables.audit().collect()} == {
        "differs",
        "only_detail",
    }
    files_before_retry = data_files(tables.detail.path)

    publish_and_validate(
        inject_task_failure(generate_sample_customers(spark)), tables, run_id="tuesday"
    )
    assert {row.status for row in tables.audit().collect()} == {"match"}
    assert data_files(tables.detail.path) == files_before_retry


def test_raises_last_error_when_retries_are_exhausted():
    divisors = [0, 1, 0, 0, 1]
    assert with_retries(lambda: 6 // divisors.pop(0), delay=timedelta(0)) == 6
    with pytest.raises(ZeroDivisionError):
        with_retries(lambda: 6 // divisors.pop(0), delay=timedelta(0))
    assert divisors == [1]


def test_output_check_requires_readable_rows(spark, tmp_path):
    df = create_df(spark, "id int, city string", [(1, "A"), (1, "A"), (2, None)])
    names = ("filled", "flat", "partitioned", "foreign", "markers", "missing")
    targets = {name: Table(spark, str(tmp_path / name)) for name in names}
    Table(spark, targets["filled"].path, ["city"]).overwrite(df)
    Table(spark, targets["partitioned"].path, ["city"]).overwrite(df.limit(0))
    targets["flat"].overwrite(df.limit(0))
    df.limit(0).write.partitionBy("city").parquet(targets["foreign"].path)
    df.write.parquet(str(tmp_path / "markers" / "_temporary"))

    expected_failures = [(name, int(name == "flat"), 0, False) for name in names[1:]]
    assert to_multiset(check_outputs(targets)) == to_multiset(
        [("filled", 2, 3, True), *expected_failures]
    )
    for name in names[1:]:
        with pytest.raises(NoDataError, match=name):
            require_non_empty_output(targets[name])
