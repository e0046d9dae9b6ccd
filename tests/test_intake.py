"""Tests for input validation before ingestion. The malformed CSV is synthetic test data."""

from datetime import date, datetime, timedelta

import pytest

from tarnflow.jobs.intake import (
    validate_and_route_exports,
    load_uploads,
    quarantine_lines,
)
from tarnflow.operators.cities import count_unmatched_cities
from tarnflow.operators.lines import CUSTOMER_HEADER
from tarnflow.operators.quality import check_deliveries
from tarnflow.operators.uploads import check_integrity, compare_headers, infer_schemas
from tarnflow.sources.feeds import CITIES, LINES, SNAPSHOTS, UPLOADS
from tarnflow.storage.table import Table
from tests.support import to_multiset, create_df

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def table_named(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name))


def create_uploads_df(spark, *bodies):
    rows = [(i, f"raw/{i}", NOON, len(body), body) for i, body in enumerate(bodies)]
    return create_df(spark, UPLOADS.schema, rows)


def test_each_line_is_accepted_or_quarantined_with_first_validation_error(
    spark, table_named
):
    expected_reasons = {
        '1,"cut': "bad_quoting",
        "x,Ada,36,A": "field_count",
        ",Ada,?,A,?": "bad_id",
        "1,Ada, ,A,?": "bad_age",
        '1,Ada,36,A,"48,500"': "bad_salary",
        '1,"Lee, ""Al""",, A,4.5e4': None,
        " +01,Ada,36,A,1": "duplicate_id",
    }
    lines = [
        (i, "f", line)
        for i, line in enumerate(
            [*expected_reasons, "", "  ", ",".join(CUSTOMER_HEADER)]
        )
    ]
    accepted = table_named("accepted")
    quarantine = table_named("quarantine")
    quarantine_lines(create_df(spark, LINES.schema, lines), accepted, quarantine)
    assert to_multiset(accepted.read()) == to_multiset(
        [(5, "f", 1, 'Lee, "Al"', None, " A", 45000.0)]
    )
    rejected = [(line, reason) for line, reason in expected_reasons.items() if reason]
    assert to_multiset(quarantine.read().select("line", "reason")) == to_multiset(
        rejected
    )


def test_upload_columns_are_mapped_by_header_name(spark, table_named):
    uploads = create_uploads_df(
        spark, '\ufeff AGE ,x,id,age\r\n\r\n36,,1,99,surplus\r\n"4\n1', "", "id\n"
    )
    load_uploads(uploads, table_named("raw"), ["id", "age", "tier"])
    assert to_multiset(table_named("raw").read()) == to_multiset(
        [(0, 1, "1", "36", None), (0, 2, None, "4\n1", None)]
    )


def test_single_nonconforming_value_widens_inferred_column_type(spark):
    uploads = create_uploads_df(
        spark, 'a,b,c, d,\n1,1,1,1\n" 2",2147483648,1e3,n/a,\n', ""
    )
    assert to_multiset(infer_schemas(uploads).drop("upload_id")) == to_multiset(
        [
            (1, "a", "int", 2),
            (2, "b", "bigint", 2),
            (3, "c", "double", 2),
            (4, " d", "string", 2),
            (5, "", "string", 0),
        ]
    )


def test_header_drift(spark):
    uploads = create_uploads_df(
        spark, 'ID, Name,Age ,"City",SALARY', "salary,z,,city,z,age", "", "age,age"
    )
    assert to_multiset(
        compare_headers(uploads, CUSTOMER_HEADER, ["age"])
    ) == to_multiset(
        [
            (0, "", "", False, False, True),
            (1, "id,name", "z,(unnamed)", True, True, True),
            (2, "id,name,age,city,salary", "", False, False, False),
            (3, "id,name,city,salary", "", False, True, False),
        ]
    )


def test_integrity_check_counts_bytes_and_detects_duplicates(spark):
    assert to_multiset(
        check_integrity(create_uploads_df(spark, "é", "", ""))
    ) == to_multiset(
        [
            (0, 2, "long", None, True),
            (1, 0, "complete", None, True),
            (2, 0, "complete", 1, True),
        ]
    )


def test_quality_check_publishes_day_at_threshold_and_quarantines_day_above_it(
    spark, table_named
):
    passing_day = date(2024, 1, 1)
    failing_day = date(2024, 1, 2)
    rows = [
        (
            day.day * 100 + i,
            i,
            "Ada",
            36,
            "A",
            int(i >= invalid_salary_count),
            day,
            NOON,
        )
        for day, invalid_salary_count in ((passing_day, 3), (failing_day, 4))
        for i in range(15)
    ]
    report, published, quarantine = map(table_named, ("report", "published", "held"))
    cities = create_df(spark, CITIES.schema, [("A", None)])
    validate_and_route_exports(
        create_df(spark, SNAPSHOTS.schema, rows), cities, report, published, quarantine
    )
    assert to_multiset(report.read().filter("NOT passed")) == to_multiset(
        [(failing_day, "salary_valid", 15, 4, False)]
    )
    assert (to_multiset(published.read()), to_multiset(quarantine.read())) == (
        to_multiset(rows[:15]),
        to_multiset(rows[15:]),
    )


@pytest.mark.parametrize(
    "size, status", [(1, "short"), (2, "ok"), (6, "ok"), (7, "surplus")]
)
def test_delivery_volume_thresholds_are_exclusive(spark, size, status):
    days = [NOON.date()] * 4 + [NOON.date() + timedelta(days=7)] * size
    df = create_df(
        spark,
        "id int, extract_date date, landed_at timestamp_ntz",
        [(1, d, NOON) for d in days],
    )
    report = check_deliveries(df).orderBy("extract_date").collect()
    assert [row.status for row in report] == ["ok", *["missing"] * 6, status]


def test_counts_unmatched_city_names(spark):
    city_names = [" NEW  ÅS ", "New As", "New As", "", None]
    customers = create_df(spark, "city string", [(city,) for city in city_names])
    unmatched_df = count_unmatched_cities(
        customers, create_df(spark, CITIES.schema, [("New Ås", None)])
    )
    assert to_multiset(unmatched_df) == to_multiset([("New As", 2), ("", 1)])
