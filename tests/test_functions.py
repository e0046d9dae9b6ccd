"""Tests for column expressions. The malformed numbers and CSV are synthetic test data."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, transform

from tarnflow.functions import csv_text, numbers, object_names, times
from tarnflow.functions.bands import AGE_BANDS, SALARY_BANDS, Bands
from tarnflow.session import session_settings
from tests.support import create_df


def apply(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def test_band_upper_bounds_are_exclusive_and_null_maps_to_last_band(spark):
    ages = {
        -1: "Young",
        29: "Young",
        30: "Middle",
        49: "Middle",
        50: "Senior",
        None: "Senior",
    }
    salaries = {
        39999: "Low",
        40000: "Medium",
        69999: "Medium",
        70000: "High",
        None: "High",
    }
    assert_maps(spark, AGE_BANDS.label, ages, "int")
    assert_maps(spark, SALARY_BANDS.label, salaries, "int")
    assert apply(spark, AGE_BANDS.label, [float("nan")], "double") == ["Senior"]


def test_bands_support_custom_null_label(spark):
    assert_maps(
        spark, lambda age: AGE_BANDS.label(age, "?"), {None: "?", 70: "Senior"}, "int"
    )


@pytest.mark.parametrize(
    "limits, labels", [((), "a"), ((1,), "a"), ((2, 1), "abc"), ((1, 1), "abc")]
)
def test_rejects_invalid_band_definitions(limits, labels):
    with pytest.raises(ValueError):
        Bands(limits, tuple(labels))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_and_returns_null_for_malformed_text(spark, ansi):
    invalid_cases = dict.fromkeys(
        ["", " ", "n/a", "NaN", "inf", "1e999", "48,500", "\t7", "7\n", "1d", "٣"]
    )
    integer_cases = {
        " +007 ": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "29.5": None,
        "4e2": None,
    }
    decimal_cases = {
        " -29.5 ": -29.5,
        ".5": 0.5,
        "5.": 5.0,
        "4.5E4": 45000.0,
        ".": None,
        "e5": None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, numbers.whole_number, invalid_cases | integer_cases)
        assert_maps(spark, numbers.decimal_number, invalid_cases | decimal_cases)


def test_type_width_finds_the_narrowest_type(spark):
    widths = {
        str(2**31 - 1): 0,
        str(-(2**31)): 0,
        str(2**31): 1,
        str(2**63): 2,
        "1.0": 2,
        "x": 3,
    }
    assert_maps(spark, numbers.type_width, widths)


@pytest.mark.parametrize(
    "values", [[2**63 - 1] * 9 + [-7], [-(2**63)] * 9 + [1, None], [None]]
)
def test_exact_sum_avoids_64_bit_overflow(spark, values):
    df = create_df(spark, "value bigint", [(value,) for value in values])
    (total,) = df.agg(numbers.exact_sum(col("value"))).first()
    assert total == (sum(filter(None, values)) or None)


def test_magnitude_slices_are_monotonic_and_bounded(spark):
    boundary_values = {
        sign * 2**exponent + offset
        for sign in (1, -1)
        for exponent in range(63)
        for offset in (-1, 0)
    }
    values = sorted(boundary_values | {-(2**63), 2**63 - 1})
    slices = apply(spark, numbers.magnitude_slice, values, "bigint")
    assert slices == sorted(slices)
    assert slices[-1] - slices[0] <= 128 * 128


def test_csv_text_matches_python_reader_on_complete_and_truncated_files(spark):
    rng, bodies = random.Random(0), []
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é𠀋"]
    for _ in range(400):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        for field_count in rng.choices(range(4), k=3):
            writer.writerow(
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(field_count)
            )
        bodies.append(buffer.getvalue()[: rng.randrange(50)].removesuffix("\r"))
    parsed = apply(
        spark, lambda body: transform(csv_text.records(body), csv_text.fields), bodies
    )
    assert parsed == [
        list(filter(None, csv.reader(io.StringIO(body, newline="")))) for body in bodies
    ]


def test_parses_field_with_one_million_escaped_quotes(spark):
    record = 'a,"' + 'x""' * 1_000_000 + '",b'
    assert apply(spark, csv_text.fields, [record]) == [["a", 'x"' * 1_000_000, "b"]]
    assert apply(spark, csv_text.records, [record + "\nc"]) == [[record, "c"]]
    assert apply(spark, csv_text.is_well_quoted, [record]) == [True]


def test_first_record_skips_the_byte_order_mark_and_empty_lines(spark):
    expected = {
        "\ufeff\r\n\na,b\r\nc": "a,b",
        "\ufeff": "",
        "": "",
        '"a\nb",c\nd': '"a\nb",c',
    }
    assert_maps(spark, csv_text.first_record, expected)


def test_quote_validation_follows_rfc_4180(spark):
    valid_cases = dict.fromkeys(["a,b", '"a,b",c', '"a""b"', '"",', '"a\\",b'], True)
    invalid_cases = dict.fromkeys(
        ['a"b', '"a"b', '"a', ' "a"', '"a""', '"a" ,b'], False
    )
    assert_maps(spark, csv_text.is_well_quoted, valid_cases | invalid_cases)


def test_partition_values_are_unescaped_once(spark):
    values = {
        "a%2fb%2Fc": "a/b/c",
        "50%252F": "50%2F",
        "a+b%20": "a+b ",
        "%C3%A9%": "%C3%A9%",
    }
    assert_maps(
        spark,
        object_names.partition_value,
        values | {object_names.NULL_PARTITION: None},
    )


def test_parent_folder_does_not_normalize_object_names(spark):
    assert_maps(
        spark,
        object_names.parent_folder,
        {"a": "", "é/b": "é/", "a//": "a//", "/𠀋": "/"},
    )


@pytest.mark.usefixtures("foreign_settings")
def test_datetime_expressions_ignore_session_time_zone(spark):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected_hours = {new_york_dst_gap_time: datetime(2024, 3, 10, 2)}
    assert_maps(spark, times.hour_start, expected_hours, "timestamp_ntz")
    assert_maps(
        spark, times.year_month, {date(2024, 3, 1): "2024-03", None: None}, "date"
    )
    near_month_start_utc = datetime(2024, 3, 1, 0, 30, tzinfo=UTC)
    assert_maps(
        spark, times.utc_year_month, {near_month_start_utc: "2024-03"}, "timestamp"
    )
