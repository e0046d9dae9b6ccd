"""Test CSV I/O and sample data generation. The edge-case strings are synthetic test data."""

import csv
from itertools import product

import pytest

from tarnflow.sources import csv_files
from tarnflow.sources.samples import create_dataframe, generate_sample_customers
from tests.support import to_multiset, data_files, create_df

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "\\N",
    "NULL",
    "a\r\nb",
    "\r",
    "\n",
    '"',
    '""',
    'a"',
    "a\\",
    '\\"',
    "#x",
    "\0",
    "\ufeffx",
    "\t",
    '",',
    "\u2028",
    "007",
    "𠀋" * 5000,
]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    df = create_df(spark, "a string, b string", product(EDGE_CASE_STRINGS, repeat=2))
    csv_files.write_csv(df, str(tmp_path), rows_per_file=25)
    assert to_multiset(
        csv_files.read_exported_csv(spark, str(tmp_path), df.schema)
    ) == to_multiset(df)


def test_each_exported_file_is_standard_csv_with_header(spark, tmp_path):
    rows = [(str(row_id), 'a "b",\r\n c\\') for row_id in range(20)]
    csv_files.write_csv(
        create_df(spark, "id string, name string", rows), str(tmp_path), rows_per_file=2
    )
    parsed_rows = []
    for name in data_files(tmp_path):
        with open(tmp_path / name, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["id", "name"] and len(records) <= 2
        parsed_rows += records
    assert to_multiset(parsed_rows) == to_multiset(rows)


def test_header_schema_mismatch_raises(spark, tmp_path):
    csv_files.write_csv(create_df(spark, "a int, b int", [(1, 2)]), str(tmp_path))
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_exported_csv(spark, str(tmp_path), "b int, a int").collect()


def test_schema_is_inferred_unless_declared(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,age,salary\n1,n/a,2.5\n2,30,4\n")
    inferred = csv_files.read_csv(spark, str(tmp_path))
    assert inferred.dtypes == [("id", "int"), ("age", "string"), ("salary", "double")]
    declared = csv_files.read_csv(
        spark, str(tmp_path), "id string, age int, salary double"
    )
    assert to_multiset(declared) == to_multiset([("1", None, 2.5), ("2", 30, 4.0)])


def test_lines_are_written_verbatim_with_one_header_per_file(spark, tmp_path):
    lines = [(line,) for line in ['1,"cut', "", " a\rb ", "\\"] * 5]
    csv_files.write_lines(
        create_df(spark, "line string", lines).repartition(3), str(tmp_path), ["h"]
    )
    assert all(
        (tmp_path / name).read_bytes().startswith(b"h\n")
        for name in data_files(tmp_path)
    )
    assert to_multiset(csv_files.read_lines(spark.read, str(tmp_path))) == to_multiset(
        lines + [("h",)] * 3
    )


def test_sample_customers_have_expected_values(spark):
    rows = sorted(to_multiset(generate_sample_customers(spark)))
    assert rows[0] == (1, "Customer_1", 21, "Bangkok", 30100)
    assert rows[1][3:] == ("Chiang Mai", 30200)
    assert rows[-1] == (1000, "Customer_1000", 20, "Bangkok", 130000)
    assert sum(row[4] for row in rows) == 80_050_000


def test_sample_salaries_exceed_int32_without_overflow(spark):
    assert (
        generate_sample_customers(spark, 22_000_000).groupBy().max("salary").first()[0]
        == 2_200_030_000
    )


def test_create_dataframe_infers_types_from_values(spark):
    df = create_dataframe(
        spark, [(1, "Ada", None), (2, None, 41)], ["id", "name", "age"]
    )
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("age", "bigint")]
    assert to_multiset(df) == to_multiset([(1, "Ada", None), (2, None, 41)])
