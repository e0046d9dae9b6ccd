"""Shared test helpers."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_dir(name: str) -> str:
    """Return the path of the named dataset directory under `TEST_DATA_DIR`."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows_close(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(to_multiset(rows).elements(), key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet dataset in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result. Timestamps are compared in UTC."""
    expected = run_sql(folder, sql)
    actual = result_df.toArrow()
    actual_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in actual.schema
    ]
    expected_fields = [(field.name, field.type) for field in expected.schema]
    assert actual_fields == expected_fields, f"{actual_fields} != {expected_fields}"
    assert_rows_close(
        arrow_to_tuples(actual.cast(pa.schema(actual_fields))),
        arrow_to_tuples(expected),
    )


def data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each `part-*` file under a local directory to its modification time."""
    part_files = (path for path in Path(folder).rglob("part-*") if path.is_file())
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in part_files
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def track_evaluations(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of `df` and a function that reports how many times it was evaluated."""
    row_count = df.count()
    rows_processed = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    return (
        df.mapInArrow(count_rows, df.schema),
        lambda: rows_processed.value / row_count,
    )


def inject_task_failure(df: DataFrame, condition: str = "true") -> DataFrame:
    """The same rows, but a task dies with "made-up failure" on a row that meets `fatal`."""
    return df.where(f"if({condition}, raise_error('made-up failure'), true)")


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, method_name: str
) -> None:
    """Make the next call of a method die with "made-up failure", as if the process had stopped."""
    original = getattr(target, method_name)

    def restore_and_raise(*args: object, **kwargs: object) -> None:
        monkeypatch.setattr(target, method_name, original)
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(target, method_name, restore_and_raise)
