"""Tests that every row gets a unique key, regardless of its ID or the table's partitioning."""

import pytest

from tarnflow.llm.row_keys import with_row_key
from tests.support import to_multiset, get_final_plan, create_df

SCHEMA = "doc_id long, count string, row binary"
ROWS = [
    *[(1, "copy", b"\x00")] * 2500,
    *[(None, None, None)] * 3,
    *((None, str(number), b"") for number in range(50)),
    *((doc_id, "own", b"") for doc_id in range(1, 50)),
]


@pytest.mark.usefixtures("without_broadcasts")
def test_null_and_duplicate_rows_are_preserved_with_unique_keys(spark):
    keyed_rows = with_row_key(create_df(spark, SCHEMA, ROWS), "doc_id").collect()
    assert to_multiset(row[:3] for row in keyed_rows) == to_multiset(ROWS)
    assert len({row.row_key for row in keyed_rows}) == len(ROWS)
    reordered_df = create_df(spark, SCHEMA, ROWS[::-1]).repartition(5)
    assert to_multiset(with_row_key(reordered_df, "doc_id")) == to_multiset(keyed_rows)


def test_handles_map_columns_and_existing_row_key_column(spark):
    df = spark.range(4).selectExpr(
        "1 AS doc_id", "map('k', id % 2) AS tags", "'x' AS row_key"
    )
    keyed_rows = with_row_key(df, "doc_id").collect()
    assert sorted(row.tags["k"] for row in keyed_rows) == [0, 0, 1, 1]
    assert len({row.row_key for row in keyed_rows}) == 4


def test_rows_with_distinct_ids_are_not_shuffled(spark):
    assert "Exchange" not in get_final_plan(with_row_key(spark.range(100), "id"))
