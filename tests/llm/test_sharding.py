"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from tarnflow.llm import plans
from tarnflow.llm.sharding import assign_shards, write_shards
from tests.llm.samples import index_by_id, read_table_rows
from tests.support import to_multiset, data_dir, get_final_plan, create_df

SCHEMA = "doc_id long, source string, text string"
DOC_COUNTS_BY_SOURCE = {"hot": 4000, "warm": 1500, None: 700, "": 90, "rare": 13}


@pytest.fixture(scope="module")
def mixed(spark):
    sources = Counter(DOC_COUNTS_BY_SOURCE).elements()
    return create_df(
        spark, SCHEMA, [(n, source, f"text {n}") for n, source in enumerate(sources)]
    )


def assert_shards_balanced_and_contiguous(rows, shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_and_contiguous_ranges_match_source_distribution(mixed):
    rows = assign_shards(mixed, 7).orderBy("shard", "slot").collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    for subset in (
        *shards,
        *(rows[start : start + 100] for start in range(0, 6000, 333)),
    ):
        source_counts = Counter(row.source for row in subset)
        for source, total in DOC_COUNTS_BY_SOURCE.items():
            assert abs(source_counts[source] - total * len(subset) / len(rows)) < 3


def test_row_order_depends_on_seed_and_not_on_partitioning(mixed):
    assigned_df = assign_shards(mixed, 7)
    assert to_multiset(assigned_df) == to_multiset(
        assign_shards(mixed.repartition(5), 7)
    )
    assert (
        len(to_multiset(assigned_df) & to_multiset(assign_shards(mixed, 7, seed=1)))
        < 30
    )
    hot_ids = [
        row.doc_id
        for row in assigned_df.where("source = 'hot' AND shard = 0").collect()
    ]
    assert 1800 < sum(hot_ids) / len(hot_ids) < 2200


def test_many_small_sources_are_distributed_across_all_shards(spark):
    rows = [(n, f"site {n}" if n % 2 else "big", "") for n in range(2000)]
    assigned_df = assign_shards(create_df(spark, SCHEMA, rows), 10).where(
        "source <> 'big'"
    )
    assert all(
        70 < count < 130 for count in to_multiset(assigned_df.select("shard")).values()
    )


def test_null_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (None, None, None),
        (None, None, "z"),
    ]
    edge_case_df = create_df(spark, SCHEMA, rows)
    for num_shards in (2, 40):
        assigned_rows = assign_shards(edge_case_df, num_shards).collect()
        assert_shards_balanced_and_contiguous(assigned_rows, num_shards)
        assert to_multiset(row[:3] for row in assigned_rows) == to_multiset(rows)
    assert to_multiset(assigned_rows) == to_multiset(
        assign_shards(create_df(spark, SCHEMA, rows[::-1]), 40)
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_heavily_duplicated_row_is_distributed_across_all_shards(spark, doc_id):
    rows = [(n, "a", "own") if n % 3 else (doc_id, "a", "copy") for n in range(6000)]
    assigned_rows = assign_shards(create_df(spark, SCHEMA, rows), 10).collect()
    assert_shards_balanced_and_contiguous(assigned_rows, 10)
    duplicates_per_shard = Counter(
        row.shard for row in assigned_rows if row.text == "copy"
    )
    assert all(150 < duplicates_per_shard[shard] < 250 for shard in range(10))


def test_write_shards_preserves_all_rows(spark, mixed, tmp_path):
    assigned_df = assign_shards(mixed, 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored_df.select(assigned_df.columns)) == to_multiset(
        assigned_df
    )


def test_plan_reports_every_document_without_python_udfs(spark):
    result_df = plans.mixture_shards(spark, data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    rows_by_id = index_by_id(result_df)
    assert_shards_balanced_and_contiguous(rows_by_id.values(), 40)
    for document in read_table_rows("sf0.01", "documents"):
        text_bytes = document["text"].encode()
        assert rows_by_id[document["doc_id"]][1:4] == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "rows",
        )
