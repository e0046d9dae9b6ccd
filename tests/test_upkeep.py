"""Tests for jobs that modify part of a table in place: compaction, erasure and backfill."""

from datetime import date
from tempfile import TemporaryDirectory

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarnflow.errors import NoDataError, TableMaintenanceError
from tarnflow.jobs import upkeep
from tarnflow.jobs.history import backfill_statistics
from tarnflow.jobs.upkeep import (
    compact,
    erase_customers,
    get_partition_sizes,
    get_partition_statistics,
)
from tarnflow.plans import tables
from tarnflow.session import session_settings
from tarnflow.sources.feeds import SNAPSHOTS
from tarnflow.storage import scratch
from tarnflow.storage.partitioned import PartitionedTable
from tarnflow.storage.table import Table
from tests.support import (
    arrow_to_tuples,
    to_multiset,
    data_files,
    fail_once,
    create_df,
    run_sql,
)

TARGET_BYTES = 200_000


@pytest.fixture
def fragmented(spark, tmp_path):
    """Create a table with 24 files in each of the `big` and null partitions, and one in `tidy`."""
    table = PartitionedTable(spark, str(tmp_path), ["part"])
    source_df = spark.range(0, 24_000, numPartitions=24).selectExpr(
        "id",
        "CASE WHEN id = 0 THEN 'tidy' WHEN id % 50 > 0 THEN 'big' END AS part",
        "md5(string(id)) AS text",
    )
    table.append(source_df, arrange=lambda df: df)
    return table


@pytest.fixture
def exports(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ["day"])
    rows = [(1, 1), (2, 1), (None, 1), (2, 2), (2, 2), (3, 3)]
    table.overwrite(
        create_df(
            spark, "id bigint, day date", [(i, date(2024, 1, d)) for i, d in rows]
        )
    )
    return table


def test_partition_statistics_match_files_on_disk(fragmented, tmp_path):
    file_sizes = [
        path.stat().st_size for path in (tmp_path / "part=big").glob("part-*")
    ]
    partition_stats = {
        row.part: row[1:] for row in get_partition_statistics(fragmented).collect()
    }
    assert partition_stats["big"] == (23_520, 24, sum(file_sizes))
    assert partition_stats.keys() == {"big", "tidy", None}


def test_compaction_merges_small_files_and_preserves_rows(fragmented, tmp_path):
    rows = to_multiset(fragmented.read())
    schema = fragmented.schema()
    unaffected_files = data_files(tmp_path / "part=tidy")
    compact(fragmented, TARGET_BYTES)
    assert (to_multiset(fragmented.read()), fragmented.schema()) == (rows, schema)
    assert data_files(tmp_path / "part=tidy") == unaffected_files
    for partition in get_partition_sizes(fragmented).collect():
        assert partition.file_count <= 1 + partition.total_bytes / (TARGET_BYTES / 2)
    assert (
        fragmented.data_files().agg(F.max("size_bytes")).first()[0] < 1.5 * TARGET_BYTES
    )

    compacted_files = data_files(tmp_path)
    compact(fragmented, TARGET_BYTES)
    assert data_files(tmp_path) == compacted_files


def test_failed_compaction_does_not_lose_data(fragmented, monkeypatch):
    rows = to_multiset(fragmented.read())
    fail_once(monkeypatch, Table, "_save_as_given")
    with pytest.raises(RuntimeError):
        compact(fragmented)
    assert to_multiset(fragmented.read()) == rows
    compact(fragmented)
    assert to_multiset(fragmented.read()) == rows
    assert len(data_files(fragmented.path)) == 3


def test_recovery_does_not_depend_on_shared_scratch_dir(
    spark, fragmented, tmp_path, monkeypatch
):
    rows = to_multiset(fragmented.read())
    with TemporaryDirectory() as scratch_dir, monkeypatch.context() as patch:
        patch.setattr(scratch, "shared_root", lambda _: scratch_dir)
        fail_once(patch, Table, "_save_as_given")
        with pytest.raises(RuntimeError):
            compact(fragmented)
    next((tmp_path / "part=big").glob("part-*")).unlink()
    compact(fragmented)
    assert to_multiset(fragmented.read()) == rows


def test_compaction_ignores_max_records_per_file(spark, fragmented):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
        compact(fragmented)
    assert len(data_files(fragmented.path)) == 3


def test_compaction_raises_when_it_makes_no_progress(fragmented, monkeypatch):
    monkeypatch.setattr(upkeep, "_pack", lambda df, **_: df.repartition(4))
    with pytest.raises(TableMaintenanceError):
        compact(fragmented)


def test_maintenance_processes_partitions_in_batches(spark, fragmented, monkeypatch):
    monkeypatch.setattr(upkeep, "_PARTITIONS_PER_STEP", 1)
    compact(fragmented)
    assert len(data_files(fragmented.path)) == 3
    assert erase_customers(fragmented, spark.range(100)) == 3
    assert fragmented.read().count() == 23_900


def test_erasure_purges_rows_from_disk_and_skips_unaffected_partitions(
    spark, exports, tmp_path
):
    unaffected_files = data_files(tmp_path / "day=2024-01-03")
    assert (
        erase_customers(
            exports, create_df(spark, "id int", [(2,), (2,), (99,), (None,)])
        )
        == 2
    )
    all_files = [str(path) for path in tmp_path.rglob("*.parquet")]
    assert to_multiset(spark.read.parquet(*all_files).select("id")) == to_multiset(
        [(1,), (None,), (3,)]
    )
    assert data_files(tmp_path / "day=2024-01-03") == unaffected_files


def test_erasure_does_not_rebalance_already_partitioned_rows(
    spark, exports, monkeypatch
):
    fail_once(monkeypatch, Table, "_balanced")
    assert erase_customers(exports, create_df(spark, "id bigint", [(2,)])) == 2
    assert to_multiset(exports.read().select("id")) == to_multiset(
        [(1,), (None,), (3,)]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_erasure_without_broadcast_join_does_not_fragment_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ["part"])
    table.overwrite(spark.range(300).selectExpr("id", "id % 3 AS part"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert erase_customers(table, spark.range(100)) == 3
    assert (table.read().count(), len(data_files(tmp_path))) == (200, 3)


def test_erasure_preserves_null_ids_null_partitions_and_duplicates(spark, tmp_path):
    rows = [
        (customer_id, part)
        for customer_id in (None, 1, 1, 2, 2)
        for part in (None, *range(40))
    ]
    table = PartitionedTable(spark, str(tmp_path), ["part"])
    table.overwrite(create_df(spark, "id bigint, part int", rows))
    assert erase_customers(table, create_df(spark, "id bigint", [])) == 0
    with session_settings(spark, {"spark.sql.files.maxPartitionNum": 1}):
        assert (
            erase_customers(table, create_df(spark, "id bigint", [(2,), (2,), (None,)]))
            == 41
        )
    assert to_multiset(table.read()) == to_multiset(row for row in rows if row[0] != 2)
    assert len(data_files(tmp_path)) == 41


def test_erasure_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(NoDataError):
        erase_customers(PartitionedTable(spark, str(tmp_path), ["day"]), spark.range(1))


@pytest.mark.parametrize("leftover", [".spark-staging-killed", "_temporary"])
def test_erasure_raises_on_leftover_staging_dir(spark, exports, tmp_path, leftover):
    ids_df = create_df(spark, "id bigint", [(2,)])
    ids_df.write.parquet(str(tmp_path / leftover / "day=2024-01-01"))
    with pytest.raises(TableMaintenanceError, match=leftover):
        erase_customers(exports, ids_df)
    assert to_multiset(exports.read().select("id")) == to_multiset(
        [(1,), (None,), (3,)]
    )


def test_maintenance_preserves_partition_values_too_long_for_directory_names(
    spark, tmp_path
):
    rows = list(enumerate(["y" * 300, "y" * 300, "z" * 300, "A"]))
    table = PartitionedTable(spark, str(tmp_path), ["city"])
    for _ in range(2):
        table.append(create_df(spark, "id int, city string", rows))
    compact(table)
    assert len(data_files(tmp_path)) == 3
    assert erase_customers(table, create_df(spark, "id int", [(1,), (2,)])) == 2
    assert to_multiset(table.read()) == to_multiset([rows[0], rows[3]] * 2)


def test_erasure_applies_to_retired_partitions(spark, exports):
    exports.replace_partitions(exports.read().limit(0), col("day") == "2024-01-01")
    assert erase_customers(exports, create_df(spark, "id bigint", [(1,)])) == 1
    assert to_multiset(exports.retired.read().select("id")) == to_multiset(
        [(2,), (None,)]
    )


def test_interrupted_erasure_can_be_retried(spark, exports, tmp_path, monkeypatch):
    ids_df = create_df(spark, "id bigint", [(2,)])
    fail_once(monkeypatch, Table, "_save_as_given")
    with pytest.raises(RuntimeError):
        erase_customers(exports, ids_df)
    # Simulate the worst case: a partition's old file is deleted before its replacement is written.
    next((tmp_path / "day=2024-01-01").glob("part-*")).unlink()
    erase_customers(exports, ids_df)
    assert to_multiset(exports.read().select("id")) == to_multiset(
        [(1,), (None,), (3,)]
    )


def test_interrupted_erasure_of_entire_partitions_can_be_retried(
    spark, exports, monkeypatch
):
    ids_df = create_df(spark, "id bigint", [(3,)])
    fail_once(monkeypatch, Table, "_describe")
    with pytest.raises(RuntimeError):
        erase_customers(exports, ids_df)
    assert erase_customers(exports, ids_df) == 0
    assert to_multiset(exports.read().select("id")) == to_multiset(
        [(1,), (2,), (None,), (2,), (2,)]
    )


def test_backfill_overwrites_only_requested_date_range(spark, awkward_dir, tmp_path):
    snapshots_df = SNAPSHOTS.read(spark, awkward_dir)
    updated_date = "2024-02-26"
    removed_date = "2024-02-27"
    before = to_multiset(backfill_statistics(snapshots_df, str(tmp_path)).read())
    unaffected_files = {
        name: mtime
        for name, mtime in data_files(tmp_path).items()
        if "2024-02-2" not in name
    }
    corrected_df = snapshots_df.filter(col("extract_date") != removed_date).withColumn(
        "city", lit("New")
    )
    start_date = date.fromisoformat(updated_date)
    end_date = date.fromisoformat(removed_date)
    after = to_multiset(
        backfill_statistics(corrected_df, str(tmp_path), start_date, end_date).read()
    )
    assert {row[:2] for row in after - before} == {(start_date, "New")}
    assert {row[0] for row in before - after} == {start_date, end_date}
    assert unaffected_files.items() <= data_files(tmp_path).items()


def test_inventory_plan_row_counts_match_source(spark, feeds_dir):
    inventory = tables.file_inventory(spark, feeds_dir).collect()
    expected_sql = """SELECT nullif(city, ''), strftime(extract_date, '%Y-%m'), count(*)
        FROM customer_snapshots GROUP BY ALL"""
    assert to_multiset(row[:3] for row in inventory) == to_multiset(
        arrow_to_tuples(run_sql(feeds_dir, expected_sql))
    )
    assert all(row.file_count > 0 and row.total_bytes > 0 for row in inventory)


def test_compaction_plan_merges_daily_files_into_one_per_month(spark, feeds_dir):
    monthly_df = tables.table_compaction(spark, feeds_dir).drop("bytes_after")
    expected_sql = """SELECT strftime(extract_date, '%Y-%m'), count(*), count(DISTINCT id),
        count(DISTINCT extract_date), 1 FROM customer_snapshots GROUP BY 1"""
    assert to_multiset(monthly_df) == to_multiset(
        arrow_to_tuples(run_sql(feeds_dir, expected_sql))
    )
