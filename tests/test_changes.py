"""Change batch processing: the current customer table, its statistics, and version history."""

import random
from datetime import datetime, timedelta

import pytest

from tarnflow.jobs.customer_book import IncrementalCityStatistics, CurrentCustomerTable
from tarnflow.operators.changes import (
    get_latest_changes,
    merge_versions,
    build_version_history,
)
from tarnflow.operators.enrich import with_bands
from tarnflow.operators.statistics import compute_salary_statistics
from tarnflow.sources.feeds import CHANGES, EXTRACT
from tarnflow.storage.partitioned import PartitionedTable
from tests.support import (
    assert_rows_close,
    to_multiset,
    fail_once,
    get_final_plan,
    create_df,
)

START_TIME = datetime(2024, 1, 1)


def make_change(change_id, customer_id, op, salary, offset_seconds):
    timestamp = START_TIME + timedelta(seconds=offset_seconds)
    return change_id, customer_id, op, "Ada", 36, "A", salary, timestamp, timestamp


@pytest.fixture
def book(spark, tmp_path):
    """Load six rows in city A, plus enough filler that a few changes count as a small batch."""
    rows = [
        (key, "Ada", 36, "A", salary)
        for salary, key in enumerate([1, 1, 2, 3, 3, None])
    ]
    filler_df = spark.range(100, 5000).selectExpr(
        "id", "md5(string(id))", "20", "'B'", "id"
    )
    customer_table = CurrentCustomerTable(spark, str(tmp_path / "book"))
    customer_table.load(create_df(spark, EXTRACT.schema, rows).union(filler_df))
    return customer_table


@pytest.fixture
def statistics(book, tmp_path):
    return IncrementalCityStatistics(book, str(tmp_path / "statistics"))


def test_stale_and_replayed_batches_are_no_ops(spark, book):
    newer = [
        make_change(3, 1, "update", 80000, 9),
        make_change(4, 2, "delete", None, 9),
    ]
    older = [make_change(1, 1, "delete", None, 9), make_change(5, 2, "insert", 5, 1)]
    for batch in (newer, older, newer, []):
        book.apply(create_df(spark, CHANGES.schema, batch))
        assert to_multiset(
            book.read().filter("city = 'A'").select("id", "salary", "salary_category")
        ) == to_multiset(
            [(1, 80000, "High"), (3, 3, "Low"), (3, 4, "Low"), (None, 5, "Low")]
        )


def test_merged_rows_are_written_to_data_files(spark, book):
    book.apply(
        create_df(
            spark,
            CHANGES.schema,
            [(1, 1, "delete", *[None] * 4, START_TIME, START_TIME)],
        )
    )
    stored_df = spark.read.parquet(book.path).filter("id = 1")
    assert to_multiset(stored_df.select("name", "deleted")) == to_multiset(
        [(None, True)]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_merge_scans_target_table_once(spark, book):
    changes = create_df(spark, CHANGES.schema, [make_change(1, 1, "update", 5, 0)])
    updates = with_bands(get_latest_changes(changes))
    assert (
        get_final_plan(merge_versions(book.versions_near(updates), updates)).count(
            "FileScan"
        )
        == 1
    )


def test_statistics_update_incrementally_without_rebuild(
    spark, book, statistics, monkeypatch
):
    statistics.rebuild()
    fail_once(monkeypatch, IncrementalCityStatistics, "rebuild")
    delete_min_salary = make_change(1, 1, "delete", None, 0)
    delete_last_in_group = make_change(3, 2, "delete", None, 1)
    move_to_new_group = (2, 2, "update", "Ada", 70, None, None, START_TIME, START_TIME)
    for change in (
        delete_min_salary,
        move_to_new_group,
        move_to_new_group,
        delete_last_in_group,
    ):
        statistics.apply(create_df(spark, CHANGES.schema, [change]))
        assert_rows_close(statistics.read(), compute_salary_statistics(book.read()))
    assert to_multiset(statistics.read().filter("NOT city <=> 'B'")) == to_multiset(
        [("A", "Middle", 3, 4.0, 3, 5)]
    )


def test_statistics_look_up_buckets_once_per_batch(spark, statistics, monkeypatch):
    statistics.rebuild()
    lookups = []
    original_keys_of = PartitionedTable.keys_of

    def spy_keys_of(table, df):
        lookups.append(df)
        return original_keys_of(table, df)

    monkeypatch.setattr(PartitionedTable, "keys_of", spy_keys_of)
    statistics.apply(
        create_df(spark, CHANGES.schema, [make_change(1, 1, "update", 9, 0)])
    )
    assert len(lookups) == 1


def test_statistics_keep_null_and_duplicate_ids_after_empty_and_duplicated_batches(
    spark, statistics
):
    for batch in ([], [make_change(1, 1, "update", None, 0)] * 2, []):
        statistics.apply(create_df(spark, CHANGES.schema, batch))
    assert to_multiset(statistics.read().filter("city = 'A'")) == to_multiset(
        [("A", "Middle", 5, 3.5, 2, 5)]
    )


def test_stale_statistics_resync_with_customer_table(spark, book, statistics):
    statistics.rebuild()
    book.apply(create_df(spark, CHANGES.schema, [make_change(1, 1, "delete", None, 0)]))
    statistics.apply(
        create_df(spark, CHANGES.schema, [make_change(2, 8, "insert", 100, 0)])
    )
    assert_rows_close(statistics.read(), compute_salary_statistics(book.read()))


def test_statistics_recover_from_failure_before_merge(
    spark, book, statistics, monkeypatch
):
    statistics.rebuild()
    changes = create_df(spark, CHANGES.schema, [make_change(1, 1, "update", 9, 0)])
    fail_once(monkeypatch, CurrentCustomerTable, "apply_latest")
    with pytest.raises(RuntimeError):
        statistics.apply(changes)
    statistics.apply(changes)
    assert_rows_close(statistics.read(), compute_salary_statistics(book.read()))


@pytest.mark.parametrize("seconds", [50, 600, 60_000])
def test_version_history_matches_sequential_replay_across_change_rates(spark, seconds):
    rng = random.Random(seconds)
    ops = ["update"] * 5 + ["delete"]
    salaries = [None, 1, 1, 1, 1]
    changes = [
        make_change(
            change_id,
            rng.randrange(3),
            rng.choice(ops),
            rng.choice(salaries),
            rng.randrange(seconds),
        )
        for change_id in range(400)
    ]
    deduplicated_states = {
        (row[1], row[7]): None if row[2] == "delete" else row[3:7] for row in changes
    }
    current_versions, expected = {}, []
    for (customer_id, timestamp), state in sorted(deduplicated_states.items()):
        valid_from, current_state = current_versions.get(customer_id, (None, None))
        if state != current_state:
            expected += (
                [(customer_id, valid_from, timestamp, False, *current_state)]
                if current_state
                else []
            )
            current_versions[customer_id] = timestamp, state
    expected += [
        (key, valid_from, None, True, *state)
        for key, (valid_from, state) in current_versions.items()
        if state
    ]
    assert to_multiset(
        build_version_history(create_df(spark, CHANGES.schema, changes * 2))
    ) == to_multiset(expected)
