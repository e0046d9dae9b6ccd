"""Test streaming queries across micro-batch boundaries, crashes and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tarnflow.sources.feeds import (
    CATEGORY_RECORDS,
    CHANGES,
    LAKE_OBJECTS,
    LINES,
    SNAPSHOTS,
)
from tarnflow.storage.manifest import Manifest
from tarnflow.streaming.categories import HourlyCountStream
from tarnflow.streaming.changes import (
    BandAlertStream,
    ChangeLogStream,
    CustomerUpsertStream,
)
from tarnflow.streaming.customers import DailyStatisticsStream, DetailStream
from tarnflow.streaming.refresh_watch import RefreshWatchStream
from tarnflow.streaming.replay import replay, split_by_arrival
from tarnflow.streaming.runtime import StreamConfig, create_stream_reader
from tests.support import to_multiset, fail_once, create_df

LOW, MEDIUM, HIGH = 1, 50_000, 90_000


def at(minute):
    return datetime(2024, 1, 1) + timedelta(minutes=minute)


def make_change(change_id, salary, changed, received, op="update"):
    return change_id, 1, op, "Ada", 36, "A", salary, at(changed), at(received)


def make_landing_event(minute, bucket="main"):
    return f"raw/{minute}.csv", bucket, 1, at(minute), None


def commit(minute):
    return (
        f"processed/customers_processed/_delta_log/{minute}.json",
        "main",
        0,
        at(minute),
        None,
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Process rows, then delete the last checkpoint commit so Spark reruns the batch on restart."""

    def run_batch(stream, feed, *rows):
        replay([create_df(spark, feed.schema, rows)], str(tmp_path), stream.start)
        commits_dir = tmp_path / "checkpoint" / "commits"
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)

    return run_batch


@pytest.fixture
def crash_on(spark, tmp_path, monkeypatch):
    """Process rows, failing after the batch's writes but before the last write is committed."""

    def run_failing_batch(stream, feed, *rows):
        fail_once(monkeypatch, Manifest, "commit")
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            replay([create_df(spark, feed.schema, rows)], str(tmp_path), stream.start)

    return run_failing_batch


def test_split_by_arrival_preserves_order_and_all_rows(spark, awkward_dir):
    changes = CHANGES.read(spark, awkward_dir)
    batches = [batch.collect() for batch in split_by_arrival(changes, "received_at", 4)]
    assert to_multiset(row for batch in batches for row in batch) == to_multiset(
        changes
    )
    timestamps = [
        ts for batch in batches for ts in sorted({row.received_at for row in batch})
    ]
    assert timestamps == sorted(set(timestamps)) and sum(map(bool, batches)) > 2


def test_lines_are_timestamped_and_appended_exactly_once(spark, tmp_path, out, deliver):
    stream = DetailStream(spark, out)
    deliver(stream, LINES, (1, "f", "1,Ada,36,007,1"), (2, "f", ""))
    deliver(stream, LINES, (3, "f", "1,Ada,36,007,1"))
    rows = stream.read().collect()
    assert sorted((row.line_id, row.city) for row in rows) == [(1, "007"), (3, "007")]
    assert len({row.processed_date for row in rows}) == 2
    assert (tmp_path / "out" / "city=007" / f"year_month={rows[0].year_month}").is_dir()


def test_late_rows_are_aggregated_once_by_extract_date(spark, out, deliver, crash_on):
    def make_export_row(salary, day):
        return salary, 1, "Ada", 36, None, salary, at(day * 1440).date(), at(0)

    stream = DailyStatisticsStream(spark, out)
    deliver(stream, SNAPSHOTS, make_export_row(10, 0))
    assert stream.read().count() == 1
    crash_on(stream, SNAPSHOTS, make_export_row(5, 40), make_export_row(20, 0))
    deliver(stream, SNAPSHOTS, make_export_row(60, 0))
    statistics = stream.read().drop("extract_date", "city", "age_category")
    assert to_multiset(statistics) == to_multiset([(3, 30.0, 10, 60), (1, 5.0, 5, 5)])


def test_table_rejects_stream_with_different_checkpoint(
    spark, awkward_dir, tmp_path, out
):
    stream = DailyStatisticsStream(spark, out)
    snapshots = SNAPSHOTS.read(spark, awkward_dir)
    replay([snapshots], str(tmp_path / "first"), stream.start)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        replay([snapshots], str(tmp_path / "second"), stream.start)


def test_stale_update_does_not_restore_deleted_customer(spark, out, deliver):
    stream = CustomerUpsertStream(spark, out)
    deliver(stream, CHANGES, make_change(2, None, changed=5, received=5, op="delete"))
    deliver(stream, CHANGES, make_change(1, LOW, changed=1, received=6))
    assert stream.read().collect() == []
    deliver(stream, CHANGES, make_change(3, HIGH, changed=5, received=7))
    assert to_multiset(
        stream.read().select("change_id", "salary_category")
    ) == to_multiset([(3, "High")])


def test_change_log_deduplicates_across_batches(spark, out, deliver):
    first = make_change(1, LOW, 0, 0)
    second = make_change(2, LOW, 0, 0)
    very_late = make_change(3, LOW, -(10**6), -(10**6))
    stream = ChangeLogStream(spark, out, state_partitions=2)
    deliver(stream, CHANGES, first, first)
    assert to_multiset(stream.read()) == to_multiset([first])
    deliver(stream, CHANGES, second)
    deliver(stream, CHANGES, first, very_late)
    assert to_multiset(stream.read()) == to_multiset([first, second, very_late])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_ids_remain_distinct_in_batch_with_null_id(spark, out, deliver):
    changes = [
        make_change(change_id, LOW, 0, 0)
        for change_id in (None, *range(2**60, 2**60 + 40))
    ]
    stream = ChangeLogStream(spark, out, state_partitions=2)
    deliver(stream, CHANGES, *changes)
    assert to_multiset(stream.read()) == to_multiset(changes)


def test_alerts_are_emitted_exactly_once_in_triggering_batch(
    spark, out, deliver, crash_on
):
    stream = BandAlertStream(spark, out)
    deliver(stream, CHANGES, make_change(1, LOW, 1, 1))
    assert stream.read().collect() == []
    crash_on(stream, CHANGES, make_change(3, HIGH, 3, 3), make_change(2, MEDIUM, 2, 4))
    deliver(
        stream,
        CHANGES,
        make_change(1, LOW, 1, 1),
        make_change(3, HIGH, 3, 3),
        make_change(4, None, 5, 5, "delete"),
        make_change(5, LOW, 6, 6),
        make_change(6, MEDIUM, 6, 6),
    )
    assert to_multiset(stream.read()) == to_multiset(
        [(3, 1, at(3), "Low", "High"), (6, 1, at(6), "Low", "Medium")]
    )


def test_records_are_counted_or_quarantined_exactly_once(spark, out, deliver, crash_on):
    def make_record(record_id, created, landed):
        return (
            record_id,
            None,
            1,
            created if created is None else at(created),
            at(landed),
            None,
        )

    stream = HourlyCountStream(spark, out)
    deliver(
        stream, CATEGORY_RECORDS, make_record(1, 59, 60), make_record(2, 60_000, 61)
    )
    crash_on(stream, CATEGORY_RECORDS, make_record(3, 0, 1440), make_record(4, 0, 1441))
    deliver(stream, CATEGORY_RECORDS, make_record(5, None, 1442))
    assert to_multiset(stream.read()) == to_multiset(
        [(at(0), None, 2), (at(60_000), None, 1)]
    )
    quarantined = stream.read_set_aside().select("record_id", "reason")
    assert to_multiset(quarantined) == to_multiset([(4, "too_late"), (5, "no_time")])


def test_landing_events_match_commits_across_batches(spark, out, deliver, crash_on):
    stream = RefreshWatchStream(spark, out)
    deliver(
        stream,
        LAKE_OBJECTS,
        make_landing_event(-1),
        make_landing_event(0),
        make_landing_event(1, "other"),
    )
    assert [row.overdue for row in stream.read().collect()] == [True] * 3
    crash_on(stream, LAKE_OBJECTS, commit(60))
    assert stream.read().count() == 3
    deliver(
        stream, LAKE_OBJECTS, make_landing_event(60), commit(61), make_landing_event(62)
    )
    assert to_multiset(
        stream.read().select("landed_at", "committed_at")
    ) == to_multiset(
        [
            (at(-1), None),
            (at(0), at(60)),
            (at(1), None),
            (at(60), at(60)),
            (at(62), None),
        ]
    )


def test_out_of_order_landing_event_matches_its_commit(spark, out, deliver):
    stream = RefreshWatchStream(spark, out, disorder=timedelta(minutes=10))
    deliver(stream, LAKE_OBJECTS, commit(5), commit(10))
    deliver(stream, LAKE_OBJECTS, make_landing_event(0))
    assert to_multiset(
        stream.read().select("landed_at", "committed_at")
    ) == to_multiset([(at(0), at(5))])


def test_stream_supports_processing_time_trigger_and_batch_size_limit(
    spark, tmp_path, out
):
    input_dir = str(tmp_path / "inbox")
    stream = ChangeLogStream(spark, out, state_partitions=2)
    for change_id in range(2):
        create_df(
            spark, CHANGES.schema, [make_change(change_id, LOW, 0, 0)]
        ).write.parquet(input_dir, "append")
    changes = (
        create_stream_reader(spark, batch_bytes=1)
        .schema(CHANGES.schema)
        .parquet(input_dir)
    )
    query = stream.start(
        changes, StreamConfig(str(tmp_path / "checkpoint"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [
            1,
            1,
        ]
    finally:
        query.stop()
