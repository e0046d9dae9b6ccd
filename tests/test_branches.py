"""Tests for uploads that supersede earlier ones. All files, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from tarnflow.jobs.branches import BranchRefresh
from tarnflow.jobs.customers import CustomerTables
from tarnflow.sources.feeds import UPLOADS
from tarnflow.storage.table import Table
from tests.support import to_multiset, data_files, fail_once, create_df


def make_upload(
    upload_id, name, day, salary, header="age,city,salary", source_bytes=None
):
    return (
        upload_id,
        name,
        datetime(2024, 1, day),
        source_bytes,
        f"{header}\n30,A,{salary}\n",
    )


INITIAL_UPLOADS = [
    make_upload(1, "north", 2, 10),
    make_upload(2, "south", 2, 20),
    make_upload(3, "east", 2, 30),
]
LATER_UPLOADS = [
    make_upload(4, "north", 3, 11),
    make_upload(5, "south", 3, 21, source_bytes=1000),
    make_upload(6, "south", 4, 22, header="age,town,salary"),
    make_upload(7, "east", 1, 31),
]


@pytest.fixture
def refresh(spark, tmp_path):
    tables = CustomerTables.at(spark, str(tmp_path / "detail"))
    refresh = BranchRefresh(tables, Table(spark, str(tmp_path / "ledger")))
    refresh.run(
        create_df(spark, UPLOADS.schema, INITIAL_UPLOADS), datetime(2024, 1, 31)
    )
    return refresh


def test_only_newer_accepted_upload_replaces_rows_after_crash_and_retry(
    spark, refresh, monkeypatch
):
    uploads_df = create_df(spark, UPLOADS.schema, INITIAL_UPLOADS + LATER_UPLOADS)
    run_time = datetime(2024, 2, 1)
    fail_once(monkeypatch, CustomerTables, "replace_statistics")
    with pytest.raises(RuntimeError):
        refresh.run(uploads_df, run_time)
    refresh.run(uploads_df, run_time)

    detail_df = refresh.tables.detail.read().select("salary", "year_month")
    assert to_multiset(detail_df) == to_multiset(
        [(11, "2024-02"), (20, "2024-01"), (30, "2024-01")]
    )
    assert to_multiset(refresh.tables.statistics.read()) == to_multiset(
        [("A", "Middle", 3, 61 / 3, 11, 30)]
    )
    rejection_reasons = dict(
        refresh.ledger.read().select("upload_id", "reason").collect()
    )
    assert rejection_reasons == dict.fromkeys(range(1, 8)) | {
        5: "cut_short",
        6: "unusable_header",
    }


def test_run_without_new_uploads_writes_nothing(spark, refresh, tmp_path):
    files_before = data_files(tmp_path)
    refresh.run(create_df(spark, UPLOADS.schema, INITIAL_UPLOADS))
    assert data_files(tmp_path) == files_before
