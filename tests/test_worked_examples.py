"""Test reports against hand-computed results on small inputs with ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from math import log

import pytest

from tarnflow.plans import basics, categories, history, lake, quality, salaries
from tarnflow.sources import feeds
from tests.support import assert_rows_close, create_df

DETAIL_PREFIX = "processed/customers_processed/"
STATISTICS_PREFIX = "processed/city_statistics/"

CUSTOMERS = [
    (2, "b", 29, "A", 39_999),
    (2, "b", 29, "A", 39_999),
    (1, None, 30, "A", 40_000),
    (1, " ", 50, "", 70_000),
    (None, "Zoë𠀋", None, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes each feed's rows to Parquet and runs a plan on them."""

    def run_plan(plan, rows_by_feed, **options):
        for feed, rows in rows_by_feed.items():
            create_df(spark, feed.schema, rows).write.parquet(feed.path(str(tmp_path)))
        return plan(spark, str(tmp_path), **options)

    return run_plan


def make_salary_export(*amounts):
    """Build an extract feed of young customers in one city with the given salaries."""
    return {
        feeds.EXTRACT: [
            (customer_id, "n", 20, "A", salary)
            for customer_id, salary in enumerate(amounts)
        ]
    }


def day(day_number):
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def at(day_number, seconds=0):
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1, seconds=seconds)


def make_export_rows(*rows):
    """Build a snapshot feed from (day, id, age, salary) tuples.

    Rows for the same day share an ingestion timestamp, so later rows take precedence.
    """
    indexed_rows = enumerate(rows)
    return {
        feeds.SNAPSHOTS: [
            (i, customer_id, "n", age, "A", salary, day(d), at(d))
            for i, (d, customer_id, age, salary) in indexed_rows
        ]
    }


def records(*rows):
    """Build a category records feed from (category, customer id, creation time) tuples."""
    return {feeds.CATEGORY_RECORDS: [(0, *row, at(20), None) for row in rows]}


def make_object_rows(*rows):
    """Build a lake objects feed from (bucket, name, size, day) tuples."""
    listing = [(name, bucket, size, at(d), None) for bucket, name, size, d in rows]
    return {feeds.LAKE_OBJECTS: listing}


def test_preview_sorts_nulls_last_and_numbers_duplicates_separately(run):
    assert_rows_close(
        run(basics.customer_preview, {feeds.EXTRACT: CUSTOMERS}, size=4),
        [
            (1, 1, " ", 50, "", 70_000, "Senior", "High", 5),
            (2, 1, None, 30, "A", 40_000, "Middle", "Medium", 5),
            (3, 2, "b", 29, "A", 39_999, "Young", "Low", 5),
            (4, 2, "b", 29, "A", 39_999, "Young", "Low", 5),
        ],
    )


def test_crosstab_excludes_nulls_from_top_bands(run):
    assert_rows_close(
        run(salaries.band_crosstab, {feeds.EXTRACT: CUSTOMERS}),
        [
            ("A", "Young", 2, 0, 0, 0, 2),
            ("A", "Middle", 0, 1, 0, 0, 1),
            ("", "Senior", 0, 0, 1, 0, 1),
            (None, "Unknown", 0, 0, 0, 1, 1),
        ],
    )


def test_profile_counts_blanks_and_code_points(run):
    assert_rows_close(
        run(quality.column_profile, {feeds.EXTRACT: CUSTOMERS}),
        [
            ("id", 5, 1, 0, 2, 1, 2, None),
            ("name", 5, 1, 1, 3, None, None, 4),
            ("age", 5, 1, 0, 3, 29, 50, None),
            ("city", 5, 1, 1, 2, None, None, 1),
            ("salary", 5, 1, 0, 3, 39_999, 70_000, None),
        ],
    )


def test_rollup_averages_over_customers_and_distinguishes_subtotals_from_nulls(run):
    rows = [
        (1, "n", 20, "A", 10),
        (2, "n", 20, "A", 20),
        (3, "n", 60, "A", 60),
        (4, *[None] * 4),
    ]
    rows_by_feed = {feeds.EXTRACT: rows, feeds.CITIES: [("A", "P"), ("B", "Q")]}
    assert_rows_close(
        run(salaries.province_rollup, rows_by_feed),
        [
            ("age_band", "P", "A", "Young", 2, 15.0, 10, 20),
            ("age_band", "P", "A", "Senior", 1, 60.0, 60, 60),
            ("age_band", None, None, "Senior", 1, None, None, None),
            ("city", "P", "A", None, 3, 30.0, 10, 60),
            ("city", None, None, None, 1, None, None, None),
            ("province", "P", None, None, 3, 30.0, 10, 60),
            ("province", None, None, None, 1, None, None, None),
            ("total", None, None, None, 4, 30.0, 10, 60),
        ],
    )


def test_rule_bounds_are_exclusive_and_lowest_rule_id_breaks_ties(run):
    rules = [
        (2, "s", "salary", 10, "shadowed"),
        (1, "s", "salary", 10, "small"),
        (3, "s", "salary", None, "rest"),
        (4, "s", "age", 20, "minor"),
        (5, "s", "Salary", None, "ignored"),
    ]
    assert_rows_close(
        run(
            salaries.rule_table_bands,
            make_salary_export(9, 10, None) | {feeds.BAND_RULES: rules},
        ),
        [
            ("s", "salary", "small", "A", 1, 9.0),
            ("s", "salary", "rest", "A", 2, 10.0),
            ("s", "age", None, "A", 3, 9.5),
        ],
    )


def test_percentiles_use_nearest_rank_method(run):
    result = run(
        salaries.salary_percentiles, make_salary_export(50, -5, 20, 20, None, 30, 1000)
    )
    assert_rows_close(result, [("A", "Young", 6, 20, 20, 50, 1000)])


def test_top_earners_ranks_ties_equally_and_removes_duplicates(run):
    rows = make_salary_export(9, 9, 7, 7, 6, None)[feeds.EXTRACT]
    result = run(salaries.top_earners, {feeds.EXTRACT: rows + rows[:1]})
    assert_rows_close(
        result.select("id", "salary_rank"), [(0, 1), (1, 1), (2, 3), (3, 3)]
    )


def test_peer_comparison_counts_only_strictly_lower_salaries(run):
    assert_rows_close(
        run(salaries.salary_peer_comparison, make_salary_export(10, 10, 40, None)).drop(
            "city", "age_category"
        ),
        [
            (0, 10, 20.0, 0.5, 0.0),
            (1, 10, 20.0, 0.5, 0.0),
            (2, 40, 20.0, 2.0, 2 / 3),
            (3, None, 20.0, None, None),
        ],
    )


def test_equal_salaries_share_a_decile(run):
    result = run(
        salaries.salary_decile_bands, make_salary_export(1, *[2] * 9, 3, 4, None)
    )
    assert_rows_close(
        result.drop("id", "city").distinct(),
        [
            (1, 1, 1, 2),
            (2, 1, 1, 2),
            (3, 9, 3, 3),
            (4, 10, 4, 4),
            (None, None, None, None),
        ],
    )


def test_rolling_window_spans_seven_calendar_days(run):
    events = [("a", at(1)), ("a", at(1, 86_399)), ("", at(1)), (None, at(1))]
    events += [("a", at(7)), ("a", at(8)), ("a", None)]
    assert_rows_close(
        run(
            categories.category_daily_trend,
            records(*((category, 1, ts) for category, ts in events)),
        ),
        [
            ("a", day(1), 2, 0.5, 1, 2),
            ("", day(1), 1, 0.25, 2, 1),
            (None, day(1), 1, 0.25, 2, 1),
            ("a", day(7), 1, 1.0, 1, 3),
            ("a", day(8), 1, 1.0, 1, 2),
        ],
    )


def test_asof_join_uses_latest_snapshot_on_or_before_record_date(run):
    snapshots = make_export_rows((2, 1, 20, 1), (5, 1, 20, 50_000), (5, 1, 50, None))
    timestamps = [at(1, 86_399), at(2), at(4), at(5), at(19), None]
    activity = records(
        *(("a", 1, ts) for ts in timestamps), ("a", None, at(9)), ("a", 2, at(9))
    )
    assert_rows_close(
        run(categories.category_by_band_asof, snapshots | activity),
        [
            ("a", "Young", "Low", 2, 1),
            ("a", "Senior", "High", 2, 1),
            ("a", "Unmatched", "Unmatched", 4, 2),
        ],
    )


def test_snapshot_diff_spans_missing_days_and_uses_latest_daily_record(run):
    previous_rows = [(1, 1, 20, None), (1, 2, 20, 5), (1, 3, 20, 5), (1, None, 20, 5)]
    current_rows = [(4, 1, 99, 9), (4, 1, 20, None), (4, 2, 21, None), (4, 4, 20, 5)]
    assert_rows_close(
        run(history.snapshot_diff, make_export_rows(*previous_rows, *current_rows)),
        [
            (day(4), 2, "changed", "age,salary", "n", 21, "A", None),
            (day(4), 3, "removed", None, "n", 20, "A", 5),
            (day(4), 4, "added", None, "n", 20, "A", 5),
        ],
    )


def test_transitions_compare_month_ends_across_missing_month(run):
    january = [(1, 1, 20, 90_000), (31, 1, 20, 1), (1, 2, 20, 1), (1, 3, 20, 40_000)]
    march = [(61, 1, 20, None), (61, 2, 20, 2), (61, 4, 20, 69_999)]
    assert_rows_close(
        run(
            history.band_transitions,
            make_export_rows(*january, (40, None, 20, 1), *march),
        ),
        [
            ("2024-03", "Low", "High", 1),
            ("2024-03", "Low", "Low", 1),
            ("2024-03", "Medium", "Absent", 1),
            ("2024-03", "Absent", "Medium", 1),
        ],
    )


def test_drift_counts_empty_bins_and_nulls(run):
    # The salary bin proportions change from 2/5, 1/5, 1/5, 1/5 to 1/5, 1/5, 1/5, 2/5.
    assert_rows_close(
        run(quality.band_drift, make_export_rows((1, 1, 30, 39_999), (3, 1, 49, None))),
        [(day(3), "age", day(1), 0.0), (day(3), "salary", day(1), 0.4 * log(2))],
    )


def test_delay_on_boundary_falls_in_upper_band(run):
    delays = [-1, 0, 59, 60, 7 * 86_400]
    activity = records(*(("a", 1, at(20, -delay)) for delay in delays), ("a", 1, None))
    assert_rows_close(
        run(
            quality.feed_arrival_delays,
            activity | make_export_rows((1, 1, 1, 1)) | {feeds.CHANGES: []},
        ),
        [
            ("category_records", "early", 1, 0.2),
            ("category_records", "under_a_minute", 2, 0.6),
            ("category_records", "under_an_hour", 1, 0.8),
            ("category_records", "later", 1, 1.0),
            ("customer_snapshots", "under_a_minute", 1, 1.0),
        ],
    )


def test_audit_reports_first_failed_check_per_bucket(run):
    listing = make_object_rows(
        ("bare", "processed/customers_processed_old/a.parquet", 1, 1),
        ("litter", f"{DETAIL_PREFIX}_temporary/a.parquet", 1, 1),
        ("litter", f"{DETAIL_PREFIX}a.parquet", 0, 1),
        *(
            (bucket, f"{DETAIL_PREFIX}a.parquet", 1, 2)
            for bucket in ("half", "stale", "fine")
        ),
        ("stale", f"{STATISTICS_PREFIX}a.parquet", 1, 1),
        ("fine", f"{STATISTICS_PREFIX}a.parquet", 1, 2),
    )
    assert_rows_close(
        run(lake.lake_output_audit, listing),
        [
            ("bare", 0, 0, 0, "no_objects"),
            ("litter", 2, 0, 0, "no_data"),
            ("half", 1, 1, 0, "no_statistics"),
            ("stale", 1, 1, 1, "stale_statistics"),
            ("fine", 1, 1, 1, "ok"),
        ],
    )


def test_prefix_usage_counts_directory_markers_and_preserves_double_slashes(run):
    listing = make_object_rows(("b", "a/", 0, 3), ("b", "a//x", 5, 1), ("b", "y", 2, 2))
    assert_rows_close(
        run(lake.lake_prefix_usage, listing),
        [
            ("b", "", 0, 3, 7, at(3)),
            ("b", "a/", 1, 2, 5, at(3)),
            ("b", "a//", 2, 1, 5, at(1)),
        ],
    )


def test_partition_health_unescapes_cities_and_flags_multiple_small_files(run):
    sizes = {
        "a%2Fb+/year_month=M/1.parquet": 0,
        "a%2fb+/year_month=M/2.parquet": 2**26 - 1,
        "a%2fb+/year_month=M/.3.parquet": 1,
        "__HIVE_DEFAULT_PARTITION__/year_month=M/1.parquet": 2**26,
        "__HIVE_DEFAULT_PARTITION__/year_month=M/2.parquet": 1,
    }
    listing = make_object_rows(
        *(("b", f"{DETAIL_PREFIX}city={name}", size, 1) for name, size in sizes.items())
    )
    assert_rows_close(
        run(lake.lake_partition_health, listing),
        [
            ("b", "a/b+", "M", 2, 2**26 - 1, 2, True),
            ("b", None, "M", 2, 2**26 + 1, 1, False),
        ],
    )


def test_file_written_at_commit_timestamp_belongs_to_that_commit(run):
    commits = (("b", f"{DETAIL_PREFIX}_delta_log/{d}.json", 1, d) for d in (1, 2, 4))
    data_files = (("b", f"{DETAIL_PREFIX}{d}.parquet", 10**d, d) for d in (2, 3, 4, 5))
    listing = make_object_rows(
        *commits, *data_files, ("b", f"{STATISTICS_PREFIX}a.parquet", 7, 1)
    )
    assert_rows_close(
        run(lake.lake_reclaimable_space, listing),
        [
            ("b", DETAIL_PREFIX, "superseded", 1, 100),
            ("b", DETAIL_PREFIX, "live", 2, 11_000),
            ("b", DETAIL_PREFIX, "uncommitted", 1, 100_000),
            ("b", STATISTICS_PREFIX, "uncommitted", 1, 7),
        ],
    )


def test_duplicate_objects_match_on_bucket_etag_and_size(run):
    duplicates = [
        ("z", "b", 5, at(1), "t"),
        ("y", "b", 5, at(1), "t"),
        ("a", "b", 5, at(2), "t"),
    ]
    non_duplicates = [("c", "b", 6, at(1), "t"), ("d", "other", 5, at(1), "t")]
    for size, etag in ((0, "empty"), (5, None)):
        non_duplicates += [(f"{etag} {i}", "b", size, at(1), etag) for i in range(2)]
    result = run(
        lake.lake_duplicate_objects, {feeds.LAKE_OBJECTS: duplicates + non_duplicates}
    )
    assert_rows_close(result, [("b", "t", 5, "y", 3, 10)])
