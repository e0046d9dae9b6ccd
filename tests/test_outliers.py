"""Test sigma clipping against a row-by-row reference implementation using exact fractions."""

from collections import defaultdict
from fractions import Fraction

import pytest

from tarnflow.operators.enrich import with_age_band
from tarnflow.operators.outliers import sigma_clip_salaries, get_outlier_rows
from tarnflow.plans import salaries
from tarnflow.sources.feeds import EXTRACT
from tests.support import assert_rows_close, to_multiset, create_df

SCHEMA = "city string, salary bigint"


def brute_force_sigma_clip(rows, deviations=3, max_rounds=10):
    groups = defaultdict(list)
    for *key, salary in rows:
        if salary is not None:
            groups[tuple(key)].append(salary)
    for key, values in groups.items():
        inliers, rounds = values, 0
        while rounds < max_rounds:
            mean = Fraction(sum(inliers), len(inliers))
            variance = sum((salary - mean) ** 2 for salary in inliers) / len(inliers)
            threshold = Fraction(deviations) ** 2 * variance
            next_inliers = [
                salary for salary in inliers if (salary - mean) ** 2 <= threshold
            ]
            if next_inliers == inliers:
                break
            inliers, rounds = next_inliers, rounds + 1
        outlier_count = len(values) - len(inliers)
        yield *key, len(inliers), outlier_count, sum(inliers) / len(inliers), min(
            inliers
        ), max(inliers), rounds


def test_clipped_city_statistics_match_brute_force(spark, feeds_dir):
    df = with_age_band(EXTRACT.read(spark, feeds_dir)).select(
        "city", "age_category", "salary"
    )
    assert_rows_close(
        salaries.clipped_city_statistics(spark, feeds_dir),
        brute_force_sigma_clip(df.collect()),
    )


def test_salary_exactly_at_threshold_is_retained_at_any_magnitude(spark):
    # In a group with nine equal values, a different tenth value lies exactly three standard
    # deviations from the group mean.
    pairs = [(1, 2), (48_500, 4_047_360_601), (2**63 - 1, -(2**63)), (2**62, 2**62 + 1)]
    rows = [
        (f"{base}", salary)
        for base, extreme in pairs
        for salary in [base] * 9 + [extreme]
    ]
    rows += [
        (f"{base}+", salary)
        for base, extreme in pairs
        for salary in [base] * 10 + [extreme]
    ]
    clipped = sigma_clip_salaries(create_df(spark, SCHEMA, rows), ["city"])
    assert all(row.dropped_count == row.city.endswith("+") for row in clipped.collect())
    assert_rows_close(clipped, brute_force_sigma_clip(rows))


@pytest.mark.parametrize("deviations, max_rounds", [(3, 0), (3, 2), (3, 10), (1.5, 4)])
def test_sigma_clip_respects_limits_and_reports_outlier_rows(
    spark, deviations, max_rounds
):
    values = [
        *range(3000),
        *range(0, 3000, 7),
        *(10**power for power in range(4, 19)),
        -(10**9),
        None,
    ]
    rows = [(None, salary) for salary in values] + [("", 5)]
    customers = create_df(spark, SCHEMA, rows)
    clipped = sigma_clip_salaries(customers, ["city"], deviations, max_rounds)
    expected = list(brute_force_sigma_clip(rows, deviations, max_rounds))
    assert_rows_close(clipped, expected)
    min_salary, max_salary = expected[0][4:6]
    outliers = [
        (salary,) for salary in values[:-1] if not min_salary <= salary <= max_salary
    ]
    assert to_multiset(
        get_outlier_rows(customers, clipped, ["city"]).select("salary")
    ) == to_multiset(outliers)
