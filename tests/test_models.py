"""Test models against brute-force references or the baselines they must beat on held-out rows."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tarnflow.errors import NoDataError
from tarnflow.models import dropout, salary
from tarnflow.models.band_limits import refit_salary_limits
from tarnflow.models.segments import fit_segments
from tarnflow.models.trend import fit_salary_regressions
from tarnflow.plans import models
from tarnflow.sources.feeds import EXTRACT, SNAPSHOTS
from tests.support import assert_rows_close, to_multiset, data_dir, create_df

CUSTOMER_SCHEMA = "id bigint, age int, city string, salary bigint"


def age_band(age):
    return 2 if age is None else (age >= 30) + (age >= 50)


def compute_group_means(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: np.mean(values, axis=0) for key, values in groups.items()}


def is_plausible_salary(amount):
    return amount is not None and 1 <= amount <= 1_000_000


def fit_reference_bands(salaries, max_rounds=20):
    low, high, rounds = 40000, 70000, 0
    while True:
        bands = [
            [s for s in salaries if (s >= low) + (s >= high) == band]
            for band in range(3)
        ]
        means = [sum(band) // len(band) for band in bands if band]
        new_limits = [
            math.ceil((left + right) / 2) for left, right in zip(means, means[1:])
        ]
        if rounds == max_rounds or not all(bands) or new_limits == [low, high]:
            return low, high, *map(len, bands), rounds
        (low, high), rounds = new_limits, rounds + 1


def test_band_limits_match_brute_force(spark, feeds_dir):
    customers = EXTRACT.read(spark, feeds_dir)
    salaries = defaultdict(list)
    for row in customers.collect():
        if is_plausible_salary(row.salary):
            salaries[row.city].append(row.salary)
    converged = [(city, *fit_reference_bands(salaries[city])) for city in salaries]
    capped = [
        (city, *fit_reference_bands(salaries[city], max_rounds=2)) for city in salaries
    ]
    assert to_multiset(models.salary_band_refit(spark, feeds_dir)) == to_multiset(
        converged
    )
    assert to_multiset(refit_salary_limits(customers, max_rounds=2)) == to_multiset(
        capped
    )


def test_salary_regression_handles_degenerate_groups(spark):
    points = {
        "one age": [(30, 1), (30, 9)],
        "flat": [(20, 7), (40, 7)],
        None: [(0, 5), (10, 25)],
    }
    rows = [(1, age, city, amount) for city in points for age, amount in points[city]]
    assert_rows_close(
        fit_salary_regressions(create_df(spark, CUSTOMER_SCHEMA, rows)),
        [
            ("one age", 2, None, None, None),
            ("flat", 2, 0.0, 7.0, None),
            (None, 2, 2.0, 5.0, 1.0),
        ],
    )


def test_salary_imputation_scores_all_customers_using_only_age_and_city(
    spark, feeds_dir
):
    imputed = models.salary_imputation(spark, feeds_dir).collect()
    assert to_multiset(row[:4] for row in imputed) == to_multiset(
        EXTRACT.read(spark, feeds_dir).drop("name")
    )
    predictions = {(row.age, row.city): row.predicted_salary for row in imputed}
    for row in imputed:
        held_out = row.id is not None and row.id % 5 == 0
        split = (
            ("test" if held_out else "train")
            if is_plausible_salary(row.salary)
            else "unlabelled"
        )
        assert row.data_split == split
        assert 0 < row.predicted_salary == predictions[row.age, row.city] < math.inf
        assert row.filled_salary == (
            row.predicted_salary if row.salary is None else float(row.salary)
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_salary_model_beats_group_mean_baseline_on_test_split(spark, tmp_path, scale):
    customers = EXTRACT.read(spark, data_dir(scale))
    salary.train_salary_model(customers, str(tmp_path))
    imputed = salary.impute_salaries(customers, str(tmp_path))
    train, test = (
        imputed.filter(col("data_split") == split).collect()
        for split in ("train", "test")
    )
    means = compute_group_means(
        ((row.city, age_band(row.age)), row.salary) for row in train
    )
    global_mean = fmean(row.salary for row in train)
    baseline = fmean(
        abs(means.get((r.city, age_band(r.age)), global_mean) - r.salary) for r in test
    )
    error = fmean(abs(row.predicted_salary - row.salary) for row in test)
    assert error < baseline
    metrics = salary.evaluate_salary_model(customers, str(tmp_path))
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (error, baseline)
    )


@pytest.mark.parametrize(
    "flood",
    [
        "7L AS id, 40 AS age, 'Skyvidem' AS city, 3000L AS salary",
        "id, age, city, 1L AS salary",
    ],
    ids=["one row", "one salary"],
)
def test_salary_model_is_robust_when_a_third_of_rows_are_outliers(
    spark, tmp_path, flood
):
    customers = EXTRACT.read(spark, data_dir("sf0.01")).drop("name")
    half_sample = customers.filter(xxhash64("id") > 0)
    contaminated = customers.union(half_sample.selectExpr(*flood.split(", ")))
    salary.train_salary_model(contaminated, str(tmp_path))
    metrics = salary.evaluate_salary_model(contaminated, str(tmp_path))
    assert metrics.model_error < metrics.baseline_error


def test_salary_model_fits_only_train_split_and_scores_unseen_customers(
    spark, tmp_path
):
    rows = [
        (1, 30, "A", 50_000),
        (2, 60, "B", 50_000),
        (5, 30, "A", 1),
        (6, 30, "A", 10**9),
    ]
    unseen_df = create_df(
        spark, CUSTOMER_SCHEMA, [(9, 30, "A", None), (9, None, "unseen", None)]
    )
    with pytest.raises(NoDataError):
        salary.impute_salaries(unseen_df, str(tmp_path))
    salary.train_salary_model(create_df(spark, CUSTOMER_SCHEMA, rows), str(tmp_path))
    imputed = salary.impute_salaries(unseen_df, str(tmp_path)).collect()
    assert [row.filled_salary for row in imputed] == [50_000] * 2


@pytest.mark.parametrize(
    "pay", ["grade + pmod(xxhash64(id), 1001) - 500", "grade", "48500"]
)
def test_salary_model_is_comparable_to_baseline_on_fixed_pay_grades(
    spark, tmp_path, pay
):
    customers = (
        spark.range(6000)
        .selectExpr(
            "id", "pmod(hash(id), 50) + 18 AS age", "pmod(hash(id, 1), 6) AS step"
        )
        .selectExpr(
            "*",
            "30000 + 20000 * (int(age >= 30) + int(age >= 50)) + 5000 * step AS grade",
        )
        .selectExpr("id", "age", "string(step) AS city", f"bigint({pay}) AS salary")
    )
    salary.train_salary_model(customers, str(tmp_path))
    metrics = salary.evaluate_salary_model(customers, str(tmp_path))
    assert metrics.model_error <= 1.02 * metrics.baseline_error


def load_first_export(spark, folder):
    """Return the first export's customers keyed by id, and the set of ids in the last export."""
    rows = (
        SNAPSHOTS.read(spark, folder)
        .orderBy("extract_date", "landed_at", "row_id")
        .collect()
    )
    by_id = {
        r.id: r
        for r in rows
        if r.extract_date == rows[0].extract_date and r.id is not None
    }
    return by_id, {row.id for row in rows if row.extract_date == rows[-1].extract_date}


def test_dropout_model_is_no_worse_than_age_band_baseline_on_train_split(
    spark, feeds_dir
):
    cohort, retained_ids = load_first_export(spark, feeds_dir)
    scored = models.customer_dropout_model(spark, feeds_dir).collect()
    labels = [
        (key, key not in retained_ids, "train" if key % 5 else "test") for key in cohort
    ]
    assert to_multiset(row[:3] for row in scored) == to_multiset(labels)
    assert all(0 <= row.risk <= 1 for row in scored)
    train = [row for row in scored if row.data_split == "train"]
    rates = compute_group_means(
        (age_band(cohort[row.id].age), row.dropped_out) for row in train
    )
    baseline = sum(
        (rates[age_band(cohort[row.id].age)] - row.dropped_out) ** 2 for row in train
    )
    assert sum((row.risk - row.dropped_out) ** 2 for row in train) <= baseline + 1e-9


def test_dropout_model_beats_age_band_baseline_on_test_split(spark, tmp_path):
    labelled = dropout.label_dropouts(SNAPSHOTS.read(spark, data_dir("sf0.1")))
    dropout.train_dropout_model(labelled, str(tmp_path))
    scored = dropout.score_dropout(labelled, str(tmp_path))
    train, test = (
        scored.filter(col("data_split") == split).collect()
        for split in ("train", "test")
    )
    rates = compute_group_means((age_band(row.age), row.dropped_out) for row in train)
    baseline = fmean((rates[age_band(row.age)] - row.dropped_out) ** 2 for row in test)
    error = fmean((row.risk - row.dropped_out) ** 2 for row in test)
    assert len(test) >= 500 and error < baseline
    metrics = dropout.evaluate_dropout_model(labelled, str(tmp_path))
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (error, baseline)
    )


def test_segments_use_nearest_converged_centroid_and_fit_no_worse_than_bands(
    spark, feeds_dir
):
    rows = models.customer_segments(spark, feeds_dir).collect()
    valid_df = EXTRACT.read(spark, feeds_dir).filter(
        "age BETWEEN 0 AND 120 AND salary BETWEEN 1 AND 1e6"
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        valid_df.select("id", "age", "salary")
    )
    if not rows:
        return
    scales = np.std([row[1:3] for row in rows], axis=0)
    points, assigned_centroids = (
        np.array([row[cols] for row in rows]) / scales
        for cols in (slice(1, 3), slice(4, 6))
    )
    centroids = dict(zip((row.segment for row in rows), assigned_centroids))
    assert centroids.keys() <= set(range(1, 10))

    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert all(
        (squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-9).all()
        for centroid in centroids.values()
    )
    for segment, mean in compute_group_means(
        zip((row.segment for row in rows), points)
    ).items():
        assert math.dist(mean, centroids[segment]) <= 0.05
    bands = [
        (age_band(row.age), (row.salary >= 40000) + (row.salary >= 70000))
        for row in rows
    ]
    band_means = compute_group_means(zip(bands, points))
    assert (
        squared_distances.sum()
        <= ((points - [band_means[band] for band in bands]) ** 2).sum()
    )


def test_segments_are_deterministic_for_fixed_seed(spark):
    customers = EXTRACT.read(spark, data_dir("sf0.001"))
    first, second = (
        fit_segments(df, seed=7) for df in (customers, customers.repartition(5))
    )
    assert np.allclose(first.centres, second.centres, rtol=1e-12)


def test_identical_customers_form_one_segment(spark):
    segments = fit_segments(
        create_df(spark, CUSTOMER_SCHEMA, [(1, 33, None, 50_001)] * 3)
    )
    assert (segments.centres, segments.scales) == ([[33, 50_001]], [1, 1])
