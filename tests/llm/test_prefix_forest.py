"""Tests comparing prefix forest nearest-neighbour search with brute-force search."""

import math

import numpy as np
import pytest

from tarnflow.llm import plans
from tarnflow.llm.prefix_forest import (
    PrefixForest,
    compute_recall,
    find_nearest_neighbours,
)
from tests.llm.samples import read_table_rows
from tests.support import assert_rows_close, data_dir, create_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        for rank, vec_id in enumerate(nearest_ids, start=1):
            yield query_id, rank, vec_id, float(distances[vec_id])


def recall_of(actual, expected):
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected)


def generate_vectors(kind, count):
    rng = np.random.default_rng(6)
    noise = rng.normal(size=(count, 24))
    return {
        "shapeless": noise,
        "clustered": rng.normal(size=(50, 24))[np.arange(count) % 50] + noise / 10,
        "of any length": noise * rng.lognormal(size=(count, 1)),
        "far from the origin": noise + 1000,
    }[kind]


def test_plan_meets_recall_target_with_exact_distances(spark):
    embedding_rows = sorted(
        read_table_rows("sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    neighbours = plans.embedding_neighbours(spark, data_dir("sf0.1")).collect()
    query_ids = range(0, len(vectors), 100)
    assert sorted(row[:2] for row in neighbours) == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert recall_of(neighbours, brute_force_knn(vectors, query_ids)) >= 0.95
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )


@pytest.mark.parametrize(
    "kind", ["shapeless", "clustered", "of any length", "far from the origin"]
)
def test_default_parameters_meet_recall_target(spark, kind):
    vectors = generate_vectors(kind, 3000)
    vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    assert recall_of(neighbours, brute_force_knn(vectors, range(0, 3000, 20))) >= 0.95


def test_search_scores_few_candidates_for_clustered_vectors():
    vectors = generate_vectors("clustered", 10_000)
    ids = np.arange(10_000)
    results = PrefixForest(ids, vectors, trees=48, seed=0).search(
        ids[:50], vectors[:50], 10, 0.95
    )
    assert max(num_candidates for _, _, num_candidates in results) <= 250


def test_full_recall_is_exact_across_segments_and_blocks_with_ties(spark):
    vectors = np.random.default_rng(1).integers(1, 4, size=(200, 3)).astype(float)
    vectors[::3] = 2
    vectors_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    exact_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), recall=1, segment_size=40
    )
    assert_rows_close(exact_df, brute_force_knn(vectors, range(0, 200, 2)))
    assert compute_recall(exact_df.filter("rank <= 7"), exact_df) == pytest.approx(0.7)


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [0.0, 4.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    vectors_df = create_df(
        spark, SCHEMA, [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows]
    )
    expected = [(10, 1, 11, 5.0), (10, 2, 11, 5.0), (11, 1, 10, 5.0)]
    assert_rows_close(find_nearest_neighbours(vectors_df, vectors_df), expected)
