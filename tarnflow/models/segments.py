"""Segment customers with k-means on age and salary, each scaled by its standard deviation.

Every k-means iteration on Spark scans all customers, so good initialization matters. A single pass
aggregates customers into a grid of at most 121 ages by 1,001 salary bins, and the initial centroids
are selected on that grid. The fixed age and salary bands are one candidate initialization, and no
iteration increases the cost, so the segments always fit at least as well as the bands.
"""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    floor,
    lit,
    var_pop,
)

from tarnflow.errors import NoDataError
from tarnflow.models.population import filter_plausible_customers
from tarnflow.operators.enrich import with_bands
from tarnflow.storage import files

_SALARY_BIN_WIDTH = 1000
_NUM_RANDOM_INITS = 3


@dataclass(frozen=True)
class Segments:
    """Cluster centroids as (age, salary) pairs, and the feature scales used to compute distances."""

    centres: list[list[float]]
    scales: list[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load segments from a JSON file written by `save`."""
        saved = files.read_json(spark, path)
        if not saved:
            raise NoDataError(f"there are no segments at {path}")
        return cls(**saved)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids and scales to a JSON file."""
        files.write_json(spark, path, asdict(self))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Return the plausible customers with their nearest `segment` (1-based) and its centroid."""
        age_scale, salary_scale = self.scales
        distances = []
        for age, salary in self.centres:
            age_diff = (col("age") - age) / age_scale
            salary_diff = (col("salary") - salary) / salary_scale
            distances.append(age_diff * age_diff + salary_diff * salary_diff)
        ages, salaries = (lit(list(values)) for values in zip(*self.centres))
        nearest = array_position("_distances", array_min("_distances")).cast("int")
        return (
            filter_plausible_customers(customers)
            .withColumn("_distances", array(*distances))
            .select(*customers.columns, nearest.alias("segment"))
            .withColumn("centre_age", element_at(ages, col("segment")))
            .withColumn("centre_salary", element_at(salaries, col("segment")))
        )


def fit_segments(
    customers: DataFrame, k: int = 9, seed: int = 42, tolerance: float = 0.02
) -> Segments:
    """Fit at most `k` centroids, iterating until each is within `tolerance` of its cluster mean."""
    customers = customers.select("age", "salary")
    grid = _aggregate_to_grid(customers)
    if grid.empty:
        return Segments([[0.0, 0.0]], [1.0, 1.0])
    scales = _compute_feature_scales(grid)
    centroids = (
        _select_initial_centroids(grid, scales, k, seed, tolerance / 10) * scales
    )
    while True:
        segments = Segments(sorted(centroids.tolist()), scales.tolist())
        means = (
            segments.assign(customers).groupBy("segment").avg("age", "salary").collect()
        )
        centroids = np.array([mean[1:] for mean in sorted(means)])
        if _settled(np.array(segments.centres) / scales, centroids / scales, tolerance):
            return segments


def _aggregate_to_grid(customers: DataFrame) -> pd.DataFrame:
    keys = ["age", "cell", "age_category", "salary_category"]
    banded = with_bands(filter_plausible_customers(customers))
    cells = banded.withColumn("cell", floor(col("salary") / _SALARY_BIN_WIDTH)).groupBy(
        *keys
    )
    summary = cells.agg(
        count("*").alias("rows"),
        avg("salary").alias("salary"),
        var_pop("salary").alias("salary_variance"),
    )
    return summary.toArrow().to_pandas().sort_values(keys)


def _compute_feature_scales(grid: pd.DataFrame) -> np.ndarray:
    points = grid[["age", "salary"]].to_numpy(float)
    weights = grid["rows"].to_numpy(float)
    deviations = points - np.average(points, axis=0, weights=weights)
    variance = np.average(deviations**2, axis=0, weights=weights)
    variance[1] += np.average(grid["salary_variance"], weights=weights)
    return np.where(variance > 0, np.sqrt(variance), 1.0)


def _select_initial_centroids(
    grid: pd.DataFrame, scales: np.ndarray, k: int, seed: int, tolerance: float
) -> np.ndarray:
    points = grid[["age", "salary"]].to_numpy(float) / scales
    weights = grid["rows"].to_numpy(float)
    rng = np.random.default_rng(seed)
    candidates = [
        _init_kmeans_plus_plus(points, weights, k, rng)
        for _ in range(_NUM_RANDOM_INITS)
    ]
    band_labels = grid.groupby(["age_category", "salary_category"]).ngroup().to_numpy()
    if band_labels.max() < k:
        candidates.append(_compute_centroids(points, weights, band_labels))

    def run_kmeans(centroids: np.ndarray) -> np.ndarray:
        while True:
            updated = _compute_centroids(
                points, weights, _squared_distances(points, centroids).argmin(axis=0)
            )
            if _settled(centroids, updated, tolerance):
                return updated
            centroids = updated

    def compute_inertia(centroids: np.ndarray) -> float:
        return weights @ _squared_distances(points, centroids).min(axis=0)

    return min(map(run_kmeans, candidates), key=compute_inertia)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centroids with k-means++ (Arthur and Vassilvitskii, 2007), favouring distant points."""
    centroid_indices = []
    sampling_weights = weights
    while len(centroid_indices) < k and sampling_weights.any():
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centroid_indices]
        ).min(axis=0)
    return points[centroid_indices]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points[:, 0] - centroids[:, :1]) ** 2 + (
        points[:, 1] - centroids[:, 1:]
    ) ** 2


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    sizes = np.bincount(labels, weights)
    sums = np.column_stack(
        [np.bincount(labels, weights * values) for values in points.T]
    )
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _settled(before: np.ndarray, after: np.ndarray, tolerance: float) -> bool:
    return (
        len(before) == len(after)
        and np.linalg.norm(after - before, axis=1).max() <= tolerance
    )
