"""Refit the salary band limits to each city's salary distribution using k-means."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tarnflow.functions.bands import SALARY_BANDS
from tarnflow.models.population import has_plausible_salary
from tarnflow.operators.distribution import salary_counts

_RESULT_SCHEMA = (
    "city string, low_limit bigint, high_limit bigint,"
    " low_count bigint, medium_count bigint, high_count bigint, rounds int"
)


def refit_salary_limits(
    customers: DataFrame,
    initial_limits: tuple[int, int] = SALARY_BANDS.limits,
    max_rounds: int = 20,
) -> DataFrame:
    """Run k-means per city from `initial_limits` and return the two limits and each band's size.

    Each iteration computes the band means, rounded down, and moves each limit to the midpoint of
    the adjacent means, rounded up. A city stops iterating when a band is empty or the limits
    converge; `rounds` counts the iterations that changed a limit.

    Spark pre-aggregates customers to one row per city and plausible salary. That is at most a
    million rows per city regardless of its size, so each city is fitted within a single task.
    """

    def refit_city(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("salary")
        salaries = counts["salary"].to_numpy()
        weights = counts["count"].to_numpy()
        cumulative_counts = np.r_[0, weights.cumsum()]
        cumulative_salaries = np.r_[0, (salaries * weights).cumsum()]
        limits = np.array(initial_limits)
        for iteration in range(max_rounds + 1):
            band_offsets = np.r_[0, np.searchsorted(salaries, limits), len(salaries)]
            band_sizes = np.diff(cumulative_counts[band_offsets])
            if iteration == max_rounds or not band_sizes.all():
                break
            means = np.diff(cumulative_salaries[band_offsets]) // band_sizes
            new_limits = (means[:-1] + means[1:] + 1) // 2
            if (new_limits == limits).all():
                break
            limits = new_limits
        return pd.DataFrame([(counts["city"].iloc[0], *limits, *band_sizes, iteration)])

    by_city = salary_counts(customers.where(has_plausible_salary()), ["city"]).groupBy(
        "city"
    )
    return by_city.applyInPandas(refit_city, _RESULT_SCHEMA)
