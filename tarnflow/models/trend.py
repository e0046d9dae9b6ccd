"""Linear regression of salary on age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_r2, regr_slope, when

from tarnflow.models.population import filter_plausible_customers


def fit_salary_regressions(
    customers: DataFrame, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Fit a least-squares regression of salary on age per group, in a single aggregation.

    Only plausible customers are included. A group with constant age gets null estimates. A group
    with constant salary gets a zero slope and a null `r_squared`. Both cases are detected by
    comparing min and max, since variances are subject to rounding error.
    """
    constant_age, constant_salary = (
        F.min(name) == F.max(name) for name in ("age", "salary")
    )

    def guard_estimate(estimate: Column, fallback: Column | float | None) -> Column:
        return (
            when(constant_age, None).when(constant_salary, fallback).otherwise(estimate)
        )

    groups = filter_plausible_customers(customers).groupBy(*keys)
    return groups.agg(
        count("*").alias("row_count"),
        guard_estimate(regr_slope("salary", "age"), 0.0).alias("slope"),
        guard_estimate(regr_intercept("salary", "age"), F.min("salary")).alias(
            "intercept"
        ),
        guard_estimate(regr_r2("salary", "age"), None).alias("r_squared"),
    )
