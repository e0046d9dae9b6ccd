"""Evaluate a model on held-out data against a group-mean baseline."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ifnull, lit, sqrt, stddev, try_divide

from tarnflow.operators.joins import null_safe_join


@dataclass(frozen=True)
class Evaluation:
    """Mean test losses and the standard error of their difference. Undefined metrics are `None`."""

    test_rows: int
    model_error: float | None
    baseline_error: float | None
    standard_error: float | None

    @property
    def beats_baseline(self) -> bool:
        """Whether the model outperforms the baseline by more than two standard errors."""
        if self.standard_error is None:
            return False
        return self.model_error + 2 * self.standard_error < self.baseline_error


def evaluate(
    train: DataFrame,
    test: DataFrame,
    actual: Column,
    predicted: Column,
    loss: Callable[[Column], Column],
    baseline_keys: Sequence[str],
    default_baseline: float | None = None,
) -> Evaluation:
    """Compare the mean `loss` of the test predictions with that of each group's training mean.

    Groups unseen in training use `default_baseline`, or the global training mean if it is `None`.
    """
    group_means = train.groupBy(*baseline_keys).agg(
        avg(actual).alias("_baseline"), count("*").alias("_rows")
    )
    global_mean = group_means.select(
        F.sum(col("_baseline") * col("_rows")) / F.sum("_rows")
    )
    fallback = (
        global_mean.scalar() if default_baseline is None else lit(default_baseline)
    )
    losses = null_safe_join(test, group_means, baseline_keys, "left").select(
        loss(predicted - actual).alias("model"),
        loss(ifnull("_baseline", fallback) - actual).alias("baseline"),
    )
    std_error = try_divide(stddev(col("model") - col("baseline")), sqrt(count("*")))
    metrics = losses.agg(count("*"), avg("model"), avg("baseline"), std_error)
    return Evaluation(*metrics.first())
