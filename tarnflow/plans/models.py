"""Train models on customer data, save them, and score with the saved models."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tarnflow.models.band_limits import refit_salary_limits
from tarnflow.models.dropout import (
    evaluate_dropout_model,
    label_dropouts,
    score_dropout,
    train_dropout_model,
)
from tarnflow.models.evaluation import Evaluation
from tarnflow.models.salary import (
    evaluate_salary_model,
    impute_salaries,
    train_salary_model,
)
from tarnflow.models.segments import Segments, fit_segments
from tarnflow.models.trend import fit_salary_regressions
from tarnflow.sources.feeds import EXTRACT, SNAPSHOTS
from tarnflow.storage import files
from tarnflow.storage.scratch import materialize, create_scratch_dir

log = logging.getLogger(__name__)


def city_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of salary on age for each city."""
    return fit_salary_regressions(EXTRACT.read(spark, data_dir))


CITY_SALARY_TREND_SQL = """
SELECT city, count(*) AS row_count,
    CASE WHEN min(age) < max(age) THEN covar_pop(salary, age) / var_pop(age) END AS slope,
    avg(salary) - slope * avg(age) AS intercept,
    CASE WHEN min(age) < max(age) AND min(salary) < max(salary) THEN corr(salary, age) ** 2 END
        AS r_squared
FROM customer_extract WHERE age BETWEEN 0 AND 120 AND salary BETWEEN 1 AND 1000000 GROUP BY 1
"""


def salary_band_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the two salary band thresholds to each city's salary distribution."""
    return refit_salary_limits(EXTRACT.read(spark, data_dir))


def salary_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict salary from age and city, then impute missing salaries."""
    customers = EXTRACT.read(spark, data_dir).drop("name")
    model_path = create_scratch_dir(spark, "salary_model")
    train_salary_model(customers, model_path)
    _log_evaluation(spark, model_path, evaluate_salary_model(customers, model_path))
    return impute_salaries(customers, model_path)


def customer_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on churn between the first and last exports and score each customer's risk."""
    labelled_df = materialize(label_dropouts(SNAPSHOTS.read(spark, data_dir))).rows
    model_path = create_scratch_dir(spark, "dropout_model")
    train_dropout_model(labelled_df, model_path)
    _log_evaluation(spark, model_path, evaluate_dropout_model(labelled_df, model_path))
    return score_dropout(labelled_df, model_path).select(
        "id", "dropped_out", "data_split", "risk"
    )


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cluster customers into nine segments by age and salary instead of using the fixed bands."""
    customers = EXTRACT.read(spark, data_dir).select("id", "age", "salary")
    model_path = files.child_path(
        create_scratch_dir(spark, "segments"), "segments.json"
    )
    fit_segments(customers, seed=seed).save(spark, model_path)
    return Segments.load(spark, model_path).assign(customers)


def _log_evaluation(
    spark: SparkSession, model_path: str, evaluation: Evaluation
) -> None:
    files.write_json(
        spark, files.child_path(model_path, "evaluation.json"), asdict(evaluation)
    )
    log.info("%s: %s", model_path, evaluation)
