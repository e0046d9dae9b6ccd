"""Predict the probability that a customer drops out of the export, given age, city and salary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, greatest, least, lit, mean, struct, when

from tarnflow.functions.numbers import magnitude_slice
from tarnflow.models.effects import EffectsModel, Term
from tarnflow.models.evaluation import Evaluation, evaluate
from tarnflow.models.population import age_step, data_split, split_train_test
from tarnflow.operators.enrich import with_age_band
from tarnflow.operators.snapshots import (
    LANDING_ORDER,
    list_export_dates,
    filter_by_export_dates,
)

# The first term fits the dropout rate per age band. The rest are regularized to avoid overfitting.
_TERMS = (
    Term(("age_category",), prior_rows=0),
    Term(("salary_step",), prior_rows=200),
    Term(("city",), prior_rows=200),
    Term(("age_step",), prior_rows=200),
)
_EVEN_ODDS = 0.5
_SALARY_STEPS_PER_DOUBLING = 2


def label_dropouts(snapshots: DataFrame) -> DataFrame:
    """Return the first export's customers, labelled `dropped_out` if absent from the last export."""
    export_dates = list_export_dates(snapshots)
    first = export_dates[:1]
    last = export_dates[-1:]
    extract_date = col("extract_date")
    attributes = struct(*LANDING_ORDER, "age", "city", "salary")
    records_with_id = filter_by_export_dates(snapshots, first + last).filter(
        col("id").isNotNull()
    )
    customers = records_with_id.groupBy("id").agg(
        F.max(when(extract_date.isin(first), attributes)).alias("then"),
        every(~extract_date.isin(last)).alias("dropped_out"),
    )
    return (
        customers.filter(col("then").isNotNull())
        .select("id", "then.age", "then.city", "then.salary", "dropped_out")
        .withColumn("data_split", data_split())
    )


def train_dropout_model(labelled: DataFrame, path: str) -> None:
    """Fit the model on the training split of the `label_dropouts` output and save it to `path`."""
    train, _ = split_train_test(_with_features(labelled))
    label = col("dropped_out").cast("double")
    EffectsModel(labelled.sparkSession, path).fit(
        train, label, _TERMS, mean, _EVEN_ODDS
    )


def score_dropout(customers: DataFrame, path: str) -> DataFrame:
    """Add a `risk` column with the saved model's prediction, clipped to [0, 1]."""
    scored = EffectsModel(customers.sparkSession, path).predict(
        _with_features(customers), "risk"
    )
    risk = least(greatest("risk", lit(0.0)), lit(1.0))
    return scored.select(*customers.columns, risk.alias("risk"))


def evaluate_dropout_model(labelled: DataFrame, path: str) -> Evaluation:
    """Compare the saved model's test MSE with a baseline of the dropout rate per age band."""
    train, test = split_train_test(with_age_band(labelled))
    label = col("dropped_out").cast("double")
    risk = col("risk")
    scored = score_dropout(test, path)
    return evaluate(
        train, scored, label, risk, lambda e: e * e, ["age_category"], _EVEN_ODDS
    )


def _with_features(customers: DataFrame) -> DataFrame:
    salary_step = magnitude_slice(col("salary"), _SALARY_STEPS_PER_DOUBLING)
    return with_age_band(customers).withColumns(
        {"age_step": age_step(), "salary_step": salary_step}
    )
