"""Impute salary from age and city, so missing salaries need not default to the `High` band.

There are two candidate models. The first scales a salary-by-age curve by a per-city factor; it
fits medians, which are robust to salaries reported per month or in cents. The second predicts the
mean per city and age band, which suits fixed pay grades. Model selection uses a validation set
held out from the training split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, mean, when, xxhash64

from tarnflow.functions.bands import SALARY_BANDS
from tarnflow.models.effects import EffectsModel, Term, median
from tarnflow.models.evaluation import Evaluation, evaluate
from tarnflow.models.population import (
    age_step,
    data_split,
    has_plausible_salary,
    split_train_test,
)
from tarnflow.operators.enrich import with_age_band
from tarnflow.operators.statistics import CITY_AND_AGE

# The interaction term lets a city deviate from the shared age curve where it has enough data.
_AGE_CURVE_TERMS = (
    Term(("age_step",), prior_rows=3),
    Term(("city",), prior_rows=10),
    Term(("city", "age_step"), prior_rows=50),
)
_GROUP_TERMS = (Term(CITY_AND_AGE, prior_rows=0),)

_HOLDOUT_MODULUS = 4
_PREDICTION_DECIMALS = 6


def train_salary_model(customers: DataFrame, path: str) -> None:
    """Fit the model on the training split of customers with a plausible salary, and save it."""
    train, _ = split_train_test(
        _with_features(customers.select("id", "age", "city", "salary"))
    )
    default = sum(SALARY_BANDS.limits) / len(SALARY_BANDS.limits)
    model = EffectsModel(customers.sparkSession, path)
    salary = col("salary")

    def fit_age_curve(df: DataFrame) -> None:
        # Deduplicate first: repeated rows add no information about other customers.
        model.fit(
            df.distinct(),
            salary,
            _AGE_CURVE_TERMS,
            median,
            default,
            multiplicative=True,
        )

    is_holdout = xxhash64("id") % _HOLDOUT_MODULUS == 0
    fit_age_curve(train.filter(~is_holdout))
    if _evaluate_against_baseline(
        train.filter(~is_holdout), train.filter(is_holdout), path
    ).beats_baseline:
        fit_age_curve(train)
    else:
        model.fit(train, salary, _GROUP_TERMS, mean, default)


def impute_salaries(customers: DataFrame, path: str) -> DataFrame:
    """Add `data_split`, the saved model's `predicted_salary`, and `filled_salary`."""
    model = EffectsModel(customers.sparkSession, path)
    predicted = F.round("_salary", _PREDICTION_DECIMALS)
    return model.predict(_with_features(customers), "_salary").select(
        *customers.columns,
        "data_split",
        predicted.alias("predicted_salary"),
        ifnull(col("salary").cast("double"), predicted).alias("filled_salary"),
    )


def evaluate_salary_model(customers: DataFrame, path: str) -> Evaluation:
    """Compare the saved model's test MAE with a baseline of the mean per city and age band."""
    return _evaluate_against_baseline(
        *split_train_test(_with_features(customers)), path
    )


def _evaluate_against_baseline(
    train: DataFrame, test: DataFrame, path: str
) -> Evaluation:
    actual = col("salary")
    predicted = col("predicted_salary")
    scored = impute_salaries(test.drop("data_split"), path)
    return evaluate(train, scored, actual, predicted, F.abs, CITY_AND_AGE)


def _with_features(customers: DataFrame) -> DataFrame:
    split = when(has_plausible_salary(), data_split()).otherwise("unlabelled")
    return with_age_band(customers).withColumns(
        {"data_split": split, "age_step": age_step()}
    )
