"""An additive model over categorical features.

A prediction is an intercept plus one effect per term, such as the effect of the customer's city.
Terms are fitted sequentially, each to the residuals of the previous ones; with medians this is
Tukey's median polish. Unseen categories have no effect, and null is treated as its own category.

Training materializes the features and target once, then runs one aggregation per term. Effects are
stored as tables and applied with joins, so there is no limit on feature cardinality.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exp,
    ifnull,
    lit,
    ln,
    percentile_approx,
    zeroifnull,
)

from tarnflow.errors import NoDataError
from tarnflow.operators.joins import null_safe_join
from tarnflow.storage import files
from tarnflow.storage.scratch import materialize, temporary_results
from tarnflow.storage.table import Table

# An aggregate function, such as `mean` to minimize squared error or `median` for absolute error.
CentreAggregator = Callable[[Column], Column]


def median(value: Column) -> Column:
    """Approximate the median in bounded memory, with a relative rank error of at most 1/10,000."""
    return percentile_approx(value, 0.5, 10_000)


@dataclass(frozen=True)
class Term:
    """A model term with one effect per distinct combination of values in `columns`.

    Each effect is shrunk towards zero, as if there were `prior_rows` extra rows with no effect,
    to avoid overfitting rare categories.
    """

    columns: tuple[str, ...]
    prior_rows: int


@dataclass(frozen=True)
class EffectsModel:
    """An effects model persisted in the directory `path`: `fit` saves it and `predict` loads it."""

    spark: SparkSession
    path: str

    def fit(
        self,
        df: DataFrame,
        target: Column,
        terms: Sequence[Term],
        aggregator: CentreAggregator,
        default: float,
        multiplicative: bool = False,
    ) -> None:
        """Fit the model to `target` and save it. If `df` is empty, the model predicts `default`.

        With `multiplicative`, effects are multiplied rather than added and `target` must be
        positive.
        """
        files.write_json(self.spark, self._index_path, {})
        if multiplicative:
            target, default = ln(target), math.log(default)
        features = dict.fromkeys(name for term in terms for name in term.columns)
        target = target.cast("double").alias("_residual")
        residual = col("_residual")
        with temporary_results(self.spark):
            df = materialize(df.select(*features, target)).rows
            (intercept,) = df.agg(ifnull(aggregator(residual), lit(default))).first()
            df = df.withColumn("_residual", residual - intercept)
            for term_index, term in enumerate(terms):
                shrinkage_factor = count("*") / (count("*") + term.prior_rows)
                effects_table = self._effects(term_index)
                effect = (aggregator(residual) * shrinkage_factor).alias("effect")
                effects_table.overwrite(df.groupBy(*term.columns).agg(effect))
                df = null_safe_join(df, effects_table.read(), term.columns)
                df = df.withColumn("_residual", residual - col("effect")).drop("effect")
        metadata = {
            "overall": intercept,
            "terms": [term.columns for term in terms],
            "multiplicative": multiplicative,
        }
        files.write_json(self.spark, self._index_path, metadata)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction as the column named by `output_col`."""
        metadata = files.read_json(self.spark, self._index_path)
        if not metadata:
            raise NoDataError(f"there is no complete model at {self.path}")
        df = df.withColumn(output_col, lit(metadata["overall"]))
        for term_index, columns in enumerate(metadata["terms"]):
            df = null_safe_join(df, self._effects(term_index).read(), columns, "left")
            df = df.withColumn(output_col, col(output_col) + zeroifnull("effect")).drop(
                "effect"
            )
        return (
            df.withColumn(output_col, exp(output_col))
            if metadata["multiplicative"]
            else df
        )

    @property
    def _index_path(self) -> str:
        return files.child_path(self.path, "model.json")

    def _effects(self, term_index: int) -> Table:
        return Table(self.spark, files.child_path(self.path, f"effects-{term_index}"))
