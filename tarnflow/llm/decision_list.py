"""Learn interpretable quality rules from labelled documents.

Sequential covering (Fürnkranz and Widmer 1994, Cohen 1995) learns one rule at a time: it grows a
conjunction of threshold conditions on two thirds of the examples, prunes it on the rest, and
removes the examples it covers. The resulting decision list compiles to a single `CASE WHEN`
expression, so applying it requires no shuffle or Python UDF.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import pairwise, starmap
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tarnflow.errors import NoDataError
from tarnflow.llm.labelled import sample_labelled_documents
from tarnflow.llm.text_statistics import text_measures, with_text_statistics
from tarnflow.storage import files


@dataclass(frozen=True)
class Example:
    """A labelled document's features, used to prune rules if `held_out` and to grow them if not."""

    measures: dict[str, float]
    bad: bool
    held_out: bool


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `measure > threshold` if `above`, else `measure <= threshold`."""

    measure: str
    above: bool
    threshold: float

    def holds(self, measures: dict[str, float] | dict[str, Column]) -> bool | Column:
        """Evaluate the condition on numeric values or Spark columns."""
        value = measures[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Documents that match no rule are accepted."""

    rules: tuple[Rule, ...]

    def first_match(self, measures: dict[str, Column]) -> Column:
        """Return a column with the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(and_, (condition.holds(measures) for condition in rule))
            case_expr = case_expr.when(predicate, _format_rule(rule))
        return case_expr

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a JSON file."""
        files.write_json(
            spark, path, {"rules": [list(map(astuple, rule)) for rule in self.rules]}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load rules from a JSON file written by `save`."""
        if not (payload := files.read_json(spark, path)):
            raise NoDataError(f"there are no rules at {path}")
        return cls(tuple(tuple(starmap(Condition, rule)) for rule in payload["rules"]))

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "else accept"]
        )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 10_000,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn rejection rules, treating documents labelled 0 or false as bad examples.

    Spark computes text statistics for a seeded sample of at most `max_examples` labelled
    documents. Their eight features are collected to the driver, but their text is not. The
    decision list is empty if there are no bad examples.
    """
    measures = text_measures()
    sample_df = sample_labelled_documents(
        documents, labels, label_column, max_examples, seed
    )
    rows = (
        with_text_statistics(sample_df)
        .select("label", "draw", *measures.values())
        .collect()
    )
    examples = [
        Example(
            dict(zip(measures, values)), bad=not label, held_out=sample_hash % 3 == 0
        )
        for label, sample_hash, *values in rows
    ]
    return fit_decision_list(examples, min_precision)


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the `with_text_statistics` counts and quality filter results for the `text` column.

    `base_failed` is true if the text has too few words (including null text) or too many words in
    repeated windows. `rejected_by` is the first matching learned rule. `kept` is true if the
    document passes the base checks and matches no rule.
    """
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * word_count
    return (
        with_text_statistics(documents)
        .withColumn("base_failed", (word_count < min_words) | is_repetitive)
        .withColumn("rejected_by", rules.first_match(text_measures()))
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def fit_decision_list(
    examples: Sequence[Example], min_precision: float = 0.8
) -> DecisionList:
    """Add rules until the next rule's precision falls below `min_precision`.

    Precision is smoothed with a pseudocount of one good example, so a rule must cover several bad
    examples to qualify.
    """
    rules = []
    while grown_rule := _grow_rule(
        [example for example in examples if not example.held_out]
    ):
        rule = _prune_rule(
            grown_rule, [example for example in examples if example.held_out]
        )
        n_bad, n_good = _count_covered_examples(rule, examples)
        if n_bad / (n_bad + n_good + 1) < min_precision:
            break
        rules.append(rule)
        examples = [example for example in examples if not _covers(rule, example)]
    return DecisionList(tuple(rules))


def _grow_rule(examples: list[Example]) -> Rule:
    """Greedily add the best condition until only bad examples remain or no split has any gain."""
    rule = ()
    while 0 < sum(example.bad for example in examples) < len(examples):
        gain, _, condition = max(
            _iter_candidate_splits(examples), key=lambda s: s[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        examples = [
            example for example in examples if condition.holds(example.measures)
        ]
    return rule


def _iter_candidate_splits(
    examples: list[Example],
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the best split for each feature as (FOIL gain, normalised margin, condition)."""
    total_bad = sum(example.bad for example in examples)

    def foil_gain(n_bad: int, n_covered: int) -> float:
        return (
            n_bad * math.log2(n_bad * len(examples) / (n_covered * total_bad))
            if n_bad
            else 0.0
        )

    for measure in examples[0].measures:
        sorted_pairs = sorted(
            (example.measures[measure], example.bad) for example in examples
        )
        splits, n_bad_below = [], 0
        for n_below, ((low, is_bad), (high, _)) in enumerate(
            pairwise(sorted_pairs), start=1
        ):
            n_bad_below += is_bad
            midpoint = (low + high) / 2
            if low < midpoint < high:
                margin = (high - low) / (sorted_pairs[-1][0] - sorted_pairs[0][0])
                splits.append(
                    (foil_gain(n_bad_below, n_below), margin, False, midpoint)
                )
                splits.append(
                    (
                        foil_gain(total_bad - n_bad_below, len(sorted_pairs) - n_below),
                        margin,
                        True,
                        midpoint,
                    )
                )
        if splits:
            best_gain, margin, above, threshold = max(splits)
            yield best_gain, margin, Condition(measure, above, threshold)


def _prune_rule(rule: Rule, held_out: list[Example]) -> Rule:
    """Return the shortest rule prefix with the best score on the held-out examples.

    The score is smoothed, so a prefix that covers no examples scores at chance level.
    """

    def score_prefix(prefix: Rule) -> float:
        n_bad, n_good = _count_covered_examples(prefix, held_out)
        return (n_bad - n_good) / (n_bad + n_good + 2)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def _count_covered_examples(rule: Rule, examples: Sequence[Example]) -> tuple[int, int]:
    """Return the (bad, good) counts of the examples covered by a rule."""
    bad_flags = [example.bad for example in examples if _covers(rule, example)]
    return sum(bad_flags), len(bad_flags) - sum(bad_flags)


def _covers(rule: Rule, example: Example) -> bool:
    return all(condition.holds(example.measures) for condition in rule)


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
