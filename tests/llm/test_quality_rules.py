"""Tests comparing text statistics with a Python reference and learned rules with held-out labels."""

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from tarnflow.llm import corpus, plans
from tarnflow.llm.decision_list import (
    Condition,
    DecisionList,
    Example,
    apply_quality_rules,
    fit_decision_list,
    learn_quality_rules,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    read_table_rows,
)
from tests.support import data_dir, get_final_plan, create_df

NO_RULES = DecisionList(())
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted_by_hand(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_statistics_match_reference_on_edge_case_texts(spark):
    repeated_span_text = f"{make_numbered_words(0, 9)} {make_numbered_words(100, 42)} {make_numbered_words(0, 9)}"
    boundary_texts = [
        "x " * 8,
        "x " * 9,
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        repeated_span_text,
        repeated_span_text[:-3],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        repeated_span_text.replace(" w100", ""),
        "a\n \n \na\na \na",
    ]
    stats_by_id = index_by_id(
        apply_quality_rules(documents(spark, texts), NO_RULES).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert [stats_by_id[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(counted_by_hand, texts)
    )


def test_plan_matches_reference_counts_and_agrees_with_labels(spark):
    results_by_id = index_by_id(plans.rule_verdicts(spark, data_dir("sf0.01")))
    for document in read_table_rows("sf0.01", "documents"):
        assert results_by_id[document["doc_id"]][1:7] == counted_by_hand(
            document["text"]
        )
    assert not any(row.base_failed and row.kept for row in results_by_id.values())
    label_matches = [
        results_by_id[label["doc_id"]].kept == label["quality"]
        for label in read_table_rows("sf0.01", "labels")
        if not results_by_id[label["doc_id"]].base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)


def test_rules_generalize_to_held_out_documents(spark):
    docs_df = corpus.read_table(spark, data_dir("sf0.1"), "documents")
    labels_df = corpus.read_table(spark, data_dir("sf0.1"), "labels")
    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 4 > 0"), max_examples=1000
    )
    held_out_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), rules
    )
    rejection_rate = avg(col("rejected_by").isNotNull().cast("int"))
    rates_by_label = dict(
        held_out_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(rejection_rate)
        .collect()
    )
    assert rates_by_label[0] > 0.95 and rates_by_label[1] < 0.005


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = random.Random(5)

    def get_true_label(features):
        return (features["a"] > 0.6 and features["b"] <= 0.4) or features["c"] > 0.9

    points = [{name: rng.random() for name in "abcd"} for _ in range(4000)]
    examples = [
        Example(point, get_true_label(point) != (rng.random() < 0.02), index % 3 == 0)
        for index, point in enumerate(points[:3000])
    ]
    rules = fit_decision_list(examples).rules
    label_matches = [
        any(all(condition.holds(point) for condition in rule) for rule in rules)
        == get_true_label(point)
        for point in points[3000:]
    ]
    assert sum(label_matches) > 980 and sum(map(len, rules)) <= 12


def test_learns_no_rules_from_noise_or_constant_features():
    rng = random.Random(1)
    noise = [
        Example({"a": rng.random()}, rng.random() < 0.2, n % 3 == 0) for n in range(900)
    ]
    assert fit_decision_list(noise) == NO_RULES
    assert (
        fit_decision_list(
            [Example({"a": 1.0}, n % 2 == 0, n % 3 == 0) for n in range(30)]
        )
        == NO_RULES
    )


def test_reports_first_matching_rule_without_python_udf_or_shuffle(spark, tmp_path):
    uppercase_rule = (
        Condition("capital_share", True, 0.5),
        Condition("n_words", False, 200),
    )
    rules = DecisionList((uppercase_rule, (Condition("n_words", True, 100),)))
    texts = [prose(1).upper(), prose(2), prose(3, 50)]
    result_df = apply_quality_rules(documents(spark, texts), rules)
    assert [
        (row.rejected_by, row.kept) for row in result_df.orderBy("doc_id").collect()
    ] == [
        ("capital_share > 0.5 AND n_words <= 200", False),
        ("n_words > 100", False),
        (None, True),
    ]
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result_df))
    assert str(rules).endswith("reject if n_words > 100\nelse accept")
    rules.save(spark, str(tmp_path / "rules.json"))
    assert DecisionList.load(spark, str(tmp_path / "rules.json")) == rules


def test_learns_no_rules_from_null_duplicate_and_unmatched_labels(spark):
    labels = [(0, None), (None, 0), (1, 1), (1, 1), (99, 0)]
    docs_df = documents(spark, [prose(1), None])
    assert (
        learn_quality_rules(
            docs_df, create_df(spark, "doc_id long, quality int", labels)
        )
        == NO_RULES
    )
