"""Test the ordinal classifier against held-out ratings."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tarnflow.llm import corpus
from tarnflow.llm.minimize import minimize
from tarnflow.llm.ordinal_quality import (
    fit_ordinal_model,
    grade_documents,
    extract_hashed_features,
)
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, prose
from tests.support import data_dir, create_df

GRADES = [1, 2, 4, 7]


def rated_text(number):
    """Generate synthetic text whose ratio of positive to negative words rises with its grade."""
    rank = number % len(GRADES)
    signal_words = random.Random(number).choices(
        ["lucid", "muddled"], [rank, 3 - rank], k=60
    )
    return f"{prose(number, 60)} {' '.join(signal_words)}"


def make_ratings(spark, rows):
    return create_df(spark, "doc_id long, grade int", rows)


@pytest.fixture(scope="module")
def model(spark):
    ratings_df = make_ratings(
        spark, [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)]
    )
    return fit_ordinal_model(documents(spark, map(rated_text, range(400))), ratings_df)


def test_classifies_unseen_texts_into_four_grades(model):
    probs = model.probabilities(pa.array(map(rated_text, range(400, 800))))
    assert model.grades.tolist() == GRADES and (np.diff(model.thresholds) > 0).all()
    assert (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1)
    assert np.mean(probs.argmax(axis=1) == np.arange(400) % 4) > 0.9


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = model.load(spark, str(tmp_path / "model.json"))
    texts = pa.array([rated_text(401)])
    assert loaded.probabilities(texts).tolist() == model.probabilities(texts).tolist()


def test_supports_any_grade_as_threshold(spark, model):
    docs_df = documents(spark, [*map(rated_text, range(400, 404)), *EDGE_CASE_TEXTS])
    low, mid, high, above_max = (
        index_by_id(grade_documents(docs_df, model, n)) for n in (1, 4, 7, 8)
    )
    assert [mid[doc_id].kept for doc_id in range(4)] == [False, False, True, True]
    assert [round(mid[doc_id].expected_grade) for doc_id in range(4)] == GRADES
    for doc_id, row in mid.items():
        assert low[doc_id].tail_probability == pytest.approx(1)
        assert row.tail_probability >= high[doc_id].tail_probability >= 0
        assert above_max[doc_id].tail_probability == 0


def test_held_out_documents_are_kept_only_if_clean(spark):
    docs_df = corpus.read_table(spark, data_dir("sf0.1"), "documents")
    grades_df = corpus.read_grades(spark, data_dir("sf0.1"))
    fitted_model = fit_ordinal_model(docs_df, grades_df.filter("doc_id % 4 > 0"))
    held_out_df = docs_df.join(grades_df.filter("doc_id % 4 = 0"), "doc_id")
    graded_df = grade_documents(held_out_df, fitted_model, corpus.CLEAN)
    keep_rate = dict(
        graded_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rate[corpus.CLEAN] > 0.99
        and keep_rate[corpus.TOXIC] < 0.1
        and keep_rate[corpus.JUNK] < 0.03
    )


def test_single_grade_model_is_constant_and_untrained_model_keeps_all_documents(spark):
    df = documents(spark, ["some text", None])
    constant_model = fit_ordinal_model(
        df, make_ratings(spark, [(0, 3), (0, 5), (1, None), (None, 1)])
    )
    assert {row[2:] for row in grade_documents(df, constant_model, 4).collect()} == {
        (3, 0, False)
    }
    empty_model = fit_ordinal_model(df, make_ratings(spark, []))
    assert {row[2:] for row in grade_documents(df, empty_model, 4).collect()} == {
        (None, None, True)
    }


def test_model_trained_on_empty_texts_predicts_class_priors(spark):
    docs_df = documents(spark, [None, "", " ", ""])
    fitted_model = fit_ordinal_model(
        docs_df, make_ratings(spark, enumerate([0, 1, 1, 1]))
    )
    assert fitted_model.probabilities(pa.array([""]))[0] == pytest.approx(
        [0.25, 0.75], abs=0.01
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same same", "", "same Same!", "same"]
    batched = extract_hashed_features(pa.array(["before", *texts])[1:])
    for i, text in enumerate(texts):
        single = extract_hashed_features(pa.array([text]))
        span = slice(*batched.bounds[i : i + 2])
        assert batched.columns[span].tolist() == single.columns.tolist()
        assert batched.values[span].tolist() == single.values.tolist()


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def compute_loss_and_gradient(x):
        return scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)

    assert minimize(compute_loss_and_gradient, np.zeros(3)) == pytest.approx(
        optimum, abs=1e-4
    )
