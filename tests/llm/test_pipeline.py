"""Tests for the pipeline, and for every plan on empty tables, edge-case rows and conflicting column names."""

import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tarnflow.llm import corpus, plans
from tarnflow.storage.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import to_multiset, data_dir

TABLES = ("documents", "labels", "pages", "embeddings")
PER_DOCUMENT_PLANS = [
    plans.quality_grades,
    plans.piece_round_trip,
    plans.mixture_shards,
    plans.license_report,
    plans.rule_verdicts,
    plans.target_likeness,
    plans.near_duplicates,
]
PLANS = [
    *PER_DOCUMENT_PLANS,
    plans.archive_round_trip,
    plans.packed_sequences,
    plans.embedding_neighbours,
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = """row KEPT n_words tokens mask start length pool draw slice shard slot fingerprint grade
    score rank payload digest original matches block segment dimensions _salt a.b `c`""".split()


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    for name in TABLES:
        rows = read_table_rows("sf0.001", name)
        rows += [
            *rows[:5],
            dict.fromkeys(rows[0]),
            *({**rows[7], column: None} for column in rows[0]),
        ]
        if name == "documents":
            rows += [
                {"doc_id": -n, "text": text}
                for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
            ]
        table = pa.Table.from_pylist(
            [row | dict.fromkeys(CONFLICTING_COLUMNS, "mine") for row in rows]
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "plan", [*PLANS, corpus_pipeline.run], ids=lambda plan: plan.__name__
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_handles_edge_case_rows_and_conflicting_column_names(
    spark, odd_corpus, plan
):
    result = plan(spark, odd_corpus).collect()
    assert result and not any("mine" in tuple(row) for row in result)
    if plan in PER_DOCUMENT_PLANS:
        doc_ids_df = corpus.read_table(spark, odd_corpus, "documents").select("doc_id")
        assert to_multiset(row[:1] for row in result) == to_multiset(doc_ids_df)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_unmodified_subset_of_input(spark, odd_corpus, name):
    input_df = corpus.read_table(spark, odd_corpus, "documents")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, odd_corpus)
    rows = to_multiset(filtered_df)
    assert (
        filtered_df.dtypes == input_df.dtypes
        and rows.total() > 100
        and rows < to_multiset(input_df)
    )


def test_filters_keep_clean_texts_much_longer_than_training_documents(spark):
    labels = read_table_rows("sf0.1", "labels")
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    texts = [
        row["text"]
        for row in read_table_rows("sf0.1", "documents")
        if row["doc_id"] in clean_ids
    ]
    long_docs_df = documents(spark, ["\n".join(texts[:count]) for count in (40, 400)])
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, long_docs_df, data_dir("sf0.01")).count() == 2


def test_pipeline_applies_every_stage_and_packs_clean_documents(spark, tmp_path):
    corpus_dir = data_dir("sf0.01")
    docs_df, ids_per_stage = corpus.read_texts(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir)).rows
        ids_per_stage.append({row.doc_id for row in docs_df.collect()})
    ids_after_rules, ids_after_grading, ids_after_dedup = ids_per_stage

    def get_accepted_ids(plan):
        return {row.doc_id for row in plan(spark, corpus_dir).filter("kept").collect()}

    assert ids_after_rules == get_accepted_ids(plans.rule_verdicts)
    assert ids_after_grading == ids_after_rules & get_accepted_ids(plans.quality_grades)
    assert ids_after_dedup < ids_after_grading < ids_after_rules
    assert docs_df.select("text").distinct().count() == len(ids_after_dedup)
    labels = read_table_rows("sf0.01", "labels")
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    assert len(clean_ids & ids_after_grading) > 0.9 * len(clean_ids)
    assert not ids_after_grading & {
        label["doc_id"] for label in labels if not label["quality"]
    }

    # Run from another directory so workers cannot accidentally import the library from the cwd.
    command = [sys.executable, corpus_pipeline.__file__]
    options = [f"--corpus-dir={corpus_dir}", f"--output-path={tmp_path}/pieces"]
    subprocess.run(
        [*command, *options], cwd=tmp_path, check=True, capture_output=True, timeout=600
    )
    assert (
        set(pq.read_table(tmp_path / "pieces")["doc_id"].to_pylist()) == ids_after_dedup
    )
