"""Build training sequences from raw documents: quality rules, classifier, deduplication, packing.

Each stage consumes the previous stage's output. Both models are trained on the labelled documents
in the corpus directory, not on a stage's input, since the rules leave few negative examples.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tarnflow.llm import corpus
from tarnflow.llm.columns import row_as_struct
from tarnflow.llm.decision_list import apply_quality_rules
from tarnflow.llm.ordinal_quality import grade_documents
from tarnflow.llm.plans import pack_documents
from tarnflow.llm.simhash import drop_near_duplicates
from tarnflow.session import build_session
from tarnflow.storage.scratch import materialize, temporary_results


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive, or that a learned rule rejects."""
    rules = corpus.train_quality_rules(spark, sf_dir)
    evaluated_df = apply_quality_rules(docs.select("text", row_as_struct(docs)), rules)
    return evaluated_df.filter("kept").select("row.*")


def filter_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely to be junk or toxic than clean."""
    model = corpus.train_quality_classifier(spark, sf_dir)
    graded_df = grade_documents(
        docs.select("text", row_as_struct(docs)), model, corpus.CLEAN
    )
    return graded_df.filter("kept").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Each row is a document chunk with its IDs and position."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_grade),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = corpus.read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus-dir", required=True, help="the folder of documents and labels"
    )
    parser.add_argument("--output-path", required=True, help="a new Parquet folder")
    arguments = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_results(spark):
        run(spark, arguments.corpus_dir).write.parquet(arguments.output_path)


if __name__ == "__main__":
    main()
