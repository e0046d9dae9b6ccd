"""Read the tables in a corpus directory and train quality models from its labels."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarnflow.llm.decision_list import DecisionList, learn_quality_rules
from tarnflow.llm.ordinal_quality import OrdinalModel, fit_ordinal_model
from tarnflow.storage import files

# Ordinal grades derived from a label's `quality` and `toxic` flags, from worst to best.
JUNK, TOXIC, CLEAN = 0, 1, 2

_MAX_REPARTITION_FILE_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` without enforcing a schema."""
    return spark.read.parquet(files.child_path(data_dir, f"{name}.parquet"))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning a single small file to use all cores instead of one task."""
    df = read_table(spark, data_dir, name)
    path = files.child_path(data_dir, f"{name}.parquet")
    if (
        files.is_file(spark, path)
        and files.size(spark, path) <= _MAX_REPARTITION_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `grade` of each labelled `doc_id`, or null if a required flag is missing."""
    is_high_quality = col("quality") != 0
    grade = (
        when(~is_high_quality, JUNK)
        .when(is_high_quality & (col("toxic") != 0), TOXIC)
        .when(is_high_quality & (col("toxic") == 0), CLEAN)
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn quality rules from the labelled documents in `data_dir`."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return learn_quality_rules(docs_df, labels_df)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train an ordinal quality classifier on the labelled documents in `data_dir`."""
    return fit_ordinal_model(
        read_table(spark, data_dir, "documents"), read_grades(spark, data_dir)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of `filename` in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
