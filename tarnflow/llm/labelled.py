"""Draw a bounded sample of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from tarnflow.functions.columns import column
from tarnflow.llm.columns import sanitize_text


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    seed: int,
) -> DataFrame:
    """Return up to `max_examples` rows with `text`, `label` and the seeded sampling hash `draw`.

    The inputs are joined on `doc_id`. Null ids, null labels and labels with no matching document
    are dropped. If a document has multiple labels, the minimum is used. Sampling uses only the
    ids, so only the text of sampled documents is shuffled.
    """
    valid_labels_df = labels.select(
        "doc_id", column(label_column).alias("label")
    ).dropna()
    sampled_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    return (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
