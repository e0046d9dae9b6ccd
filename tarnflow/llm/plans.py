"""Predefined pipelines that run the corpus operators on a full table in a corpus directory.

When an operator's output is large, the pipeline returns sizes and checksums instead, so results
can be compared across runs or tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tarnflow.llm import corpus, warc
from tarnflow.llm.cross_entropy import cross_entropy_difference
from tarnflow.llm.decision_list import apply_quality_rules
from tarnflow.llm.license_templates import FAMILY_PHRASES, NOTICES
from tarnflow.llm.licenses import scan_licenses
from tarnflow.llm.ordinal_quality import grade_documents
from tarnflow.llm.packing import SequenceLimits, pack_examples
from tarnflow.llm.prefix_forest import find_nearest_neighbours
from tarnflow.llm.sentence_pieces import round_trip_pieces
from tarnflow.llm.sharding import assign_shards
from tarnflow.llm.simhash import find_near_duplicate_groups
from tarnflow.llm.tokens import tokenize_documents
from tarnflow.operators.joins import join_lookup
from tarnflow.storage.scratch import materialize, create_scratch_dir

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# In plain documents, every token contributes to the loss.
DOCUMENT_LIMITS = SequenceLimits(tokens=4096, segments=512, loss_tokens=4096)

_MAX_PADDING = 16
_ROW_OVERHEAD_BYTES = 16


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `kept` flag."""
    model = corpus.train_quality_classifier(spark, data_dir)
    graded_df = grade_documents(corpus.read_texts(spark, data_dir), model, corpus.CLEAN)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    model_file = corpus.resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    token_ids = col("token_ids")
    return round_trip_pieces(corpus.read_texts(spark, data_dir), model_file).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(",", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixture_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    Shards are balanced by row count (`law` is `rows`). Changing the number of shards recomputes
    all shard boundaries, so `grown_shard` is always null.
    """
    documents = corpus.read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    text_bytes = ifnull("text", lit("")).cast("binary")
    return assign_shards(documents, shards).select(
        "doc_id",
        (length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, resolving revisits to the original payload."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(corpus.read_texts(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        materialize(records).rows, ["page_id", *payload_columns]
    ).select(
        "page_id",
        *(ifnull(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licence labels and top score per document; `base` columns use only family phrases."""
    scanned_df = scan_licenses(
        corpus.read_texts(spark, data_dir), (*FAMILY_PHRASES, *NOTICES)
    )
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(FAMILY_PHRASES))

    def format_labels(license_matches: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(license_matches.label)))

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start_word).alias("first_word"),
        array_max(base_matches.start_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches.score)).alias("score"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed sequences and its token id checksum."""
    segments = pack_documents(corpus.read_texts(spark, data_dir), tokenizer_dir)
    return segments.drop("tokens")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences, splitting them where it reduces padding."""
    tokenizer_file = corpus.resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    examples = tokenize_documents(
        documents, tokenizer_file, EOS_TOKEN_ID, word_by_word=True
    )
    return pack_examples(examples, DOCUMENT_LIMITS, max_padding=_MAX_PADDING).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "tokens",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, `kept` flag, and the learned rule that rejected it."""
    rules = corpus.train_quality_rules(spark, data_dir)
    return apply_quality_rules(corpus.read_texts(spark, data_dir), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled clean as the target."""
    clean_grades = corpus.read_grades(spark, data_dir).filter(
        col("grade") == corpus.CLEAN
    )
    documents = corpus.read_texts(spark, data_dir).select("doc_id", "text")
    graded_df = join_lookup(documents, clean_grades.dropna().distinct(), ["doc_id"])
    return cross_entropy_difference(graded_df, in_target=col("grade").isNotNull())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its duplicate group."""
    groups = find_near_duplicate_groups(
        corpus.read_texts(spark, data_dir), shingle_words=3, radius=3
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by `query_stride`."""
    vectors = corpus.read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k=10
    )
