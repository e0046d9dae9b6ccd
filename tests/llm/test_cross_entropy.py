"""Test cross-entropy difference scores against a pure-Python n-gram reference implementation."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tarnflow.llm import plans
from tarnflow.llm.cross_entropy import cross_entropy_difference, build_shared_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    read_table_rows,
)
from tests.support import assert_rows_close, data_dir, create_df


def compute_reference_scores(texts, target_ids, order, prior_weight=200):
    """Yield each text's ID, token count, leave-one-out target and corpus losses, and difference."""
    words = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    word_counts = Counter(word for doc_id in target_ids for word in words[doc_id])
    vocab = {word for word, count in word_counts.items() if count > 1}
    ngrams, doc_counts = [], []
    for document in words:
        tokens = [
            *["end"] * (order - 1),
            *(w if w in vocab else "?" for w in document),
            "end",
        ]
        ngrams.append([tuple(tokens[i : i + order]) for i in range(len(document) + 1)])
        suffixes = [ngram[start:] for ngram in ngrams[-1] for start in range(order)]
        doc_counts.append(
            Counter([*suffixes, *((*suffix[:-1], "any") for suffix in suffixes)])
        )
    target_counts = Counter()
    corpus_counts = Counter()
    for doc_id, counts in enumerate(doc_counts):
        corpus_counts.update(counts)
        target_counts.update(counts if doc_id in target_ids else ())

    def compute_loss(doc_id, counts, held_out, scale):
        bits = 0
        for ngram in ngrams[doc_id]:
            weight = len(vocab) + 2
            probability = 1 / weight
            for start in reversed(range(order)):
                keys = (ngram[start:], (*ngram[start:-1], "any"))
                ngram_count, context_count = (
                    scale * (counts[key] - held_out[key]) for key in keys
                )
                probability = (ngram_count + weight * probability) / (
                    context_count + weight
                )
                weight = prior_weight
            bits -= math.log2(probability)
        return bits / len(ngrams[doc_id])

    for i, counts in enumerate(doc_counts):
        target_loss = compute_loss(
            i, target_counts, counts if i in target_ids else Counter(), 1
        )
        corpus_loss = compute_loss(
            i, corpus_counts, counts, target_counts["any",] / corpus_counts["any",]
        )
        yield i, len(ngrams[i]), target_loss, corpus_loss, target_loss - corpus_loss


@pytest.mark.parametrize("order", [1, 2, 3])
def test_edge_case_losses_match_reference_across_blocks(spark, order):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed % 25, 80) for seed in range(30))]
    docs_df = documents(spark, texts).repartition(3)
    scores_df = cross_entropy_difference(
        docs_df, col("doc_id") % 3 == 0, order, block_bytes=2000
    )
    assert_rows_close(
        scores_df, compute_reference_scores(texts, set(range(0, len(texts), 3)), order)
    )


def test_plan_uses_clean_documents_as_target(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows("sf0.001", "documents")
    }
    labels = read_table_rows("sf0.001", "labels")
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    expected = compute_reference_scores(
        [texts[i] for i in range(len(texts))], clean_ids, order=2
    )
    assert_rows_close(plans.target_likeness(spark, data_dir("sf0.001")), expected)


def test_unlabeled_in_domain_documents_rank_first(spark):
    other_domain = ["ka", "lo", "mi", "ne", "zu", "wy", "ox"]
    texts = [
        prose(n) if n < 60 else prose(n, syllables=other_domain) for n in range(200)
    ]
    scores = index_by_id(
        cross_entropy_difference(documents(spark, texts), col("doc_id") < 30)
    )
    differences = [scores[doc_id].difference for doc_id in range(200)]
    assert max(differences[:60]) < min(differences[60:])


def test_empty_target_gives_zero_difference_with_null_and_duplicate_ids(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    scores_df = cross_entropy_difference(docs_df, lit(None).cast("boolean"))
    assert_rows_close(
        scores_df,
        [(1, 3, 1.0, 1.0, 0.0), (1, 3, 1.0, 1.0, 0.0), (None, 1, 1.0, 1.0, 0.0)],
    )


def test_min_share_splits_vocabulary_into_head_and_tail(spark):
    target_df = documents(spark, ["b b b b a a a", "c c d"])
    full = build_shared_vocabulary(target_df, 0.0)
    split = build_shared_vocabulary(target_df, 0.25)
    assert full.head.to_pylist() == [b"b", b"a", b"c"]
    assert split.head.to_pylist() == [b"b", b"a"]
    assert [row.word for row in split.tail.collect()] == [b"c"]
    assert full.size == split.size == 3


@pytest.mark.parametrize("min_share", [0.0, 0.001, 1.0])
def test_scores_are_independent_of_vocabulary_head_size(
    spark, without_broadcasts, min_share
):
    # Generate enough synthetic words for the vocabulary tail to span several stripes.
    large_texts = [
        " ".join(f"w{n}" for n in range(0, 20_000, step)) for step in (1, 3, 7, 2)
    ]
    texts = [*large_texts, None, *map(prose, range(40))]
    docs_df = documents(spark, texts).repartition(3)
    in_target = col("doc_id") % 3 == 0
    scores_df = cross_entropy_difference(
        docs_df, in_target, min_share=min_share, block_bytes=2000
    )
    assert_rows_close(
        scores_df,
        compute_reference_scores(texts, set(range(0, len(texts), 3)), order=2),
    )


def test_rare_and_long_words_in_large_target_have_lower_loss_than_unknown_words(spark):
    # Synthetic data: the first two probes each make up less than a millionth of the target.
    probes = ["quasar", "x" * 65, "zzqxj"]
    texts = [*probes, *probes[:2] * 2, *["a " * 100_000] * 21]
    scores = index_by_id(
        cross_entropy_difference(documents(spark, texts), col("doc_id") >= 3)
    )
    assert max(scores[0].target_loss, scores[1].target_loss) < scores[2].target_loss


def test_scores_match_reference_when_ngram_key_space_exceeds_64_bits(spark):
    texts = [None, "one", *(prose(seed % 25, 80) for seed in range(60))]
    docs_df = documents(spark, texts)
    in_target = col("doc_id") < 40
    scores_df = cross_entropy_difference(docs_df, in_target, order=10, min_share=0.01)
    assert_rows_close(
        scores_df, compute_reference_scores(texts, set(range(40)), order=10)
    )
