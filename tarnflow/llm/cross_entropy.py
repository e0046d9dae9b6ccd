"""Score documents by cross-entropy difference (Moore and Lewis 2010).

One n-gram model is estimated on the target documents and another on the whole corpus. Both use the
same vocabulary, order and smoothing, and background counts are scaled to the target's size. A lower
per-token loss under the target model indicates that a document resembles the target.

The models are never pruned, collected or broadcast. Documents are grouped into blocks. Each block
sends its distinct n-gram counts to hash buckets, which aggregate them and return the corpus-wide
counts for only those n-grams. Buckets are salted, so task size stays bounded as the corpus grows,
even for an n-gram that occurs in every block. The raw text is not shuffled.

The vocabulary contains every word that occurs at least twice in the target. Only its high-frequency
head is broadcast. Each block deduplicates its remaining words and joins them to the long tail.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    ifnull,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tarnflow.llm.batches import offsets_to_row_indices, iter_text_slices
from tarnflow.llm.columns import sanitize_text
from tarnflow.llm.corpus_counts import MESSAGE_SCHEMA, SaltedBuckets, merge_responses
from tarnflow.llm.words import tokenize_words
from tarnflow.operators.joins import null_safe_join
from tarnflow.session import add_package_to_worker_path
from tarnflow.storage.scratch import materialize

# Token IDs start at 1 to avoid key collisions between n-grams of different orders.
_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3

_MAX_HEAD_WORD_BYTES = 64
_WORDS_PER_STRIPE = 2**12
_BLOCKS_PER_PARTITION = 2**32
_ENTRIES_PER_BUCKET = 2**20


def cross_entropy_difference(
    docs_df: DataFrame,
    in_target: Column,
    order: int = 2,
    prior_weight: float = 200.0,
    min_share: float = 1e-6,
    block_bytes: int = 2**22,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Return `n_tokens`, `target_loss`, `background_loss` and the loss `difference` per `doc_id`.

    Losses are in bits per token. A lower difference means greater similarity to the documents for
    which `in_target` is true. Tokens are the lowercase words of `text` plus an end-of-sequence
    (EOS) token; null text yields only the EOS token. Words that occur fewer than two times in the
    target map to a single unknown token. Each order is smoothed towards the next lower order with
    a pseudo-count of `prior_weight`. Scoring is leave-one-out: a document's own n-grams are
    excluded from the counts so that neither model memorizes it. If there are no target documents,
    every difference is 0.

    `min_share` limits the broadcast vocabulary, while `block_bytes` and `max_fan_out` limit task
    size. None of them affects the scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs_df.sparkSession
    corpus_df = docs_df.select(
        "doc_id",
        ifnull(in_target, lit(False)).alias("in_target"),
        sanitize_text("text").alias("text"),
    )
    vocabulary = build_shared_vocabulary(corpus_df.filter("in_target"), min_share)

    id_field = f"doc_id {corpus_df.dtypes[0][1]}"
    head_broadcast = spark.sparkContext.broadcast(vocabulary.head)
    encoded_df = materialize(
        corpus_df.mapInArrow(
            partial(_encode_blocks, head=head_broadcast, block_bytes=block_bytes),
            f"{id_field}, in_target boolean, block long, n_tokens long, tokens binary, "
            "rare_words array<binary>",
        )
    ).rows
    length_cols = [when(col("in_target"), col("n_tokens")), col("n_tokens")]
    totals = encoded_df.agg(
        *(zeroifnull(F.sum(n)) for n in length_cols), *map(F.count, length_cols)
    ).first()
    models = _NgramModelParams(
        vocabulary.size,
        vocabulary.base,
        order,
        prior_weight,
        tokens=totals[:2],
        documents=totals[2:],
    )

    min_buckets = math.ceil(totals[1] * max(order - 1, 1) / _ENTRIES_PER_BUCKET)
    parallelism = spark.sparkContext.defaultParallelism
    buckets = SaltedBuckets.at_least(max(min_buckets, parallelism), max_fan_out)

    def count_ngrams(block: pa.Table) -> pa.Table:
        return models.count(block, buckets)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return models.score(block, responses)

    blocks = _with_tail_tokens(encoded_df, vocabulary.tail).groupBy("block")
    responses_df = buckets.answers(blocks.applyInArrow(count_ngrams, MESSAGE_SCHEMA))
    loss_schema = (
        f"{id_field}, n_tokens long, target_loss double, background_loss double"
    )
    return (
        blocks.cogroup(responses_df.groupBy("sender"))
        .applyInArrow(score_block, loss_schema)
        .withColumn("difference", col("target_loss") - col("background_loss"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of `size` words, each with a unique token ID less than `base`.

    `head` contains the frequent words in token ID order. `tail` maps each remaining `word` to its
    `token` and stays distributed.
    """

    head: pa.Array
    tail: DataFrame
    size: int
    base: int


def build_shared_vocabulary(target_df: DataFrame, min_share: float) -> Vocabulary:
    """Build a vocabulary of all words that occur at least twice in `text`.

    The head contains words of up to 64 bytes with a relative frequency of at least `min_share`,
    most frequent first. It therefore has at most `1 / min_share` entries.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 2**23):
                word_counts = tokenize_words(batch["text"][row_slice])[0].value_counts()
                words = word_counts.field("values").cast(pa.binary())
                yield pa.record_batch(
                    {"word": words, "uses": word_counts.field("counts")}
                )

    add_package_to_worker_path(target_df.sparkSession)
    partial_counts_df = target_df.select("text").mapInArrow(
        count_words, "word binary, uses long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    ).rows
    num_words, num_distinct = counts_df.agg(
        zeroifnull(F.sum("uses")), F.count("*")
    ).first()
    vocab_df = counts_df.filter(col("uses") >= 2)
    in_head = (col("uses") >= num_words * min_share) & (
        length("word") <= _MAX_HEAD_WORD_BYTES
    )
    head = (
        vocab_df.filter(in_head)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    head = head["word"].combine_chunks().cast(pa.large_binary())

    # Rank words within each hash stripe and interleave the stripes. This leaves gaps in token IDs.
    first_tail_id = _FIRST_WORD + len(head)
    num_stripes = num_distinct // _WORDS_PER_STRIPE + 1
    stripe = pmod(xxhash64("word"), lit(num_stripes))
    rank = (
        row_number().over(Window.partitionBy(stripe).orderBy(desc("uses"), "word")) - 1
    )
    token_id = first_tail_id + rank.cast("long") * num_stripes + stripe
    tail_df = materialize(
        vocab_df.filter(~in_head).select("word", token_id.alias("token"))
    ).rows
    tail_size, base = tail_df.agg(
        F.count("*"), ifnull(F.max("token") + 1, lit(first_tail_id))
    ).first()
    return Vocabulary(head, tail_df, len(head) + tail_size, base)


@dataclass(frozen=True)
class _NgramModelParams:
    """Parameters shared by both models. `tokens` and `documents` are (target, corpus) totals."""

    words: int
    base: int
    order: int
    prior_weight: float
    tokens: tuple[int, int]
    documents: tuple[int, int]

    def count(self, block: pa.Table, buckets: SaltedBuckets) -> pa.Table:
        """Count a block's n-grams in target documents and overall, with one message per bucket."""
        _, tokens, offsets, in_target = _extract_block_tokens(block)
        ngrams = np.stack(list(self._grams(tokens, offsets)))
        keys, total_counts = np.unique(ngrams, return_counts=True)
        counts = np.stack([keys, np.zeros_like(keys), total_counts])
        target_keys, target_counts = np.unique(ngrams[:, in_target], return_counts=True)
        counts[1, np.searchsorted(keys, target_keys)] = target_counts
        return pa.table(buckets.messages(block["block"][0].as_py(), counts))

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute both losses for each document in a block from corpus-wide n-gram counts."""
        corpus_counts = merge_responses(responses)
        doc_ids, tokens, offsets, in_target = _extract_block_tokens(block)
        doc_indices = offsets_to_row_indices(offsets)
        lengths = np.diff(offsets)
        doc_starts = offsets[:-1]
        training_mask = np.stack([in_target, np.ones_like(in_target)])
        scale = np.array([[1], [self.tokens[0] / self.tokens[1]]])

        weight = self.words + _FIRST_WORD - 1
        probability = 1 / weight
        context_counts = (
            np.array(self.tokens)[:, None] - training_mask * lengths[doc_indices]
        )
        for ngrams in self._grams(tokens, offsets):
            keys, key_indices = np.unique(ngrams, return_inverse=True)
            _, pair_indices, per_doc_counts = np.unique(
                doc_indices * len(keys) + key_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts = (
                corpus_counts[1:, np.searchsorted(corpus_counts[0], keys)][
                    :, key_indices
                ]
                - training_mask * per_doc_counts[pair_indices]
            )
            probability = (scale * counts + weight * probability) / (
                scale * context_counts + weight
            )
            # Each n-gram is the context of the (n + 1)-gram ending at the next token.
            weight = self.prior_weight
            context_counts = np.roll(counts, 1, axis=1)
            context_counts[:, doc_starts] = (
                np.array(self.documents)[:, None] - training_mask[:, doc_starts]
            )

        losses = np.add.reduceat(-np.log2(probability), doc_starts, axis=1) / lengths
        col_names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
        return pa.table([doc_ids, lengths, *losses], col_names)

    def _grams(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each order, yield the keys of n-grams ending at each token, left-padded with EOS."""
        ngrams = tokens
        padding = np.array([_END], np.int64)
        yield ngrams
        for order in range(2, self.order + 1):
            contexts = np.roll(ngrams, 1)
            contexts[offsets[:-1]] = padding
            ngrams = self._shifted(contexts, order) + tokens
            padding = self._shifted(padding, order) + _END
            yield ngrams

    def _shifted(self, contexts: np.ndarray, order: int) -> np.ndarray:
        """Shift context keys one digit to append a token, or hash them if int64 could overflow.

        Hashing uses SplitMix64, so two n-grams collide with a probability of about 1 in 2**64.
        """
        if self.base**order < 2**63:
            return contexts * self.base
        hashes = contexts.view(np.uint64)
        hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
        return (hashes ^ hashes >> 31).view(np.int64)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], head: Broadcast, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents as token IDs. A word outside the head becomes `~index` into `rare_words`.

    The `rare_words` list is shared by the whole block and stored in its first row.
    """
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], block_bytes)
    )
    for block_id, block in enumerate(
        blocks, TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
    ):
        words, word_offsets = tokenize_words(block["text"])
        head_indices = pc.index_in(words, head.value)
        is_rare = head_indices.is_null().to_numpy(zero_copy_only=False)
        rare_words = words.filter(is_rare).dictionary_encode()
        word_ids = head_indices.fill_null(0).to_numpy() + _FIRST_WORD
        word_ids[is_rare] = ~rare_words.indices.to_numpy()
        tokens = np.insert(word_ids, word_offsets[1:], _END)
        rare_offsets = [0, *[len(rare_words.dictionary)] * len(block)]
        lengths = np.diff(word_offsets) + 1
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "in_target": block["in_target"],
                "block": np.full(len(block), block_id),
                "n_tokens": lengths,
                "tokens": [
                    doc.tobytes() for doc in np.split(tokens, np.cumsum(lengths)[:-1])
                ],
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, rare_words.dictionary.cast(pa.binary())
                ),
            }
        )


def _with_tail_tokens(encoded_df: DataFrame, tail_df: DataFrame) -> DataFrame:
    """Append a lookup row per block with the indices and token IDs of its tail words, if any."""
    rare_words_df = encoded_df.select(
        "block", posexplode("rare_words").alias("place", "word")
    )
    lookup_df = (
        null_safe_join(rare_words_df, tail_df, ["word"])
        .groupBy("block")
        .agg(collect_list(struct("place", "token")).alias("found"))
        .selectExpr("block", "found.place AS tail_places", "found.token AS tail_tokens")
    )
    return encoded_df.drop("rare_words").unionByName(
        materialize(lookup_df).rows, allowMissingColumns=True
    )


def _extract_block_tokens(
    block: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's `doc_id`s, flattened tokens, document offsets and per-token target mask."""
    tail_indices = pc.list_flatten(block["tail_places"]).to_numpy()
    tail_tokens = pc.list_flatten(block["tail_tokens"]).to_numpy()
    block = block.filter(block["tokens"].is_valid())
    doc_tokens = [
        np.frombuffer(tokens, np.int32) for tokens in block["tokens"].to_pylist()
    ]
    lengths = list(map(len, doc_tokens))
    in_target = np.repeat(block["in_target"].to_pylist(), lengths)
    tokens = np.concatenate(doc_tokens, dtype=np.int64)

    rare_tokens = np.full(-tokens.min(initial=0), _UNKNOWN)
    rare_tokens[tail_indices] = tail_tokens
    is_rare = tokens < 0
    tokens[is_rare] = rare_tokens[~tokens[is_rare]]
    return block["doc_id"], tokens, np.cumsum([0, *lengths]), in_target
