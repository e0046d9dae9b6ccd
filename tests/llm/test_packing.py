"""Tests that sequence packing respects all limits, preserves tokens and keeps padding low."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarnflow.llm import corpus, packing, plans
from tarnflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_by_dot_product,
)
from tarnflow.llm.tokens import tokenize_documents, tokenize_instruction_pairs
from tarnflow.llm.words import ArrayMemoCache
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import to_multiset, data_dir, get_final_plan, create_df

WORD_VOCAB_FILE = corpus.resolve_tokenizer_path(plans.WORD_TOKENIZER)
BYTE_VOCAB_FILE = corpus.resolve_tokenizer_path("byte_bpe_50k.json")


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def group_and_check_order(pieces, key_field, position_field):
    """Group pieces by `key_field` and assert that each group is contiguous in `position_field`."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: getattr(piece, position_field)):
        groups[getattr(piece, key_field)].append(piece)
    for group in groups.values():
        expected_starts = list(
            accumulate((piece.length for piece in group[:-1]), initial=0)
        )
        assert [getattr(piece, position_field) for piece in group] == expected_starts
    return groups


def assert_documents_are_packed(pieces, texts):
    tokenizer = Tokenizer.from_file(WORD_VOCAB_FILE)
    by_document = group_and_check_order(pieces, "doc_id", "start")
    assert by_document.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            checksum = zlib.crc32(ids[piece.start : piece.start + piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))
    sequences = group_and_check_order(pieces, "sequence_id", "offset").values()
    sizes = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(sizes) <= 4096 and len(sizes) <= 1.004 * sum(sizes) / 4096 + 1


def mask(prompt_length, response_length):
    return np.repeat([False, True], [prompt_length, response_length])


def test_plan_packs_corpus_documents(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows("sf0.01", "documents")
    }
    assert_documents_are_packed(
        plans.packed_sequences(spark, data_dir("sf0.01")).collect(), texts
    )


def test_packs_edge_case_texts_and_duplicates_just_over_half_sequence_length(spark):
    texts = [*EDGE_CASE_TEXTS, *["word " * 2100] * 30]
    pieces = plans.pack_documents(documents(spark, texts)).collect()
    assert_documents_are_packed(pieces, dict(enumerate(texts)))


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(1)
    fragments = [
        *"   aJÉßÿµ×=<.1İ's😀",
        *"\u0338\u0301\u030c\xa0\x1c\x85",
        "ll",
        "<|endoftext|>",
    ]
    docs_df = documents(
        spark, ("".join(rng.choices(fragments, k=n % 12)) for n in range(5000))
    )
    full_text_df, per_word_df = (
        tokenize_documents(docs_df, WORD_VOCAB_FILE, 2, per_word)
        for per_word in (False, True)
    )
    assert to_multiset(per_word_df) == to_multiset(full_text_df)


def test_full_array_cache_returns_correct_values_and_retains_earliest_words():
    cache_misses, cache = [], ArrayMemoCache(200)

    def as_bytes(words):
        cache_misses.extend(words)
        return words.cast("binary")

    for start in range(0, 100, 10):
        words = ["the", *map(str, range(start, start + 10)), "the"]
        assert cache.map(as_bytes, pa.array(words)).to_pylist() == [
            word.encode() for word in words
        ]
    assert len(cache_misses) == 101


@pytest.mark.parametrize("max_padding", [None, 0, 5])
def test_packing_random_masks_respects_token_segment_and_loss_limits(max_padding):
    rng = np.random.default_rng(4)
    for _ in range(60):
        limits = SequenceLimits(*rng.integers(1, [60, 6, 40]).tolist())
        masks = [rng.random(rng.integers(1, 90)) < rng.random() for _ in range(25)]
        placements = list(place_by_dot_product(masks, limits, max_padding))
        for item, parts in group_and_check_order(placements, "item", "start").items():
            assert sum(part.length for part in parts) == len(masks[item])
            fits = (
                len(masks[item]) <= limits.tokens
                and masks[item].sum() <= limits.loss_tokens
            )
            assert len(parts) == 1 or not fits or max_padding is not None
        assert {placement.item for placement in placements} == set(range(25))
        for parts in group_and_check_order(placements, "sequence", "offset").values():
            sequence_mask = np.concatenate(
                [masks[p.item][p.start : p.start + p.length] for p in parts]
            )
            assert (
                len(sequence_mask) <= limits.tokens
                and sequence_mask.sum() <= limits.loss_tokens
            )
            assert len(parts) <= limits.segments


def test_long_prompts_are_packed_with_long_responses():
    masks = [*[mask(45, 5)] * 10, *[mask(5, 45)] * 10]
    placements = list(place_by_dot_product(masks, SequenceLimits(100, 8, 50)))
    assert {placement.sequence for placement in placements} == set(range(10))


def test_instruction_pairs_are_not_split_and_loss_mask_covers_responses(spark):
    # Synthetic prompts and responses.
    rng = random.Random(8)
    rows = [
        (f"pair {n}", *(prose(n, rng.randint(1, 30)) for _ in "pr")) for n in range(300)
    ]
    rows += [("no prompt", None, "yes"), ("no response", "why?", None)]
    pairs_df = create_df(spark, "name string, prompt string, response string", rows)
    examples_df = tokenize_instruction_pairs(pairs_df, BYTE_VOCAB_FILE, end_id=50256)
    limits = SequenceLimits(512, 8, 260)
    pieces_df = pack_examples(examples_df, limits, "name", "loss_mask", pool_size=100)

    tokenizer = Tokenizer.from_file(BYTE_VOCAB_FILE)
    pieces = pieces_df.collect()
    by_name = group_and_check_order(pieces, "example_id", "start")
    for name, *texts in rows:
        prompt_ids, response_ids = (tokenizer.encode(text or "").ids for text in texts)
        (piece,) = by_name[name]
        assert unpack_token_ids(piece.tokens) == [*prompt_ids, *response_ids, 50256]
        assert piece.loss_mask == mask(len(prompt_ids), len(response_ids) + 1).tobytes()

    by_sequence = group_and_check_order(pieces, "sequence_id", "offset")
    for sequence in assemble_sequences(pieces_df).collect():
        parts = by_sequence.pop(sequence.sequence_id)
        assert sequence.tokens == b"".join(part.tokens for part in parts)
        assert sequence.segment_lengths == [part.length for part in parts]
        assert (
            len(parts) <= 8
            and len(sequence.loss_mask) <= 512
            and sum(sequence.loss_mask) <= 260
        )
    assert not by_sequence
    repacked_df = pack_examples(
        examples_df.repartition(7), limits, "name", "loss_mask", pool_size=100
    )
    assert to_multiset(repacked_df) == to_multiset(pieces)


def test_handles_null_and_duplicate_examples(spark):
    rows = [(1, bytes(8)), (1, bytes(8)), (None, bytes(12)), (2, None), (3, b"")]
    pieces_df = pack_examples(
        create_df(spark, "doc_id long, tokens binary", rows), SequenceLimits(8, 8, 8)
    )
    assert to_multiset(pieces_df.select("example_id", "offset")) == to_multiset(
        [(None, 0), (1, 3), (1, 5)]
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_heavily_duplicated_example_does_not_skew_pools(spark, doc_id):
    rows = [(n, bytes(4)) if n % 3 else (doc_id, bytes(8)) for n in range(3000)]
    examples_df = create_df(spark, "doc_id long, tokens binary", rows)
    pieces = pack_examples(
        examples_df, SequenceLimits(8, 8, 8), pool_size=300
    ).collect()
    assert to_multiset(
        (piece.example_id, piece.tokens) for piece in pieces
    ) == to_multiset(rows)
    pool_sizes = Counter(
        piece.sequence_id // packing._SEQUENCES_PER_POOL for piece in pieces
    )
    assert max(pool_sizes.values()) < 375


def test_instruction_pairs_are_tokenized_once(spark):
    # A synthetic prompt and response.
    pairs_df = create_df(
        spark, "doc_id long, prompt string, response string", [(1, "why?", "because")]
    )
    examples_df = tokenize_instruction_pairs(pairs_df, BYTE_VOCAB_FILE, end_id=50256)
    assert "in_slices" not in get_final_plan(examples_df.select("doc_id"))
    pieces_df = pack_examples(
        examples_df, SequenceLimits(8, 8, 8), mask_column="loss_mask"
    )
    tokenized_columns = re.findall(
        r"in_slices\(.*?(prompt|response)#", get_final_plan(pieces_df)
    )
    assert sorted(tokenized_columns) == ["prompt", "response"]


def test_per_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_documents(
            documents(spark, []), BYTE_VOCAB_FILE, 50256, word_by_word=True
        )
