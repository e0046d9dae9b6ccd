"""Tests comparing the prefix-table tokenizer with the reference sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tarnflow.llm import corpus, plans
from tarnflow.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from tarnflow.llm.words import MemoCache
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, read_table_rows
from tests.support import data_dir, create_df

MODEL_FILE = corpus.resolve_tokenizer_path(plans.SENTENCEPIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_FILE)
PIECE_MODEL = SentencePieceModel(Path(MODEL_FILE).read_bytes())

thorough_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)
token_id_strategy = st.one_of(
    st.integers(0, 300),
    st.integers(0, len(REFERENCE_PROCESSOR) - 1),
    st.just(REFERENCE_PROCESSOR["▁"]),
)


@thorough_settings
@given(
    st.one_of(
        st.text(),
        st.text(" ▁a-=.\n\r"),
        st.lists(token_id_strategy.map(REFERENCE_PROCESSOR.id_to_piece)).map("".join),
    )
)
def test_encode_matches_reference_for_arbitrary_text(text):
    assert PIECE_MODEL.encode(pa.array([text])).to_pylist() == [
        REFERENCE_PROCESSOR.encode(text)
    ]


@thorough_settings
@given(st.lists(token_id_strategy, min_size=1))
def test_decode_matches_reference_for_arbitrary_ids(ids):
    assert PIECE_MODEL.decode(pa.array([[5], ids])[1:]).to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids)
    ]


def test_encode_matches_reference_for_full_vocabulary_and_merge_ties():
    pieces = [
        REFERENCE_PROCESSOR.id_to_piece(token_id)
        for token_id in range(len(REFERENCE_PROCESSOR))
    ]
    char_runs = [
        char * count + suffix
        for char in " -=*.a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    texts = [*pieces, *(f"\n{piece}{piece}" for piece in pieces), *char_runs]
    assert PIECE_MODEL.encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


def test_edge_case_texts_round_trip(spark):
    rows_by_id = index_by_id(
        decode_pieces(
            encode_pieces(documents(spark, EDGE_CASE_TEXTS), MODEL_FILE), MODEL_FILE
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id].token_ids == REFERENCE_PROCESSOR.encode(text or "")
        assert rows_by_id[doc_id].decoded == (text or "").replace("▁", " ")


def test_null_ids_decode_to_empty_string(spark):
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([None, 1, REFERENCE_PROCESSOR["▁the"], 2],)],
    )
    assert [row.decoded for row in decode_pieces(ids_df, MODEL_FILE).collect()] == [
        "",
        "",
        "the",
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    encoded_df = encode_pieces(corrupt_df, MODEL_FILE).select("token_ids")
    assert encoded_df.first().token_ids == REFERENCE_PROCESSOR.encode("a�b")


def test_rejects_model_with_unsupported_normalization():
    model = ModelProto.FromString(Path(MODEL_FILE).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rearranges white space"):
        SentencePieceModel(model.SerializeToString())


def test_full_cache_retains_earliest_entries_and_skips_long_texts():
    cache = MemoCache(str, capacity=4)
    assert [cache[key] for key in range(9)] == list("012345678")
    assert len(cache) <= 4 and {0, 1} <= cache.keys()
    assert cache["long " * 20] == "long " * 20 and "long " * 20 not in cache


def test_plan_digests_match_reference(spark):
    rows_by_id = index_by_id(plans.piece_round_trip(spark, data_dir("sf0.01")))
    for document in read_table_rows("sf0.01", "documents"):
        ids = REFERENCE_PROCESSOR.encode(document["text"])
        texts = (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        assert rows_by_id.pop(document["doc_id"])[1:] == (len(ids), *digests)
    assert not rows_by_id
