"""Tokenize text into training examples for sequence packing, using the `tokenizers` library.

Token ids are stored as a single binary value of little-endian uint32s. Trainers memory-map this
layout, and Spark can shuffle and slice it without deserializing individual ids.
"""

from collections.abc import Callable
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, octet_length, repeat
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tarnflow.llm.batches import map_texts, release_memory
from tarnflow.llm.columns import sanitize_text
from tarnflow.llm.words import ArrayMemoCache

TOKEN_BYTES = 4

_SLICE_BYTES = 2**22
_CACHE_BYTES = 2**22
_LETTER_CACHE_BYTES = 2**24

# Cased or accented Latin-1 letters. Normalisation never merges or splits these characters.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
_LETTER_PREFIX_PATTERN = (
    f"(?s)^(?P<letters>[{_LETTERS}]+)(?P<rest>[[:punct:][:digit:]].*|)$"
)


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, word_by_word: bool = False
) -> DataFrame:
    """Add a `tokens` column: the token ids of `text`, then `end_id`. Null text gets only `end_id`.

    With `word_by_word`, each worker encodes a distinct word once and caches it, which is much
    faster. This requires a byte-level tokenizer that drops whitespace, lowercases and splits
    letters from punctuation. Any other tokenizer raises `ValueError`.
    """
    encoder = _broadcast_encoder(documents, tokenizer_file, word_by_word)
    tokens = concat(
        _encode_column(encoder, "text"), lit(_serialize_token_ids([end_id]))
    )
    return documents.withColumn("tokens", tokens)


def tokenize_instruction_pairs(
    pairs: DataFrame, tokenizer_file: str, end_id: int, word_by_word: bool = False
) -> DataFrame:
    """Add a `tokens` column: the token ids of `prompt` and `response`, then `end_id`.

    Also adds `loss_mask`, with one byte per token: 0 for prompt tokens and 1 for the rest.
    """
    encoder = _broadcast_encoder(pairs, tokenizer_file, word_by_word)
    prompt = _encode_column(encoder, "prompt")
    response = concat(
        _encode_column(encoder, "response"), lit(_serialize_token_ids([end_id]))
    )

    def build_mask(tokens: Column, mask_value: str) -> Column:
        token_count = (octet_length(tokens) / TOKEN_BYTES).cast("int")
        return repeat(lit(mask_value), token_count).cast("binary")

    mask = concat(build_mask(prompt, "\x00"), build_mask(response, "\x01"))
    return pairs.withColumns({"tokens": concat(prompt, response), "loss_mask": mask})


class _Encoder:
    """A tokenizer wrapper, pickled as its JSON definition and rebuilt once per Python worker."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> pa.Array:
        return _make_batch_encoder(self._text_ids)(texts)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_Encoder):
    """Encodes only uncached words, passing letter prefixes directly to the tokenizer's model."""

    def __init__(self, definition: str):
        super().__init__(definition)
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._normal_form = {
            ord(letter): pre_tokenize(letter.lower())[0][0] for letter in _LETTERS
        }
        self._tokenize = self._tokenizer.model.tokenize
        self._words = ArrayMemoCache(_CACHE_BYTES)
        self._rests = ArrayMemoCache(_CACHE_BYTES)
        self._letters = ArrayMemoCache(_LETTER_CACHE_BYTES)
        sample = pa.array([f" One two's\n\nTHREE,\tfour5 (six) {_LETTERS}! "])
        if self.encode(sample) != super().encode(sample):
            raise ValueError(
                "this tokenizer treats white space or case in a way of its own"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        release_memory()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._words.map(self._new_words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _new_words(self, words: pa.Array) -> pa.Array:
        prefixes, suffixes = pc.extract_regex(words, _LETTER_PREFIX_PATTERN).flatten()
        return pc.binary_join_element_wise(
            self._letters.map(
                _make_batch_encoder(self._letter_ids), prefixes.fill_null("")
            ),
            self._rests.map(
                _make_batch_encoder(self._text_ids), pc.coalesce(suffixes, words)
            ),
            b"",
        )

    def _letter_ids(self, letters: str) -> list[int]:
        return [
            token.id for token in self._tokenize(letters.translate(self._normal_form))
        ]


def _make_batch_encoder(
    encode: Callable[[str], list[int]],
) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(
        map(_serialize_token_ids, map(encode, texts.to_numpy(False))), pa.binary()
    )


def _broadcast_encoder(
    df: DataFrame, tokenizer_file: str, word_by_word: bool
) -> Broadcast:
    encoder_cls = _WordEncoder if word_by_word else _Encoder
    encoder = encoder_cls(Path(tokenizer_file).read_text(encoding="utf-8"))
    return df.sparkSession.sparkContext.broadcast(encoder)


def _encode_column(encoder: Broadcast, text_column: str) -> Column:
    texts = sanitize_text(text_column)
    return map_texts(
        lambda batch: encoder.value.encode(batch), texts, "binary", _SLICE_BYTES
    )


def _serialize_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
