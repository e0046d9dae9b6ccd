"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

Removing the last token of a BPE encoding gives the encoding of the remaining prefix. Each prefix
therefore has exactly one last token: the piece ending there that is compatible with the last token
of the preceding prefix. An Aho-Corasick automaton finds the candidate pieces, and the token ids
are recovered by backtracking. Encoding is linear in the text length and requires no shuffle.
"""

import math
import re
from array import array
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, ifnull, struct
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tarnflow.llm.batches import map_texts
from tarnflow.llm.columns import sanitize_text, with_struct_fields
from tarnflow.llm.words import MemoCache
from tarnflow.session import add_package_to_worker_path

_Piece = ModelProto.SentencePiece
_SPACE_MARK = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_WORD_CACHE_SIZE = 600_000
_PAIR_CACHE_SIZE = 600_000


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode `text` into `token_ids`, without BOS or EOS tokens. Null text produces no tokens."""
    model = _broadcast_model(documents, model_file)
    token_ids = map_texts(
        lambda texts: model.value.encode(texts), sanitize_text("text"), "array<int>"
    )
    return with_struct_fields(documents, struct(token_ids.alias("token_ids")))


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    Null arrays, null ids and control tokens produce no text, and each invalid UTF-8 byte decodes
    to U+FFFD. An out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(df, model_file)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return model.value.decode(token_ids)

    return df.withColumn(
        "decoded", decode(array_compact(ifnull("token_ids", F.array())))
    )


def round_trip_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces`, transferring data to Python only once."""
    model = _broadcast_model(documents, model_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, model.value.decode(token_ids)], ["token_ids", "decoded"]
        )

    result = map_texts(
        encode_and_decode, sanitize_text("text"), "token_ids array<int>, decoded string"
    )
    return with_struct_fields(documents, result)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    """Broadcast the model. Each Python worker builds it once and reuses its caches."""
    add_package_to_worker_path(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        SentencePieceModel(Path(model_file).read_bytes())
    )


class SentencePieceModel:
    """A BPE model with byte fallback and no text normalisation; other models raise `ValueError`."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        model = ModelProto.FromString(serialized)
        _require_supported_model(model)
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._kinds = [piece.type for piece in model.pieces]
        self._texts = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in model.pieces], pa.binary()
        )
        self._scores, self._byte_ids = {}, {}
        self._automaton = ahocorasick.Automaton()
        for token_id, (piece, text) in enumerate(zip(model.pieces, self._texts)):
            if piece.type == _Piece.BYTE:
                self._byte_ids[_piece_to_bytes(piece, model)[0]] = token_id
            elif piece.type == _Piece.NORMAL:
                self._scores[text] = piece.score
                self._automaton.add_word(text, (token_id, len(text)))
        self._automaton.make_automaton()

        # Words can be encoded independently if no piece spans a word start or contains a newline.
        spans_words = any(re.search("[^ ] |\n", text) for text in self._scores)
        self._words = re.compile("(?s).+" if spans_words else " *[^ \n]+| +|\n").findall
        self._histories = MemoCache(self._merge_history, len(self._texts))
        self._compatible = MemoCache(self._is_compatible, _PAIR_CACHE_SIZE)
        self._word_ids = MemoCache(self._encode_word, _WORD_CACHE_SIZE)

    def __reduce__(self) -> tuple:
        return SentencePieceModel, (self._serialized,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed_ids = [
            b"".join(
                map(
                    self._word_ids.__getitem__,
                    self._words(text and self._prefix + text),
                )
            )
            for text in pc.replace_substring(texts, _SPACE_MARK, " ").to_pylist()
        ]
        flat_ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed_ids)]) // flat_ids.itemsize, flat_ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = token_ids.offsets.to_numpy()
        flat_ids = token_ids.flatten().to_numpy()
        offsets = offsets - offsets[0]
        byte_strings = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        texts = []
        for content, (start, end) in zip(byte_strings.to_pylist(), pairwise(offsets)):
            kinds = (self._kinds[token_id] for token_id in flat_ids[start:end])
            if (
                next((kind for kind in kinds if kind != _Piece.CONTROL), None)
                == _Piece.NORMAL
            ):
                content = content.removeprefix(self._prefix.encode())
            texts.append(
                _ESCAPED_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))
            )
        return pa.array(texts, pa.string())

    def _encode_word(self, word: str) -> bytes:
        """Find the last token of each prefix, then backtrack to recover the word's token ids."""
        sentinel = len(self._texts)
        compatible = self._compatible
        last_tokens = [sentinel] * (len(word) + 1)
        for index, (token_id, length) in self._automaton.iter(word):
            end = index + 1
            if (
                last_tokens[end] == sentinel
                and compatible[last_tokens[end - length] * sentinel + token_id]
            ):
                last_tokens[end] = token_id

        token_ids, end = array("i"), len(word)
        while end:
            if last_tokens[end] == sentinel:
                end -= 1
                token_ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                token_ids.append(last_tokens[end])
                end -= len(self._texts[last_tokens[end]])
        return token_ids[::-1].tobytes()

    def _is_compatible(self, pair_key: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Replays both tokens' merges, highest score first and leftmost on ties. Returns False as soon
        as a merge across the token boundary would take priority.
        """
        left_id, right_id = divmod(pair_key, len(self._texts))
        right_history = self._histories[right_id]
        if not right_history or left_id == len(self._texts):
            return bool(right_history)
        left_history = self._histories[left_id]
        left_step = 0
        right_step = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, token_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of a piece.

        The history is empty if merging the piece's characters does not produce that piece.
        """
        symbols, history = list(self._texts[token_id]), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _piece_to_bytes(piece: _Piece, model: ModelProto) -> bytes:
    if piece.type == _Piece.CONTROL:
        return b""
    if piece.type == _Piece.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return piece.piece.replace(_SPACE_MARK, " ").encode()


def _require_supported_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    kinds = {piece.type for piece in model.pieces}
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == _Piece.NORMAL
    }
    error_conditions = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "maps characters": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "rearranges white space": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": kinds
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
        "merges characters that are not pieces": {_SPACE_MARK, *"".join(normal_pieces)}
        - normal_pieces,
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {' and '.join(errors)}")
