"""Vectorized word tokenization and bounded caches for per-word results."""

from collections.abc import Callable, Hashable
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS = ascii_letters.encode() + bytes(range(0x80, 0x100))
_MAX_CACHED_KEY_LENGTH = 40


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the offsets delimiting each text's words.

    A word is a run of digits, letters and non-ASCII characters. ASCII letters are lowercased.
    """
    return _split_by_char_class(pc.ascii_lower(texts), [_LETTERS + digits.encode()])


def tokenize_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `tokenize_words`, but keep case and emit separate letter, digit and punctuation runs."""
    return _split_by_char_class(
        texts, [_LETTERS, digits.encode(), punctuation.encode()]
    )


def _split_by_char_class(
    texts: pa.Array, char_classes: list[bytes]
) -> tuple[pa.Array, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(char_classes, start=1):
        byte_to_class[list(class_bytes)] = class_id

    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    class_ids = byte_to_class[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    is_word = class_ids[boundaries[:-1]] > 0
    return runs.filter(is_word), np.searchsorted(boundaries[:-1][is_word], text_offsets)


class MemoCache(dict):
    """Memoizes up to `capacity` results of a function, accessed as `cache[key]`.

    When full, the newest half is evicted: frequent words tend to appear early, so they stay cached.
    Long strings, such as whole lines in a script without spaces, rarely repeat and are not cached.
    """

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            while len(self) > self._capacity // 2:
                self.popitem()
        result = self._function(key)
        if not (isinstance(key, str) and len(key) > _MAX_CACHED_KEY_LENGTH):
            self[key] = result
        return result


class ArrayMemoCache:
    """Like `MemoCache`, for a single function that maps a string array to a binary array.

    The function is not stored, so an owner can pass a bound method without creating a reference
    cycle that would delay freeing it.
    """

    def __init__(self, capacity_bytes: int):
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def map(
        self, function: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """Return the result for each word, passing only uncached words to `function`."""
        # Cached words go first so they keep their dictionary indices and new words are appended.
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, function(encoded.dictionary[num_cached:])]
        )
        self._words, self._results = encoded.dictionary, results
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._capacity_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results.take(encoded.indices[num_cached:])
