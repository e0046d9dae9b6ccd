"""Detect licence notices using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of every template word. Only the words with the
highest inverse document frequency (anchors) are indexed, along with their positions. A template
has two more anchors than a match may omit, so every match contains at least two. The second pass
looks up the anchors in each text. Postings that agree on a template's start position form a
candidate, and key phrase checks and word alignment run only on candidates. Texts without rare
licence words skip per-row Python processing.

The index size depends only on the templates, and the only shuffle is one count per word per task.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tarnflow.llm.batches import map_texts, offsets_to_row_indices, iter_text_slices
from tarnflow.llm.columns import sanitize_text, with_struct_fields
from tarnflow.llm.license_templates import DEFAULT_TEMPLATES, Template
from tarnflow.llm.words import tokenize_words
from tarnflow.session import add_package_to_worker_path

_UNKNOWN_WORD_ID = -1
_MIN_MATCHING_ANCHORS = 2

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    max_changed_percent: int = 20,
) -> DataFrame:
    """Scan `text` for licence notices, adding `n_words` and `matches` (sorted by position).

    Each match has the `template` index, its `label`, a zero-based span from `start_word` to
    `end_word` (exclusive), and a `score` giving the fraction of template words matched. For
    templates with key phrases, up to `max_changed_percent` of the words may be missing, and the
    same number may be inserted. Matching ignores case and punctuation. Null text yields zero words
    and no matches.
    """
    text_col = sanitize_text("text")
    frequencies = document_frequencies(
        documents.select(text_col), _vocabulary(templates)
    )
    index = RareWordIndex(templates, frequencies, max_changed_percent)
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    result_col = map_texts(
        lambda texts: broadcast_index.value.scan(texts),
        text_col,
        from_arrow_type(_RESULT_TYPE),
    )
    return with_struct_fields(documents, result_col)


def document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> dict[int, int]:
    """Compute document frequencies over a single-column DataFrame, keyed by `vocabulary` index."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch[0]):
                word_ids, offsets = _encode_words(batch[0][row_slice], vocabulary)
                doc_word_keys = (
                    offsets_to_row_indices(offsets) * len(vocabulary) + word_ids
                )[word_ids != _UNKNOWN_WORD_ID]
                totals += np.bincount(
                    np.unique(doc_word_keys) % len(vocabulary), minlength=len(totals)
                )
        yield pa.record_batch(
            {"word": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    add_package_to_worker_path(texts.sparkSession)
    partial_counts_df = texts.mapInArrow(count_partition, "word long, documents long")
    return dict(partial_counts_df.groupBy("word").agg(F.sum("documents")).collect())


@dataclass(frozen=True)
class _Pattern:
    """A template encoded as word ids, allowing up to `slack` deletions and `slack` insertions."""

    label: str
    words: list[int]
    key_phrases: list[list[int]]
    slack: int


class RareWordIndex:
    """An inverted index from each template's rarest words to (template id, position) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        frequencies: Mapping[int, int],
        max_changed_percent: int,
    ):
        if not 0 <= max_changed_percent < 50:
            raise ValueError("a match must keep more than half of a template's words")
        self._vocabulary = _vocabulary(templates)
        self._patterns = [
            self._pattern(template, max_changed_percent) for template in templates
        ]
        self._postings = defaultdict(list)
        # Reserve a trailing entry so that looking up `_UNKNOWN_WORD_ID` (-1) returns False.
        self._is_anchor = np.zeros(len(self._vocabulary) + 1, bool)
        self._is_trigger = self._is_anchor.copy()
        for template_id, pattern in enumerate(self._patterns):
            rarest_first = sorted(
                enumerate(pattern.words), key=lambda x: frequencies.get(x[1], 0)
            )
            for rank, (template_pos, word_id) in enumerate(
                rarest_first[: pattern.slack + _MIN_MATCHING_ANCHORS]
            ):
                self._postings[word_id].append((template_id, template_pos))
                self._is_anchor[word_id] = True
                self._is_trigger[word_id] |= rank <= pattern.slack

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and licence matches for each text."""
        word_ids, offsets = _encode_words(texts, self._vocabulary)
        matches = [[]] * len(texts)
        for row in np.unique(
            offsets_to_row_indices(offsets)[self._is_trigger[word_ids]]
        ):
            row_matches = self._matches(word_ids[offsets[row] : offsets[row + 1]])
            matches[row] = sorted(
                row_matches, key=lambda match: (match["start_word"], match["template"])
            )
        columns = [np.diff(offsets), pa.array(matches, pa.list_(_MATCH_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))

    def _pattern(self, template: Template, max_changed_percent: int) -> _Pattern:
        word_ids, *phrases = (
            _encode_words(pa.array([text]), self._vocabulary)[0].tolist()
            for text in (template.text, *template.key_phrases)
        )
        if not word_ids or not all(
            phrase and _contains_phrase(word_ids, phrase) for phrase in phrases
        ):
            raise ValueError(
                f"the template for {template.label} lacks words or its key phrases"
            )
        slack = len(word_ids) * max_changed_percent // 100 if phrases else 0
        return _Pattern(template.label, word_ids, phrases or [word_ids], slack)

    def _matches(self, word_ids: np.ndarray) -> Iterator[dict]:
        anchor_positions = np.flatnonzero(self._is_anchor[word_ids])
        hits_by_template = defaultdict(list)
        for text_pos, word_id in zip(
            anchor_positions.tolist(), word_ids[anchor_positions].tolist()
        ):
            for template_id, template_pos in self._postings[word_id]:
                hits_by_template[template_id].append(
                    (text_pos - template_pos, template_pos)
                )
        for template_id, hits in hits_by_template.items():
            pattern = self._patterns[template_id]
            min_start = 0
            for start in _find_candidate_starts(sorted(hits), pattern):
                if match := _verify_match(
                    word_ids, max(start - pattern.slack, min_start), start, pattern
                ):
                    yield {"template": template_id, "label": pattern.label, **match}
                    # Exact matches may overlap. Skip past a fuzzy match to report it only once.
                    min_start = match["end_word"] if pattern.slack else 0


def _find_candidate_starts(
    hits: list[tuple[int, int]], pattern: _Pattern
) -> Iterator[int]:
    """Yield start positions supported by enough distinct anchors, within the pattern's slack.

    `hits` must be a sorted list of (implied start, position in template) pairs.
    """
    starts = [start for start, _ in hits]
    for start in dict.fromkeys(starts):
        window = slice(
            bisect_left(starts, start - pattern.slack),
            bisect_right(starts, start + pattern.slack),
        )
        if len({template_pos for _, template_pos in hits[window]}) >= min(
            _MIN_MATCHING_ANCHORS, len(pattern.words)
        ):
            yield start


def _verify_match(
    word_ids: np.ndarray, window_start: int, start: int, pattern: _Pattern
) -> dict | None:
    """Return the span and score of a match near `start`, searching from `window_start`, or None."""
    window = word_ids[
        window_start : max(start + len(pattern.words) + pattern.slack, 0)
    ].tolist()
    if not all(_contains_phrase(window, phrase) for phrase in pattern.key_phrases):
        return None
    *blocks, _ = SequenceMatcher(
        None, pattern.words, window, autojunk=False
    ).get_matching_blocks()
    n_matched = sum(block.size for block in blocks)
    if n_matched < len(pattern.words) - pattern.slack:
        return None
    return {
        "start_word": window_start + blocks[0].b,
        "end_word": window_start + blocks[-1].b + blocks[-1].size,
        "score": n_matched / len(pattern.words),
    }


def _contains_phrase(word_ids: list[int], phrase: list[int]) -> bool:
    return any(word_ids[i : i + len(phrase)] == phrase for i in range(len(word_ids)))


def _vocabulary(templates: Sequence[Template]) -> pa.Array:
    return tokenize_words(
        pa.array([template.text for template in templates], pa.string())
    )[0].unique()


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = tokenize_words(texts)
    return (
        pc.index_in(words, vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy(),
        offsets,
    )
