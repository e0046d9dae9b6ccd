"""Per-row text statistics (counts and ratios), computed with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tarnflow.llm.columns import sanitize_text, with_struct_fields

REPEAT_WINDOW = 8
DISTINCT_WORD_WINDOW = 100

_ASCII_WHITESPACE = r"\x20\x09-\x0D"

# Maps each ratio name to its (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "fresh_word_share": ("n_fresh_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add count columns computed from `text`, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: words and the code points they contain
    - `n_fresh_words`: distinct words, summed over non-overlapping 100-word windows
    - `n_letters`, `n_capitals`, `n_symbols`: letters, uppercase letters and any of `#*$%&|<>`
    - `n_lines`, `n_dup_lines`: non-blank lines and those that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once

    All counts are 0 for null or empty text. Runs in O(n log n) for a text of n words.
    """
    text_array = array(sanitize_text("text"))
    return with_struct_fields(documents, transform(text_array, _counts)[0])


def text_measures() -> dict[str, Column]:
    """Return expressions for the word count and derived ratios; a zero denominator gives 0."""
    ratios = {
        name: zeroifnull(try_divide(*operands)) for name, operands in _RATIOS.items()
    }
    return {"n_words": col("n_words"), **ratios}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), body)[0]


def _counts(text: Column) -> Column:
    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_fresh_words": _count_distinct_words_in_windows(words),
            "word_chars": length(concat_ws("", words)),
            "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
            "n_symbols": count_chars_excluding("[^#*$%&|<>]+"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = array_remove(split(text, f"[{_ASCII_WHITESPACE}]+"), "")
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]")
    )
    return _let(
        all_words,
        lambda words: _let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_distinct_words_in_windows(words: Column) -> Column:
    """Sum distinct word counts per window, so the type-token ratio does not fall with length."""

    def add_window_count(acc: Column, start: Column) -> Column:
        return acc + size(
            array_distinct(F.slice(words, start + 1, DISTINCT_WORD_WINDOW))
        )

    starts = sequence(lit(0), size(words), lit(DISTINCT_WORD_WINDOW))
    return aggregate(starts, lit(0), add_window_count)


def _count_repeated_words(words: Column) -> Column:
    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda text, index: struct(text.alias("text"), index.alias("at"))
        )
        starts = _let(sort_array(indexed_ngrams), _find_repeat_starts)
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(_let(starts, _count_covered_words))

    all_ngrams = transform(
        sequence(lit(1), size(words) - (REPEAT_WINDOW - 1)),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return when(
        size(words) > REPEAT_WINDOW, _let(all_ngrams, count_from_ngrams)
    ).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def has_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = get(ordered, index - 1)
        next_ngram = get(ordered, index + 1)
        return (ngram.text == prev_ngram.text) | (ngram.text == next_ngram.text)

    return sort_array(
        transform(F.filter(ordered, has_duplicate), lambda ngram: ngram.at)
    )


def _count_covered_words(starts: Column) -> Column:
    newly_covered_counts = transform(
        starts,
        lambda start, index: least(lit(REPEAT_WINDOW), start - get(starts, index - 1)),
    )
    return aggregate(newly_covered_counts, lit(0), lambda acc, count: acc + count)
