"""Synthetic texts and tables for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, create_df

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "é", "ß", "an", "the"]


def prose(seed: int, words: int = 120, syllables: list[str] = _SYLLABLES) -> str:
    """Generate text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    lengths = (rng.randint(1, 3) for _ in range(words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words",
    "  leading and trailing  ",
    "tabs\tand\x0bvertical\x0cfeeds\r\nin lines\r\nin lines\r\n",
    "no\xa0break spaces\x85and\x1cseparators stay",
    "nul\x00inside \x7f control \x01",
    "ÀÉÎ İstanbul ΣΟΦΟΣ ǅ é ́",
    "日本語のテキスト 😀🎉 𝔘𝔫𝔦 � ﻿",
    "▁marks ▁▁ of▁pieces <s> </s> <unk> <0x41> <|endoftext|>",
    "it's they'll 'd 12345 3.14 #*$%&|<>",
    "a" * 3000,
    "spam " * 500,
    " " * 100 + "x" + " " * 37,
    prose(1, 60_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def read_table_rows(scale: str, table: str) -> list[dict]:
    """Read all rows of a table without using Spark."""
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
