"""Test the rare-word index against a brute-force search and on modified license notices."""

import random
import re

import pyarrow as pa
import pytest

from tarnflow.llm import plans
from tarnflow.llm.license_templates import DEFAULT_TEMPLATES, Template
from tarnflow.llm.licenses import RareWordIndex, document_frequencies, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    read_table_rows,
)

INDEX = RareWordIndex(DEFAULT_TEMPLATES, {}, 20)
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
LICENSE_GRANT_TEXT = next(
    template.text for template in DEFAULT_TEMPLATES if "free of charge" in template.text
)


def reference_phrase_search(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (offset, label)
        for offset in range(len(words))
        for phrase, label in PHRASES.items()
        if words[offset : offset + len(phrase.split())] == phrase.encode().split()
    ]
    bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *bounds,
        ",".join(sorted({label for _, label in matches})),
    )


def labels(text, index=INDEX):
    return [
        match["label"] for match in index.scan(pa.array([text]))[0]["matches"].as_py()
    ]


def test_plan_finds_all_occurrences_of_license_family_phrases(spark, tmp_path):
    rng = random.Random(2)
    tokens = "CC cc-BY by All rights RESERVED. general_public license, licenses é ccby \n".split(
        " "
    )
    fuzzed = [" ".join(rng.choices(tokens, k=rng.randint(1, 400))) for _ in range(100)]
    corpus = [document["text"] for document in read_table_rows("sf0.01", "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in cc",
        "by starts",
        f"{prose(1, 50_000)} cc by",
        *fuzzed,
        *corpus,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = index_by_id(plans.license_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row = report[doc_id]
        assert row[1:6] == reference_phrase_search(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    found_labels = {label for row in report.values() for label in row.labels.split(",")}
    assert found_labels == {
        "",
        *PHRASES.values(),
        "cc-by-nc-4.0",
        "gpl-3.0",
        "apache-2.0",
        "mit",
    }


def test_all_templates_match_regardless_of_word_frequencies():
    for seed in range(3):
        rng = random.Random(seed)
        index = RareWordIndex(
            DEFAULT_TEMPLATES, {n: rng.random() for n in range(500)}, 20
        )
        for template in DEFAULT_TEMPLATES:
            assert template.label in labels(
                f"{prose(seed)} {template.text} {prose(9)}", index
            )


def test_matching_tolerates_minor_edits_but_requires_key_phrases():
    reworded = LICENSE_GRANT_TEXT.replace(
        "any person", "each and every reader"
    ).replace(" associated", "")
    assert (
        labels(reworded)
        == labels(LICENSE_GRANT_TEXT[len("Permission is ") :])
        == ["mit"]
    )
    assert labels(f"{LICENSE_GRANT_TEXT} {reworded}") == ["mit", "mit"]
    assert labels(LICENSE_GRANT_TEXT.replace("free of charge", "for a charge")) == []
    assert (
        labels("free of charge, and without restriction, obtaining documentation") == []
    )
    assert labels(" ".join(reversed(LICENSE_GRANT_TEXT.split()))) == []


def test_distinguishes_license_versions_and_variants():
    assert labels("Licensed under the GNU General Public License version 2") == [
        "gpl-2.0",
        "gpl",
    ]
    lgpl_notice = "licensed under the GNU Lesser General Public License, version 3"
    assert labels(lgpl_notice) == ["lgpl-3.0", "gpl"]
    assert labels("CC BY-NC-SA 4.0") == ["cc-by", "cc-by-nc-sa-4.0"]


def test_custom_templates_return_spans_and_scores(spark):
    custom_template = Template("house", "do not pass this memo on", ("memo",))
    templates = [custom_template, Template("echo", "ho ho")]
    docs_df = documents(spark, ["Please do not pass that memo on. Ho ho ho!"])
    assert list(map(tuple, scan_licenses(docs_df, templates).first().matches)) == [
        (0, "house", 1, 7, 5 / 6),
        (1, "echo", 7, 9, 1.0),
        (1, "echo", 8, 10, 1.0),
    ]
    with pytest.raises(ValueError, match="key phrases"):
        RareWordIndex([Template("odd", "some words", ("other words",))], {}, 20)


def test_document_frequencies_count_each_word_once_per_document(spark):
    docs_df = documents(spark, ["b b b", "B, a", "", "z"]).select("text").repartition(3)
    vocabulary = pa.array([b"a", b"b", b"c"], pa.large_binary())
    assert document_frequencies(docs_df, vocabulary) == {0: 1, 1: 2}
