"""Tests comparing SimHash fingerprints and near-duplicate groups with an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tarnflow.llm import plans, simhash
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import to_multiset, create_df


def fingerprint_by_hand(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def brute_force_components(fingerprints, radius):
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    candidate not in component_ids
                    and (fingerprint ^ fingerprints[node]).bit_count() <= radius
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def test_plan_matches_reference_on_edge_cases_near_duplicates_and_corpus(
    spark, tmp_path
):
    near_duplicates = [f"{prose(7, 600)} {prose(seed, 2)}" for seed in range(40)]
    corpus_texts = [
        document["text"] for document in read_table_rows("sf0.01", "documents")
    ]
    texts = [*EDGE_CASE_TEXTS, "TWO\twords", *near_duplicates, *corpus_texts]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(fingerprint_by_hand, texts))
    expected = [
        (n, f"{fingerprints[n]:016x}", c)
        for n, c in brute_force_components(fingerprints, 3).items()
    ]
    assert to_multiset(plans.near_duplicates(spark, str(tmp_path))) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 50), (3, 2048), (3, 4), (6, 30)])
def test_components_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2))
        )
        fingerprints.append(
            rng.choice(fingerprints[-9:] + [rng.getrandbits(64)]) ^ flip_mask
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(simhash, "fingerprint", lambda *_: col("fingerprint"))
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", enumerate(signed_fingerprints)
    )
    groups_df = simhash.find_near_duplicate_groups(
        fingerprints_df, radius=radius, tile_size=tile_size
    )
    expected = brute_force_components(fingerprints, radius).items()
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    exact_duplicates = [(doc_id, prose(1), "copy") for doc_id in range(10, 400)]
    retained_rows = [
        (1, prose(1).replace("a ", "A\n"), "least id"),
        (2, prose(2), "repeated row"),
        (3, prose(3), "shared id"),
        (3, prose(4), "shared id"),
        (None, prose(5), "no id"),
        (4, None, "no words"),
    ]
    dropped_rows = [
        retained_rows[1],
        (3, prose(2), "x"),
        (None, prose(3), "x"),
        (5, " ", "x"),
        *exact_duplicates,
    ]
    docs_df = create_df(
        spark,
        "doc_id long, text string, fingerprint string",
        [*dropped_rows, *retained_rows],
    )
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == to_multiset(
        retained_rows
    )
