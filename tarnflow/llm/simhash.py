"""Near-duplicate detection with SimHash (Charikar 2002) and a tiled, exact comparison.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The
bound also holds for each part of a fingerprint, and the per-part bounds add up. Distinct
fingerprints are therefore bucketed into tiles by their per-part popcounts, and tile pairs whose
popcounts differ by more than the radius are pruned. The rest are compared exhaustively with NumPy.

Larger corpora use more parts, which prunes more pairs without changing the result. Fingerprints
are deduplicated first, and each task emits only the edges that connect two separate components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    ifnull,
    isnull,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    some,
    sort_array,
    struct,
    xxhash64,
)

from tarnflow.llm.batches import map_texts
from tarnflow.llm.columns import row_as_struct, sanitize_text
from tarnflow.operators.components import connected_components
from tarnflow.operators.joins import join_lookup
from tarnflow.storage.scratch import Materialized, materialize

BITS = 64

_HASH_SEED = 42
_PAIRS_AT_ONCE = 2**16
_MOST_PARTS = 12
_MOST_NEIGHBOURING_CELLS = 3000


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, `component_id` and `component_fingerprint`.

    Documents are connected if their fingerprints are within Hamming distance `radius`. The last two
    columns come from the document with the smallest id (nulls last) in the connected component.
    Texts with no words have fingerprint 0 and are matched like any other.
    """
    fingerprints = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words))
    ).rows
    candidate = struct(isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(candidate).alias("leader"), count("*").alias("copies")
        )
    )
    components = connected_components(
        _build_similarity_edges(distinct_fingerprints, radius, tile_size)
    )
    component_lookup = components.select(col("node").alias("fingerprint"), "component")
    duplicates = materialize(
        distinct_fingerprints.rows.join(component_lookup, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", ifnull("component", "fingerprint"))
    ).rows
    canonical_docs = duplicates.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    canonical_lookup = join_lookup(
        duplicates.select("fingerprint", "component"), canonical_docs, ["component"]
    )
    canonical_doc = ifnull("leader", candidate)
    return join_lookup(
        fingerprints, canonical_lookup.drop("component"), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        canonical_doc.doc_id.alias("component_id"),
        canonical_doc.fingerprint.alias("component_fingerprint"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`.

    Ties between duplicate or null ids are broken by fingerprint and then by a hash of the row's
    content.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    is_canonical = col("doc_id").eqNullSafe(col("component_id")) & (
        col("fingerprint") == col("component_fingerprint")
    )
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), some(is_canonical).alias("leads")
    )
    affected_ids = materialize(id_stats.filter("rows > 1 OR NOT leads").drop("rows"))
    df = documents.select("doc_id", "text", row_as_struct(documents))
    deduplicated_df = join_lookup(df, affected_ids, ["doc_id"], "anti").select("row")

    tied_ids = affected_ids.rows.filter("leads")
    if not tied_ids.isEmpty():
        join_keys = ["doc_id", "fingerprint"]
        tied_df = join_lookup(df, tied_ids, ["doc_id"], "semi")
        fingerprinted_df = tied_df.select(
            "doc_id", "row", fingerprint("text", shingle_words)
        )
        canonical_df = join_lookup(
            fingerprinted_df,
            groups.filter(is_canonical).select(join_keys).distinct(),
            join_keys,
            "semi",
        )
        selected_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated_df = deduplicated_df.union(
            canonical_df.groupBy(join_keys).agg(selected_row.alias("row")).select("row")
        )
    return deduplicated_df.select("row.*")


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a `bigint`.

    A bit is set if it is set in more than half of the shingle hashes. Text is split on ASCII
    whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence, and a text
    shorter than `shingle_words` words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(
        fingerprint_batch, sanitize_text(text_column).cast("binary"), "long"
    ).alias("fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _build_similarity_edges(
    distinct_fingerprints: Materialized, radius: int, tile_size: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `radius`."""
    num_parts = _compute_num_parts(distinct_fingerprints.row_count, radius, tile_size)
    cell_key, offsets = _compute_cell_key_and_offsets(num_parts, radius)
    bucketed_df = distinct_fingerprints.rows.select(
        "fingerprint", cell_key.alias("cell")
    )
    tile_counts = bucketed_df.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = materialize(
        join_lookup(bucketed_df, tile_counts, ["cell"])
        .groupBy("cell", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(sort_array(collect_list("fingerprint")).alias("prints"))
    ).rows
    other_tiles = tiles.toDF("other_cell", "other_tile", "other_prints")

    tile_pairs = (
        tiles.select("cell", "tile", explode(lit(np.array(offsets))).alias("step"))
        .withColumn("other_cell", col("cell") + col("step"))
        .join(other_tiles.drop("other_prints"), "other_cell")
        .filter("step > 0 OR tile <= other_tile")
    )
    return (
        tile_pairs.join(tiles, ["cell", "tile"])
        .join(other_tiles, ["other_cell", "other_tile"])
        .select("prints", "other_prints")
        .mapInArrow(partial(_compare_tiles, radius=radius), "node long, neighbour long")
    )


def _compute_num_parts(num_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the fewest parts for which the largest cell of random fingerprints fits one tile."""
    for num_parts in range(1, _MOST_PARTS):
        widths = (end - start for start, end in _part_bounds(num_parts))
        max_cell_fraction = math.prod(
            math.comb(width, width // 2) / 2**width for width in widths
        )
        excess_deltas = islice(
            _iter_popcount_deltas(num_parts + 1, radius), _MOST_NEIGHBOURING_CELLS, None
        )
        if num_fingerprints * max_cell_fraction <= tile_size or next(
            excess_deltas, None
        ):
            return num_parts
    return _MOST_PARTS


def _compute_cell_key_and_offsets(
    num_parts: int, radius: int
) -> tuple[Column, list[int]]:
    """Return a cell key with one digit per part's popcount, and the offsets to neighbouring cells.

    Only non-negative offsets are returned, so each pair of cells is compared once.
    """
    base = math.ceil(BITS / num_parts) + radius + 1
    cell_key = lit(0).cast("long")
    for start, end in reversed(_part_bounds(num_parts)):
        bits = shiftrightunsigned(
            shiftleft("fingerprint", BITS - end), BITS - end + start
        )
        cell_key = cell_key * base + bit_count(bits)
    offsets = {
        sum(delta * base**part for part, delta in enumerate(deltas))
        for deltas in _iter_popcount_deltas(num_parts, radius)
    }
    return cell_key, sorted(offset for offset in offsets if offset >= 0)


def _part_bounds(num_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(BITS * part // num_parts for part in range(num_parts + 1)))


def _iter_popcount_deltas(num_parts: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every tuple of per-part popcount deltas with an L1 norm of at most `radius`."""
    if not num_parts:
        yield ()
        return
    for first in range(-radius, radius + 1):
        for rest in _iter_popcount_deltas(num_parts - 1, radius - abs(first)):
            yield first, *rest


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit a separate spanning forest per tile pair, so task retries produce the same edges."""
    for batch in batches:
        edges = []
        for left, right in zip(*batch.columns):
            edges += _build_spanning_forest(
                _find_pairs_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
            )
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    chunk_size = max(_PAIRS_AT_ONCE // len(right), 1)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        within_radius = (
            np.bitwise_count((chunk[:, None] ^ right).view(np.uint64)) <= radius
        )
        left_indices, right_indices = np.divmod(
            np.flatnonzero(within_radius), len(right)
        )
        yield from zip(chunk[left_indices].tolist(), right[right_indices].tolist())


def _build_spanning_forest(
    edges: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield only the edges that connect two previously separate components, using union-find."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for src, dst in edges:
        if find_root(src) != find_root(dst):
            parents[find_root(dst)] = find_root(src)
            yield src, dst
