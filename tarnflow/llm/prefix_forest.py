"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan 2005).

Each tree is a sorted array of 64-bit hashes, with one bit per random hyperplane. A query first
finds its longest matching prefix in every tree. The prefix is then shortened one bit at a time
across all trees, and exact distances are computed for the new candidates. The search stops once a
vector as close as the current k-th neighbour would have been found with the target probability
(Aumüller, Christiani, Pagh and Vesterli 2019). Recall therefore needs no tuning: the search
stops early on clustered data and continues as long as necessary on unclustered data.

Spark partitions the vectors into segments of bounded size and builds one forest per segment. Every
query block is searched against every segment, and the top results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tarnflow.llm.batches import offsets_to_row_indices
from tarnflow.llm.row_keys import with_row_key
from tarnflow.session import add_package_to_worker_path

HASH_BITS = 64

_COMPONENTS_PER_SEGMENT = 2**21
_QUERY_BATCH_SIZE = 256

# Bit mask of the bits after the prefix, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 128,
    seed: int = 0,
    segment_size: int | None = None,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Both inputs need an integer `vec_id` and an `embedding`. Returns `query_id`, `rank`, `vec_id`
    and `score`, the double-precision Euclidean distance. Ranks start at 1, with ties broken by the
    smaller id. Each true neighbour is found with probability at least `recall`; `recall=1` makes
    the search exact.

    A query never matches its own id or a vector of a different dimension. Rows with a null id are
    ignored, as are vectors that are null, all zero, or contain a null or non-finite value.
    Duplicate vectors are returned once per occurrence; queries with the same id share one ranking.
    """
    if k < 1 or trees < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and trees must be at least 1, and recall above 0 and at most 1"
        )
    add_package_to_worker_path(vectors.sparkSession)
    index_df, query_df = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries).distinct(),
    )
    num_segments, num_blocks = (
        _compute_num_groups(df, segment_size) for df in (index_df, query_df)
    )

    def hash_bucket(num_buckets: int, *key_columns: str) -> Column:
        return pmod(xxhash64(*key_columns), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search(segment: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_segment(segment, query_block, k, recall, trees, seed)

    group_keys = ["dimensions", "segment", "block"]
    index_df = with_row_key(index_df, "vec_id").withColumn(
        "segment", hash_bucket(num_segments, "row_key")
    )
    query_df = query_df.withColumn(
        "block", hash_bucket(num_blocks, "vec_id", "embedding")
    )
    candidates = (
        index_df.withColumn("block", explode_buckets(num_blocks))
        .groupBy(group_keys)
        .cogroup(
            query_df.withColumn("segment", explode_buckets(num_segments)).groupBy(
                group_keys
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in `approx_df`, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = approx_df.select(join_keys).distinct().withColumn("hit", lit(1))
    recall = (
        exact_df.join(hits, join_keys, "left").agg(avg(zeroifnull("hit"))).first()[0]
    )
    return 1.0 if recall is None else recall


class PrefixForest:
    """LSH forest over one segment's vectors, with hyperplanes through the segment's mean."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._centre = vectors.mean(axis=0)
        self._planes = np.random.default_rng(seed).normal(
            size=(trees, vectors.shape[1], HASH_BITS)
        )
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        hashes = self._hashes(vectors)
        self._rows = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, self._rows, axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the neighbour ids, distances and number of candidates evaluated for each query."""
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for query_args in zip(
                ids[batch], queries[batch], *self._descend(queries[batch])
            ):
                yield self._ascend(*query_args, k, recall)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self._centre
        hashes = [
            np.packbits(centred @ planes > 0).view(">u8") for planes in self._planes
        ]
        return np.array(hashes, np.uint64)

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of prefix matches, indexed by (query, depth, tree)."""
        starts, ends = [], []
        for tree_hashes, query_hashes in zip(self._sorted, self._hashes(queries)):
            starts.append(
                np.searchsorted(
                    tree_hashes, query_hashes[:, None] & ~_SUFFIX_MASKS, "left"
                )
            )
            ends.append(
                np.searchsorted(
                    tree_hashes, query_hashes[:, None] | _SUFFIX_MASKS, "right"
                )
            )
        return np.stack(starts, axis=2), np.stack(ends, axis=2)

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        seen = self._ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        num_evaluated = 0
        match_counts = np.r_[(ends - starts).sum(axis=1), 0]
        for depth in range(np.flatnonzero(match_counts)[-1], -1, -1):
            if match_counts[depth] > match_counts[depth + 1]:
                row_indices = self._unseen(starts[depth], ends[depth], seen)
                num_evaluated += len(row_indices)
                ids, distances = _select_k_nearest(
                    np.r_[ids, self._ids[row_indices]],
                    np.r_[
                        distances,
                        np.linalg.norm(self._vectors[row_indices] - query, axis=1),
                    ],
                    k,
                )
            if (
                len(ids) == k
                and self._chance_to_miss(query, distances[-1], depth) < 1 - recall
            ):
                break
        return ids, distances, num_evaluated

    def _unseen(
        self, starts: np.ndarray, ends: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Return the unseen row indices in the per-tree ranges and mark them in `seen`."""
        offsets = np.r_[0, np.cumsum(ends - starts)]
        tree_indices = offsets_to_row_indices(offsets)
        in_range = np.zeros_like(seen)
        in_range[
            self._rows[
                tree_indices,
                np.arange(offsets[-1]) + (starts - offsets[:-1])[tree_indices],
            ]
        ] = True
        row_indices = np.flatnonzero(in_range & ~seen)
        seen[row_indices] = True
        return row_indices

    def _chance_to_miss(self, query: np.ndarray, distance: float, depth: int) -> float:
        """Return an upper bound on the probability that all trees miss a vector within `distance`.

        A random hyperplane separates two vectors with probability angle / pi. The maximum angle
        follows from the law of cosines, using the worst-case norm within the segment's range.
        """
        query_norm = math.dist(query, self._centre)
        other_norm = math.sqrt(max(query_norm * query_norm - distance * distance, 0))
        other_norm = min(max(other_norm, self._shortest), self._longest)
        if not query_norm * other_norm:
            return 1.0
        cosine = (
            query_norm * query_norm + other_norm * other_norm - distance * distance
        ) / (2 * query_norm * other_norm)
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - bit_collision_prob**depth) ** len(self._planes)


def _select_k_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
        ids = ids[within_cutoff]
        distances = distances[within_cutoff]
    top_k = np.lexsort((ids, distances))[:k]
    return ids[top_k], distances[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_nonzero = exists(embedding, lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long").alias("vec_id"),
        embedding.alias("embedding"),
        size(embedding).alias("dimensions"),
    )


def _compute_num_groups(vectors: DataFrame, group_size: int | None) -> int:
    """Return the number of groups needed for `group_size` rows each, or 16 MB each by default.

    Vectors count as at least 64 components to account for the memory used by the trees.
    """
    effective_dimensions = greatest("dimensions", lit(HASH_BITS))
    num_rows, num_components = vectors.agg(
        count("*"), zeroifnull(F.sum(effective_dimensions))
    ).first()
    return max(
        math.ceil(
            num_rows / group_size
            if group_size
            else num_components / _COMPONENTS_PER_SEGMENT
        ),
        1,
    )


def _to_embedding_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _search_segment(
    segment: pa.Table,
    query_block: pa.Table,
    k: int,
    recall: float,
    trees: int,
    seed: int,
) -> pa.Table:
    query_ids = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    if len(segment) and len(query_block):
        forest = PrefixForest(*_to_embedding_matrix(segment), trees, seed)
        query_ids, queries = _to_embedding_matrix(query_block)
        ids, distances, _ = zip(*forest.search(query_ids, queries, k, recall))
        query_ids = np.repeat(query_ids, list(map(len, ids)))
        ids = np.concatenate(ids)
        distances = np.concatenate(distances)
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": distances})
