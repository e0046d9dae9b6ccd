"""Pack examples into training sequences using three-dimensional vector bin packing.

Each sequence has limits on tokens, segments and loss tokens (tokens that contribute to the loss).
Sequences are filled using the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder 2011):
among the examples that still fit, select the one whose demand has the largest weighted dot product
with the remaining capacity. This favours long responses when plenty of loss-token capacity
remains, and long prompts when little does.

A single shuffle partitions the examples into pools of bounded size, each packed independently.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    ifnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
)

from tarnflow.functions.columns import column
from tarnflow.llm.batches import release_memory
from tarnflow.llm.row_keys import with_row_key
from tarnflow.llm.tokens import TOKEN_BYTES
from tarnflow.session import add_package_to_worker_path

_SEQUENCES_PER_POOL = 2**24


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Placement(NamedTuple):
    """An assignment of `length` tokens of `item`, beginning at `start`, to `offset` in `sequence`."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    id_column: str = "doc_id",
    mask_column: str | None = None,
    max_padding: int | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Pack each example's `tokens` into sequences and return one row per segment.

    Each row has the source example's `example_id` and length (`example_tokens`), the segment's
    `start` and `length` within that example, its target `sequence_id` and `offset`, and its own
    `tokens` and `loss_mask`. Sequence ids are unique but not consecutive.

    A token contributes to the loss unless its byte in `mask_column` is 0. By default, an example
    is split only if it exceeds a limit on its own. If `max_padding` is set, examples are also
    split to fill sequences that would otherwise need more padding than that. Null or empty
    `tokens` produce no rows; ids may be null or duplicated. Duplicate examples are distributed
    across all pools even if they share an id, and the result does not depend on partitioning or
    task retries.
    """
    add_package_to_worker_path(examples.sparkSession)
    n_pools = max(math.ceil(examples.count() / pool_size), 1)
    mask = column(mask_column) if mask_column else lit(None)
    input_df = examples.select(
        column(id_column).alias("example_id"),
        "tokens",
        ifnull(mask, lit(b"")).alias("mask"),
    )

    def pack(pool: pa.Table) -> pa.Table:
        segments = _pack_pool(pool, limits, max_padding)
        release_memory()
        return segments

    schema = (
        f"example_id {input_df.dtypes[0][1]}, example_tokens long, start long, length long, "
        "sequence_id long, offset long, tokens binary, loss_mask binary"
    )
    return (
        _chunk_and_assign_pools(input_df, limits.tokens, n_pools)
        .groupBy("pool")
        .applyInArrow(pack, schema)
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one unpadded row per `sequence_id` with `tokens`, `loss_mask` and `segment_lengths`."""
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "tokens", "loss_mask"))
    )

    def concat_field(name: str) -> Column:
        parts = col("segments")[name]
        return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part)).alias(
            name
        )

    grouped_df = segments.groupBy("sequence_id").agg(sorted_segments.alias("segments"))
    lengths = col("segments")["length"].alias("segment_lengths")
    return grouped_df.select(
        "sequence_id", concat_field("tokens"), concat_field("loss_mask"), lengths
    )


def place_by_dot_product(
    masks: list[np.ndarray], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[Placement]:
    """Yield placements that fill one sequence at a time, given each item's boolean loss mask.

    Each dimension is weighted by the number of sequences it alone would require, so the tightest
    constraint dominates.
    """
    capacity = np.array(astuple(limits), float)
    demand = np.array(
        [[len(mask), 1, np.count_nonzero(mask)] for mask in masks], float
    ).T.copy()
    weights = demand.sum(axis=1) / capacity**3
    is_pending = demand[0] > 0
    for sequence in count():
        if not is_pending.any():
            return
        remaining, offset = capacity.copy(), 0
        while remaining[0] and remaining[1]:
            is_candidate = (
                is_pending & (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            )
            can_split = not offset or (
                max_padding is not None and remaining[0] > max_padding
            )
            if can_split and not is_candidate.any():
                is_candidate = is_pending
            if not is_candidate.any():
                break
            item = int(np.argmax(((weights * remaining) @ demand) * is_candidate))

            start = len(masks[item]) - int(demand[0, item])
            segment_mask = masks[item][start : start + int(remaining[0])]
            if np.count_nonzero(segment_mask) > remaining[2]:
                segment_mask = segment_mask[
                    : np.flatnonzero(segment_mask)[int(remaining[2])]
                ]
            if not len(segment_mask):
                break
            yield Placement(item, start, len(segment_mask), sequence, offset)
            offset += len(segment_mask)
            remaining -= (len(segment_mask), 1, np.count_nonzero(segment_mask))
            demand[:, item] -= (len(segment_mask), 0, np.count_nonzero(segment_mask))
            is_pending[item] = demand[0, item] > 0


def _chunk_and_assign_pools(
    examples: DataFrame, chunk_size: int, n_pools: int
) -> DataFrame:
    """Split examples into chunks of at most `chunk_size` tokens and assign each chunk a `pool`.

    An example's last chunk goes to one of the first `n_pools` pools, the preceding chunk to one of
    the next `n_pools`, and so on. Each pool therefore receives at most one chunk per example,
    regardless of example length.
    """
    n_tokens = col("example_tokens")
    start = col("start")
    # Avoid filtering on the token count: predicate pushdown would compute the tokens twice.
    starts = when(n_tokens > 0, F.sequence(lit(0), n_tokens - 1, lit(chunk_size)))
    chunks_after = floor((n_tokens - 1 - start) / chunk_size)
    return (
        with_row_key(examples, "example_id")
        .withColumn(
            "example_tokens", (octet_length("tokens") / TOKEN_BYTES).cast("long")
        )
        .withColumn("start", explode(starts))
        .withColumns(
            {
                "tokens": substring(
                    "tokens", start * TOKEN_BYTES + 1, chunk_size * TOKEN_BYTES
                ),
                "mask": substring("mask", start + 1, chunk_size),
                "pool": chunks_after * n_pools + pmod("row_key", lit(n_pools)),
            }
        )
    )


def _pack_pool(
    pool: pa.Table, limits: SequenceLimits, max_padding: int | None
) -> pa.Table:
    # Order zero-copy views of the token buffers to avoid copying the token data.
    order = np.argsort(pool["row_key"].to_numpy())
    tokens = [
        np.frombuffer(pool["tokens"][row].as_buffer(), np.uint32) for row in order
    ]
    masks = [
        np.frombuffer(mask.ljust(len(token_ids), b"\x01"), np.uint8, len(token_ids)) > 0
        for mask, token_ids in zip(pool["mask"].take(order).to_pylist(), tokens)
    ]
    placements = list(place_by_dot_product(masks, limits, max_padding))
    items, starts, lengths, sequences, offsets = np.array(placements, np.int64).T
    rows = order[items]

    def slice_segments(arrays: list[np.ndarray]) -> pa.Array:
        segments = (
            arrays[p.item][p.start : p.start + p.length].tobytes() for p in placements
        )
        return pa.array(segments, pool["tokens"].type)

    return pa.table(
        {
            "example_id": pool["example_id"].take(rows),
            "example_tokens": pool["example_tokens"].take(rows),
            "start": pool["start"].to_numpy()[rows] + starts,
            "length": lengths,
            "sequence_id": pool["pool"][0].as_py() * _SEQUENCES_PER_POOL + sequences,
            "offset": offsets,
            "tokens": slice_segments(tokens),
            "loss_mask": slice_segments(masks),
        }
    )
