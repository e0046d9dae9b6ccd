"""Aggregate corpus-wide counts and return to each block the totals for only its own keys.

Each block sends its local counts to hash buckets, which sum them and respond to each sender. A
single level does not scale to many blocks: a hot key's bucket would receive a message from every
block, and each message would contain a single key. Buckets are therefore salted and aggregated in
multiple levels. A bucket ID has one digit per level. It starts as a hash of the block ID, and each
level replaces one digit with the corresponding digit of the key's hash. Each bucket thus exchanges
messages with about `fan_out` others, regardless of corpus size.

Counts are stored as int64 matrices: one row of ascending keys and two rows of counts.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from tarnflow.llm.batches import iter_equal_runs
from tarnflow.storage.scratch import materialize

MESSAGE_SCHEMA = "bucket long, sender long, counts binary"

_RESPONSE_SCHEMA = "sender long, counts binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SaltedBuckets:
    """Salted aggregation over `fan_out ** levels` buckets. Bucket count does not affect results."""

    fan_out: int
    levels: int

    @classmethod
    def at_least(cls, min_buckets: int, max_fan_out: int) -> Self:
        """Create at least `min_buckets` buckets in as few levels as `max_fan_out` allows."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        levels = next(
            levels for levels in count(1) if max_fan_out**levels >= min_buckets
        )
        return cls(min(math.ceil(min_buckets ** (1 / levels)), max_fan_out), levels)

    def messages(self, block_id: int, counts: np.ndarray) -> pa.RecordBatch:
        """Partition a block's local counts by bucket into `MESSAGE_SCHEMA` rows."""
        salt = xxhash.xxh64_intdigest(block_id.to_bytes(8)) % self.fan_out**self.levels
        return self._split(block_id, salt, counts, level=0)

    def answers(self, messages_df: DataFrame, level: int = 0) -> DataFrame:
        """Return each message's `sender`, with `counts` replaced by totals across all senders."""
        if level + 1 == self.levels:
            return messages_df.groupBy("bucket").applyInArrow(
                _respond_from_bucket_totals, _RESPONSE_SCHEMA
            )

        def aggregate_and_forward(bucket: pa.Table) -> pa.Table:
            bucket_id = bucket["bucket"][0].as_py()
            return pa.table(
                self._split(
                    bucket_id,
                    bucket_id,
                    _sum_counts_by_key(_decode_messages(bucket)),
                    level + 1,
                )
            )

        buckets = materialize(messages_df).rows.groupBy("bucket")
        totals_df = self.answers(
            buckets.applyInArrow(aggregate_and_forward, MESSAGE_SCHEMA), level + 1
        )
        return buckets.cogroup(totals_df.groupBy("sender")).applyInArrow(
            _respond_from_parent_totals, _RESPONSE_SCHEMA
        )

    def _split(
        self, sender: int, source_bucket: int, counts: np.ndarray, level: int
    ) -> pa.RecordBatch:
        stride = self.fan_out**level
        hashes = (counts[0].view(np.uint64) * _HASH_MULTIPLIER >> 32).view(np.int64)
        bucket_ids = (
            source_bucket
            + (hashes // stride % self.fan_out - source_bucket // stride % self.fan_out)
            * stride
        )
        sort_order = np.argsort(bucket_ids, kind="stable")
        index_groups = [
            sort_order[run] for run in iter_equal_runs(bucket_ids[sort_order])
        ]
        return pa.record_batch(
            {
                "bucket": [bucket_ids[indices[0]] for indices in index_groups],
                "sender": [sender] * len(index_groups),
                "counts": [
                    _compress_counts(counts[:, indices]) for indices in index_groups
                ],
            }
        )


def merge_responses(answers: pa.Table) -> np.ndarray:
    """Merge all responses to one sender into a single count matrix sorted by key."""
    counts = np.hstack(_decode_messages(answers))
    return counts[:, np.argsort(counts[0])]


def _respond_from_bucket_totals(bucket: pa.Table) -> pa.Table:
    partial_counts = _decode_messages(bucket)
    return _build_responses(
        bucket["sender"], partial_counts, _sum_counts_by_key(partial_counts)
    )


def _respond_from_parent_totals(bucket: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        bucket["sender"], _decode_messages(bucket), merge_responses(answers)
    )


def _build_responses(
    senders: pa.ChunkedArray, partial_counts: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    keys = np.ascontiguousarray(totals[0])
    payloads = [
        _compress_counts(totals[:, np.searchsorted(keys, counts[0])])
        for counts in partial_counts
    ]
    return pa.table({"sender": senders, "counts": payloads})


def _sum_counts_by_key(partial_counts: list[np.ndarray]) -> np.ndarray:
    counts = np.hstack(partial_counts)
    keys, key_indices = np.unique(counts[0], return_inverse=True)
    return np.stack(
        [keys, *(np.bincount(key_indices, row).astype(np.int64) for row in counts[1:])]
    )


def _decode_messages(messages: pa.Table) -> list[np.ndarray]:
    return list(map(_decompress_counts, messages["counts"].to_pylist()))


def _compress_counts(counts: np.ndarray) -> bytes:
    """Delta-encode the sorted keys, byte-shuffle the count matrix and compress it with zstd."""
    delta_encoded = np.vstack([np.diff(counts[0], prepend=0), counts[1:]]).reshape(
        -1, 1
    )
    return zstandard.compress(delta_encoded.view(np.uint8).T.tobytes(), 1)


def _decompress_counts(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    counts = byte_planes.T.copy().view(np.int64).reshape(3, -1)
    counts[0] = np.cumsum(counts[0])
    return counts
