"""Test that salted buckets give exact totals at any aggregation depth and distribute hot keys."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from tarnflow.llm.corpus_counts import MESSAGE_SCHEMA, SaltedBuckets, merge_responses
from tarnflow.llm.cross_entropy import cross_entropy_difference
from tests.llm.samples import documents, prose
from tests.support import assert_rows_close

EVERYWHERE = 2**62 + 1


def own_counts(block):
    rng = np.random.default_rng(block)
    keys = np.unique(np.r_[EVERYWHERE, EVERYWHERE + rng.integers(0, 300, block % 50)])
    return np.vstack([keys, rng.integers(0, 2**40, (2, len(keys)))])


@pytest.mark.parametrize(("max_fan_out", "levels"), [(27, 1), (6, 2), (3, 3)])
def test_each_block_receives_global_totals_for_its_keys(spark, max_fan_out, levels):
    buckets = SaltedBuckets.at_least(27, max_fan_out)
    blocks = list(map(own_counts, range(60)))
    messages = pa.Table.from_batches(
        buckets.messages(*block) for block in enumerate(blocks)
    )
    responses = buckets.answers(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    ).toArrow()

    all_counts = np.hstack(blocks)
    assert buckets.levels == levels
    for block, (keys, *_) in enumerate(blocks):
        totals = [
            [key, *all_counts[1:, all_counts[0] == key].sum(axis=1)] for key in keys
        ]
        assert (
            merge_responses(responses.filter(pc.field("sender") == block)).T.tolist()
            == totals
        )


def test_hot_key_messages_per_bucket_stay_near_fan_out():
    buckets = SaltedBuckets.at_least(4096, 16)
    counts = np.array([[EVERYWHERE], [1], [1]])
    messages = (buckets.messages(task_id << 32, counts) for task_id in range(4096))
    assert (
        max(Counter(message["bucket"][0].as_py() for message in messages).values())
        < 3 * 16
    )


def test_scores_are_independent_of_aggregation_depth(spark):
    docs_df = documents(spark, [None, *map(prose, range(60))])
    in_target = col("doc_id") % 3 == 0
    single_level_df, multi_level_df = (
        cross_entropy_difference(
            docs_df, in_target, block_bytes=2000, max_fan_out=fan_out
        )
        for fan_out in (1024, 2)
    )
    assert_rows_close(multi_level_df, single_level_df.collect())
