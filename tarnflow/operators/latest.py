"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, which must have no ties between distinct rows.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *value_cols)).alias("_last"))
    return latest.select(*keys, "_last.*").select(*df.columns)
