"""Running aggregates over groups of any size."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc_nulls_last,
    first,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
)

_MIN_RANGE_BUCKETS = 2**8
_MAX_RANGE_BUCKETS = 2**15
_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 16


def assign_range_bucket(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a bucket id, non-decreasing in `order_by`, that splits `df` into similar-sized ranges.

    Boundaries come from a bounded sample of the sort keys, so dense and sparse key ranges get
    equally balanced buckets. They only affect how work is distributed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(
        max(num_partitions * _BUCKETS_PER_TASK, _MIN_RANGE_BUCKETS), _MAX_RANGE_BUCKETS
    )
    sample_size = buckets * _SAMPLES_PER_BUCKET
    sample = df.select(*order_by).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    sorted_keys = sort_array(collect_list(struct(*order_by)))
    split_points = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_BUCKET == 0
    )
    # Collect the boundaries as strings to avoid time zone conversion.
    encoded = sample.agg(
        *(split_points[name].cast("array<string>") for name in order_by)
    ).first()
    # Keep one constant array per column, as Spark would otherwise zip them again for every row.
    bounds = [
        from_json(lit(json.dumps(values)), "array<string>").cast(f"array<{dtype}>")
        for values, (_, dtype) in zip(encoded, sample.dtypes)
    ]
    num_bounds = len(encoded[0])

    def binary_search_step(bucket: Column, stride: Column) -> Column:
        probe = bucket + stride
        key = struct(
            *(get(arr, probe - 1).alias(name) for arr, name in zip(bounds, order_by))
        )
        return when(
            (probe <= num_bounds) & (key <= struct(*order_by)), probe
        ).otherwise(bucket)

    strides = [2**power for power in reversed(range(max(num_bounds.bit_length(), 1)))]
    return aggregate(lit(strides), lit(0), binary_search_step)


def with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Aggregate each value over the preceding rows of its group and over the whole group.

    A value named `x` adds the columns `x_before` (null on a group's first row) and `x_total`.
    `agg_func` must be able to merge its own partial results, as `sum`, `min` and `max` do.

    A plain window would send a whole group to one task. Instead, groups are bucketed by
    `slice_by`, which must be non-decreasing in `order_by`. A small window runs over the bucket
    totals, and its result is prepended to each bucket as a seed row.
    """
    temp_cols = {name: f"_{name}" for name in values}
    bucketed = df.withColumns(
        {"_slice": slice_by, **{temp_cols[n]: v for n, v in values.items()}}
    )

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        bucketed.groupBy(*keys, "_slice")
        .agg(*(agg_func(temp_col).alias(temp_col) for temp_col in temp_cols.values()))
        .select(
            *keys,
            "_slice",
            lit(True).alias("_opener"),
            *(agg_func(v).over(preceding_buckets).alias(v) for v in temp_cols.values()),
            *(
                agg_func(v).over(all_buckets).alias(f"{n}_total")
                for n, v in temp_cols.items()
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc_nulls_last("_opener"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_cols = {}
    for name, temp_col in temp_cols.items():
        output_cols[f"{name}_before"] = agg_func(temp_col).over(preceding_rows)
        output_cols[f"{name}_total"] = first(f"{name}_total").over(preceding_rows)
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(output_cols)
        .filter(col("_opener").isNull())
        .select(*df.columns, *output_cols)
    )
