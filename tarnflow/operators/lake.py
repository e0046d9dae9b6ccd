"""Audit data lakes from their object listings, without reading any files."""

import re
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_extract,
    row_number,
    sequence,
    struct,
    when,
)

from tarnflow.functions.object_names import (
    is_hidden,
    parent_folder,
    partition_value,
    slash_count,
)
from tarnflow.layout import COMMIT_LOG, DETAIL_PREFIX, RAW_PREFIX, STATISTICS_PREFIX
from tarnflow.operators.joins import null_safe_join
from tarnflow.operators.running import assign_range_bucket, with_running_aggregates

SMALL_FILE_BYTES = 64 * 2**20

_PARTITION_DIR_PATTERN = (
    rf"\A{re.escape(DETAIL_PREFIX)}city=([^/]++)/year_month=([^/]++)/\z"
)


def is_data_file(prefix: str) -> Column:
    """Return whether an object is a non-empty, non-hidden Parquet file under `prefix`."""
    name = col("object_name")
    is_visible_parquet = (
        name.startswith(prefix) & name.endswith(".parquet") & ~is_hidden(name)
    )
    return is_visible_parquet & (col("size_bytes") > 0)


def is_commit(prefix: str) -> Column:
    """Return whether an object is a commit file in the log of the Delta table at `prefix`."""
    name = col("object_name")
    return name.startswith(prefix + COMMIT_LOG) & name.endswith(".json")


def audit_outputs(objects: DataFrame) -> DataFrame:
    """Check whether the customer job produced usable output in each bucket.

    `status` is `no_objects`, `no_data` (only marker and other non-data files), `no_statistics`,
    `stale_statistics` (older than the detail table) or `ok`.
    """
    is_detail = is_data_file(DETAIL_PREFIX)
    is_statistics = is_data_file(STATISTICS_PREFIX)
    object_count = count_if(col("object_name").startswith(DETAIL_PREFIX))
    detail_file_count = count_if(is_detail)
    statistics_file_count = count_if(is_statistics)

    def get_last_modified(condition: Column) -> Column:
        return F.max(when(condition, col("last_modified")))

    status = (
        when(object_count == 0, "no_objects")
        .when(detail_file_count == 0, "no_data")
        .when(statistics_file_count == 0, "no_statistics")
        .when(
            get_last_modified(is_statistics) < get_last_modified(is_detail),
            "stale_statistics",
        )
        .otherwise("ok")
    )
    return objects.groupBy("bucket_name").agg(
        object_count.alias("object_count"),
        detail_file_count.alias("detail_files"),
        statistics_file_count.alias("statistics_files"),
        status.alias("status"),
    )


def summarise_prefix_usage(objects: DataFrame) -> DataFrame:
    """Roll up object count, total bytes and last modified time for every prefix, at any depth.

    Objects are pre-aggregated by folder, so only folder rows are exploded into ancestor prefixes.
    """
    folder = col("folder")
    depth = col("depth")
    folder_stats = objects.groupBy(
        "bucket_name", parent_folder(col("object_name")).alias("folder")
    ).agg(
        count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    )
    ancestor = concat(
        call_function("substring_index", folder, lit("/"), depth), lit("/")
    )
    return (
        folder_stats.withColumn("depth", explode(sequence(lit(0), slash_count(folder))))
        .groupBy(
            "bucket_name",
            when(depth > 0, ancestor).otherwise("").alias("prefix"),
            depth,
        )
        .agg(
            F.sum("object_count").alias("object_count"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def check_partition_health(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count files and bytes per detail partition; multiple small files set `needs_compaction`."""
    name = col("object_name")
    folder = col("folder")
    metric_cols = ("file_count", "total_bytes", "small_files")
    folder_stats = (
        objects.filter(
            name.startswith(DETAIL_PREFIX)
            & name.endswith(".parquet")
            & ~is_hidden(name)
        )
        .groupBy("bucket_name", parent_folder(name).alias("folder"))
        .agg(
            count("*"),
            F.sum("size_bytes"),
            count_if(col("size_bytes") < small_file_bytes),
        )
        .toDF("bucket_name", "folder", *metric_cols)
    )
    # Folders that escape the same city differently belong to the same partition.
    return (
        folder_stats.filter(folder.rlike(_PARTITION_DIR_PATTERN))
        .groupBy(
            "bucket_name",
            partition_value(regexp_extract(folder, _PARTITION_DIR_PATTERN, 1)).alias(
                "city"
            ),
            regexp_extract(folder, _PARTITION_DIR_PATTERN, 2).alias("year_month"),
        )
        .agg(*(F.sum(metric).alias(metric) for metric in metric_cols))
        .withColumn("needs_compaction", col("small_files") >= 2)
    )


def compute_reclaimable_space(objects: DataFrame) -> DataFrame:
    """Count data files and bytes per bucket, table and `file_state`, for full-overwrite tables.

    Each run writes its data files and then commits. Files written between the last two commits are
    therefore `live`, earlier ones are `superseded`, and later ones are `uncommitted`: their run
    failed or is still in progress. If a table has no commits, all its files are uncommitted.
    """
    table_keys = ["bucket_name", "table_prefix"]
    last_modified = col("last_modified")

    def filter_table_objects(predicate: Callable[[str], Column]) -> DataFrame:
        prefixes = (
            when(predicate(prefix), prefix)
            for prefix in (DETAIL_PREFIX, STATISTICS_PREFIX)
        )
        return objects.withColumn("table_prefix", coalesce(*prefixes)).dropna(
            subset=table_keys
        )

    # Spark applies this limit within each task, before the window's shuffle.
    commit_rank = row_number().over(
        Window.partitionBy(*table_keys).orderBy(last_modified.desc())
    )
    latest_commits = (
        filter_table_objects(is_commit)
        .withColumn("place", commit_rank)
        .filter(col("place") <= 2)
    )
    commit_times = latest_commits.groupBy(*table_keys).agg(
        F.max(last_modified).alias("last_commit"),
        when(count("*") > 1, F.min(last_modified)).alias("prior_commit"),
    )
    file_state = (
        when(last_modified <= col("prior_commit"), "superseded")
        .when(last_modified <= col("last_commit"), "live")
        .otherwise("uncommitted")
    )
    return (
        null_safe_join(
            filter_table_objects(is_data_file), commit_times, table_keys, "left"
        )
        .groupBy(*table_keys, file_state.alias("file_state"))
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find duplicate objects in each bucket by `etag` and size, and report the wasted bytes."""
    object_count = count("*")
    size = col("size_bytes")
    return (
        objects.filter(col("etag").isNotNull() & (size > 0))
        .groupBy("bucket_name", "etag", size)
        .agg(
            F.min(struct("last_modified", "object_name")).object_name.alias(
                "first_object"
            ),
            object_count.alias("object_count"),
            ((object_count - 1) * size).alias("wasted_bytes"),
        )
        .filter(col("object_count") > 1)
    )


def extract_refresh_events(objects: DataFrame) -> DataFrame:
    """Return raw CSV arrivals and detail table commits, distinguished by `is_commit`."""
    name = col("object_name")
    is_raw_csv = name.startswith(RAW_PREFIX) & name.endswith(".csv")
    return objects.filter(is_raw_csv | is_commit(DETAIL_PREFIX)).select(
        "bucket_name", name, "last_modified", (~is_raw_csv).alias("is_commit")
    )


def with_next_commit(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add `committed_at`: the bucket's first commit at or after each event, within `max_delay`."""
    event_time = col("last_modified")
    agg_inputs = {"commit": when(col("is_commit"), event_time)}
    # In descending time order, the running minimum of commit times is the next commit.
    sort_cols = [event_time.desc(), desc("is_commit")]
    range_bucket = -assign_range_bucket(
        events, ["last_modified", "is_commit", "object_name"]
    )
    running_min = with_running_aggregates(
        events, agg_inputs, F.min, ["bucket_name"], range_bucket, sort_cols
    )
    next_commit = col("commit_before")
    committed_at = when(next_commit <= event_time + lit(max_delay), next_commit)
    return running_min.select(*events.columns, committed_at.alias("committed_at"))
