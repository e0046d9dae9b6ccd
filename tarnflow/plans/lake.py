"""Audit every data lake in an object store using its object listing."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.lake import (
    SMALL_FILE_BYTES,
    audit_outputs,
    find_duplicate_objects,
    check_partition_health,
    summarise_prefix_usage,
    compute_reclaimable_space,
)
from tarnflow.sources.feeds import LAKE_OBJECTS


def lake_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lakes with no detail output, only non-data files, or missing or stale statistics."""
    return audit_outputs(LAKE_OBJECTS.read(spark, data_dir))


LAKE_OUTPUT_AUDIT_SQL = """
WITH marked AS (
    SELECT *, starts_with(object_name, 'processed/customers_processed/') AS in_detail,
        starts_with(object_name, 'processed/city_statistics/') AS in_statistics,
        size_bytes > 0 AND ends_with(object_name, '.parquet')
            AND NOT regexp_matches(object_name, '(^|/)[_.]') AS is_data
    FROM lake_objects)
SELECT bucket_name, count(*) FILTER (in_detail) AS object_count,
    count(*) FILTER (in_detail AND is_data) AS detail_files,
    count(*) FILTER (in_statistics AND is_data) AS statistics_files,
    CASE WHEN object_count = 0 THEN 'no_objects' WHEN detail_files = 0 THEN 'no_data'
        WHEN statistics_files = 0 THEN 'no_statistics'
        WHEN max(last_modified) FILTER (in_statistics AND is_data)
            < max(last_modified) FILTER (in_detail AND is_data) THEN 'stale_statistics'
        ELSE 'ok' END AS status
FROM marked GROUP BY 1
"""


def lake_prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the object count and total bytes under each prefix in the store."""
    return summarise_prefix_usage(LAKE_OBJECTS.read(spark, data_dir))


LAKE_PREFIX_USAGE_SQL = """
SELECT bucket_name, array_to_string(parts[:depth] || [''], '/') AS prefix, depth::INT AS depth,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
    max(last_modified) AS last_modified
FROM (SELECT *, unnest(range(len(parts))) AS depth
    FROM (SELECT *, string_split(object_name, '/') AS parts FROM lake_objects))
GROUP BY 1, 2, 3
"""


def lake_partition_health(
    spark: SparkSession, data_dir: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Flag detail table partitions that need compaction."""
    return check_partition_health(LAKE_OBJECTS.read(spark, data_dir), small_bytes)


LAKE_PARTITION_HEALTH_SQL = """
WITH named AS (
    SELECT *, unnest(regexp_extract(object_name,
        '^processed/customers_processed/city=([^/]+)/year_month=([^/]+)/[^/_.][^/]*[.]parquet$',
        ['folder', 'year_month']))
    FROM lake_objects)
SELECT bucket_name,
    CASE WHEN folder <> '__HIVE_DEFAULT_PARTITION__' THEN array_to_string(
        [if(length(piece) = 3, chr(('0x' || piece[2:])::INT), piece)
            FOR piece IN regexp_extract_all(folder, '(?s)%[0-7][0-9A-Fa-f]|.')], '') END AS city,
    year_month, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 67108864) AS small_files, small_files >= 2 AS needs_compaction
FROM named WHERE folder <> '' GROUP BY 1, 2, 3
"""


def lake_reclaimable_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's storage usage into live, superseded and uncommitted files."""
    return compute_reclaimable_space(LAKE_OBJECTS.read(spark, data_dir))


LAKE_RECLAIMABLE_SPACE_SQL = """
WITH placed AS (
    SELECT *, regexp_extract(object_name, '^processed/(customers_processed|city_statistics)/')
            AS table_prefix,
        count(*) FILTER (
            starts_with(object_name, table_prefix || '_delta_log/') AND object_name LIKE '%.json'
        ) OVER (PARTITION BY bucket_name, table_prefix ORDER BY last_modified DESC) AS commits_since
    FROM lake_objects)
SELECT bucket_name, table_prefix,
    ['uncommitted', 'live', 'superseded'][least(commits_since, 2) + 1] AS file_state,
    count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM placed
WHERE table_prefix <> '' AND size_bytes > 0 AND ends_with(object_name, '.parquet')
    AND NOT regexp_matches(object_name, '/[_.]')
GROUP BY ALL
"""


def lake_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with duplicate content in each bucket, such as a file uploaded twice."""
    return find_duplicate_objects(LAKE_OBJECTS.read(spark, data_dir))


LAKE_DUPLICATE_OBJECTS_SQL = """
SELECT bucket_name, etag, size_bytes,
    first(object_name ORDER BY last_modified, object_name) AS first_object,
    count(*) AS object_count, (object_count - 1) * size_bytes AS wasted_bytes
FROM lake_objects WHERE etag IS NOT NULL AND size_bytes > 0 GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
