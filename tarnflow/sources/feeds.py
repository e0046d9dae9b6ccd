"""Raw feeds of the customer data lake, each stored in a data directory as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarnflow.storage import files

_BYTES_PER_SHARD = 256 * 2**20


@dataclass(frozen=True)
class Feed:
    """A Parquet file or directory with an explicit schema, so reads skip schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the feed's path under `data_dir`."""
        return files.child_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def shard_count(self, spark: SparkSession, data_dir: str) -> int:
        """Return the number of shards needed for the feed, at up to 256 MiB each."""
        return 1 + files.size(spark, self.path(data_dir)) // _BYTES_PER_SHARD

    def task_count(self, spark: SparkSession, data_dir: str) -> int:
        """Return the larger of `shard_count` and Spark's default parallelism."""
        return max(
            self.shard_count(spark, data_dir), spark.sparkContext.defaultParallelism
        )


_CUSTOMER_VALUES = "name string, age int, city string, salary bigint"

# A single full customer export.
EXTRACT = Feed("customer_extract", f"id bigint, {_CUSTOMER_VALUES}")
# A later export version that drops `name` and adds `tier` and `joined_on`.
EXTRACT_V2 = Feed(
    "customer_extract_v2",
    "id bigint, age int, city string, salary bigint, tier string, joined_on date",
)
# Daily full exports.
SNAPSHOTS = Feed(
    "customer_snapshots",
    f"row_id bigint, id bigint, {_CUSTOMER_VALUES}, extract_date date, landed_at timestamp_ntz",
)
# CDC events (inserts, updates and deletes), delivered at least once and possibly out of order.
CHANGES = Feed(
    "customer_changes",
    f"change_id bigint, id bigint, op string, {_CUSTOMER_VALUES},"
    " changed_at timestamp_ntz, received_at timestamp_ntz",
)
# Raw lines from landed CSV files that share the same header.
LINES = Feed("customer_lines", "line_id bigint, object_name string, line string")
# Complete CSV files uploaded by branches, each with its own header.
UPLOADS = Feed(
    "customer_uploads",
    "upload_id bigint, object_name string, uploaded_at timestamp_ntz, source_bytes bigint,"
    " body string",
)
# Customer activity by category.
CATEGORY_RECORDS = Feed(
    "category_records",
    "record_id bigint, category string, customer_id bigint, created_at timestamp_ntz,"
    " landed_at timestamp_ntz, note string",
)
# A recursive listing of the object store.
LAKE_OBJECTS = Feed(
    "lake_objects",
    "object_name string, bucket_name string, size_bytes bigint, last_modified timestamp_ntz,"
    " etag string",
)
# Lookup table of canonical city names and their provinces.
CITIES = Feed("cities", "city string, province string")
# User-defined banding rules; a null upper bound marks the catch-all band.
BAND_RULES = Feed(
    "band_rules",
    "rule_id bigint, scheme string, applies_to string, upper_bound bigint, band string",
)
