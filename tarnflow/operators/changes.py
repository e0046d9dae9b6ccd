"""Apply a CDC feed of inserts, updates and deletes that may be duplicated or out of order.

A customer's changes are ordered by `changed_at`, then `change_id`. A versioned table stores these
columns, plus a tombstone for each deleted customer, so stale late-arriving changes can be detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    ifnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tarnflow.functions.bands import SALARY_BANDS
from tarnflow.operators.latest import get_latest_rows
from tarnflow.operators.running import assign_range_bucket, with_running_aggregates
from tarnflow.operators.snapshots import CUSTOMER_VALUES

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether a change is a delete. Any other `op` is a full-row upsert."""
    return col("op") == "delete"


def get_latest_changes(
    changes: DataFrame, values: Sequence[str] = CUSTOMER_VALUES
) -> DataFrame:
    """Return each customer's latest change as a versioned row: values, ordering and `deleted`."""
    versions = changes.select(
        "id", *values, *CHANGE_ORDER, is_delete().alias("deleted")
    )
    return get_latest_rows(versions, ["id"], CHANGE_ORDER)


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a delete."""
    return get_latest_changes(changes, values=()).filter("deleted").select("id")


def to_versioned_rows(customers: DataFrame) -> DataFrame:
    """Convert a full snapshot to versioned rows that any change supersedes."""
    return customers.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
    )


def merge_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per id) into `stored`, keeping each updated id's latest version.

    Unmatched rows pass through, including duplicates and null ids. `stored` is scanned once.
    An update always replaces snapshot rows, however many share its id, so the anti join drops
    them. The window then deduplicates only CDC rows, of which there are at most two per id.
    """
    is_snapshot_row = col("change_id").isNull()
    updated_ids = updates.select(col("id").alias("_updated"))
    retained = stored.join(
        updated_ids, (col("id") == col("_updated")) & is_snapshot_row, "anti"
    )
    dedup_window = Window.partitionBy("id", "_task").orderBy(*map(desc, CHANGE_ORDER))
    return (
        retained.unionByName(updates)
        .withColumn("_task", when(is_snapshot_row, spark_partition_id()))
        .withColumn("_stays", is_snapshot_row | (row_number().over(dedup_window) == 1))
        .filter("_stays")
        .drop("_task", "_stays")
    )


def get_superseded_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows that `merge_versions` drops from either input.

    These are the older rows of each pair matched on id. `updates` must have one row per id.
    """
    version = struct(*CHANGE_ORDER, *updates.drop("id", *CHANGE_ORDER).columns)
    incoming = updates.select("id", version.alias("update"))
    matched = stored.select("id", version.alias("stored")).join(incoming, "id")
    return matched.select("id", least("stored", "update").alias("older")).select(
        "id", "older.*"
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per customer version, valid in [valid_from, valid_to).

    Timestamp ties are broken by the highest `change_id`. A delete closes the current version, and
    a no-op change does not open a new one.

    To limit skew, no window spans all of a customer's changes. Versions are first built within
    each time bucket. Only the first and last of each bucket, which may cross a bucket boundary,
    are then compared across the customer's buckets.
    """
    state = when(~is_delete(), struct(*CUSTOMER_VALUES))
    events = changes.select(
        "id", col("changed_at").alias("valid_from"), "change_id", state.alias("state")
    )
    deduplicated = get_latest_rows(events, ["id", "valid_from"], ["change_id"])
    bucketed = deduplicated.withColumn(
        "slice", assign_range_bucket(events, ["valid_from"])
    )
    versions = _merge_versions_across_slices(_build_versions_within_slices(bucketed))
    return versions.filter(col("state").isNotNull()).select(
        "id",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "state.*",
    )


def get_salary_band_events(changes: DataFrame) -> DataFrame:
    """Return each change's ordering columns and resulting salary `band` (null for a delete)."""
    band = when(~is_delete(), SALARY_BANDS.label("salary"))
    return changes.select("id", "received_at", *CHANGE_ORDER, band.alias("band"))


def band_alerts(current_state: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the new events that move a customer from one salary band to another.

    Both inputs come from `get_salary_band_events`; `current_state` holds each customer's latest
    event so far. New events are processed by `received_at`, then `change_id`, and are ignored
    unless newer than all of the customer's preceding events.
    """
    events = new_events.distinct().unionByName(
        current_state.drop("received_at"), allowMissingColumns=True
    )
    agg_inputs = {"newest": struct(*CHANGE_ORDER, "band")}
    # State rows have a null `received_at` here, so they sort before all new events.
    arrival_order = ["received_at", "change_id"]
    running_max = with_running_aggregates(
        events,
        agg_inputs,
        F.max,
        ["id"],
        assign_range_bucket(new_events, arrival_order),
        arrival_order,
    )
    previous = col("newest_before")
    is_newer = struct(*CHANGE_ORDER) > previous.dropFields("band")
    return running_max.filter(is_newer & (col("band") != previous.band)).select(
        "change_id",
        "id",
        "changed_at",
        previous.band.alias("from_category"),
        col("band").alias("to_category"),
    )


def _build_versions_within_slices(events: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states and add `valid_to`, null for a bucket's last version."""
    bucket_window = Window.partitionBy("id", "slice").orderBy("valid_from")
    is_first = row_number().over(bucket_window) == 1
    state_changed = ~col("state").eqNullSafe(lag("state").over(bucket_window))
    return (
        events.withColumns(
            {"opens_slice": is_first, "starts": is_first | state_changed}
        )
        .filter("starts")
        .withColumn("valid_to", lead("valid_from").over(bucket_window))
    )


def _merge_versions_across_slices(versions: DataFrame) -> DataFrame:
    """Merge identical versions at bucket boundaries and close each bucket's last version."""
    is_interior = ~col("opens_slice") & col("valid_to").isNotNull()
    merge_window = Window.partitionBy("id", "inner_slice").orderBy("valid_from")
    same_state = col("state").eqNullSafe(lag("state").over(merge_window))
    version_start = when(~col("continues"), col("valid_from"))
    return (
        versions.withColumn("inner_slice", when(is_interior, col("slice")))
        .withColumn("continues", col("opens_slice") & same_state)
        .select(
            "id",
            "state",
            F.max(version_start).over(merge_window).alias("valid_from"),
            ifnull("valid_to", lead("valid_from").over(merge_window)).alias("valid_to"),
            lead("continues", default=False).over(merge_window).alias("is_continued"),
        )
        .filter(~col("is_continued"))
    )
