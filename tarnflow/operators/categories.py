"""Customer activity per category: daily trends and counts by point-in-time age and salary band."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    ifnull,
    lag,
    lit,
    struct,
    to_date,
    unix_date,
)

from tarnflow.operators.enrich import with_bands
from tarnflow.operators.joins import join_lookup, null_safe_join
from tarnflow.operators.snapshots import daily_customers

UNMATCHED = "Unmatched"
_WEEK_DAYS = 7


def trailing_week_window() -> WindowSpec:
    """Return a rolling 7-day window per category, for a table with one row per category and day."""
    category_window = Window.partitionBy("category").orderBy(unix_date("created_on"))
    return category_window.rangeBetween(1 - _WEEK_DAYS, Window.currentRow)


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-null `created_at` and add its date as `created_on`."""
    dated_records = records.filter(col("created_at").isNotNull())
    return dated_records.withColumn("created_on", to_date("created_at"))


def compute_daily_trend(records: DataFrame) -> DataFrame:
    """Compute daily `record_count`, `day_share`, `day_rank` and rolling `week_count` per category.

    The number of categories per day is unbounded, so ranks are computed over distinct counts
    instead. For n records there are fewer than sqrt(2n) distinct counts.
    """
    record_count = col("record_count")
    tie_count = col("tied")
    by_day = filter_dated_records(records).groupBy("category", "created_on")
    daily_counts = by_day.agg(count("*").alias("record_count"))
    day_window = Window.partitionBy("created_on")
    daily_ranks = (
        daily_counts.groupBy("created_on", record_count)
        .agg(count("*").alias("tied"))
        .select(
            "created_on",
            record_count,
            (record_count / F.sum(record_count * tie_count).over(day_window)).alias(
                "day_share"
            ),
            (
                F.sum(tie_count).over(day_window.orderBy(record_count.desc()))
                - tie_count
                + 1
            )
            .cast("int")
            .alias("day_rank"),
        )
    )
    rolling_counts = daily_counts.withColumn(
        "week_count", F.sum(record_count).over(trailing_week_window())
    )
    return null_safe_join(
        rolling_counts, daily_ranks, ["created_on", "record_count"]
    ).select(
        "category", "created_on", record_count, "day_share", "day_rank", "week_count"
    )


def with_point_in_time_bands(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the bands from the customer's latest snapshot as of each record's `created_on`.

    Both bands are `Unmatched` if there is no such snapshot. Each customer's band changes are
    collected into one array, with at most one entry per day, so the join never fans out.
    """
    band_cols = ("age_category", "salary_category")
    bands = struct(*band_cols)
    previous_bands = lag(bands).over(Window.partitionBy("id").orderBy("extract_date"))
    band_history = (
        with_bands(daily_customers(snapshots, ["age", "salary"]))
        .withColumn("changed", ~bands.eqNullSafe(previous_bands))
        .filter("changed")
        .groupBy("id")
        .agg(collect_list(struct("extract_date", *band_cols)).alias("_timeline"))
        .withColumnRenamed("id", "customer_id")
    )
    history_to_date = F.filter(
        "_timeline", lambda entry: entry.extract_date <= col("created_on")
    )
    return (
        join_lookup(records, band_history, ["customer_id"])
        .withColumn("_then", array_max(history_to_date))
        .withColumns(
            {name: ifnull(col("_then")[name], lit(UNMATCHED)) for name in band_cols}
        )
        .drop("_timeline", "_then")
    )


def count_by_band(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count records and distinct customers by category and point-in-time age and salary band."""
    activity = records.select(
        "category", "customer_id", to_date("created_at").alias("created_on")
    )
    return (
        with_point_in_time_bands(activity, snapshots)
        .groupBy("category", "age_category", "salary_category")
        .agg(
            count("*").alias("record_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
