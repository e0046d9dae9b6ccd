"""Filter and deduplicate daily full exports, and compare consecutive periods.

Windows here run over one row per day or month, so the number of periods bounds their size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    ifnull,
    inline,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from tarnflow.operators.enrich import with_export_month, with_salary_band
from tarnflow.operators.latest import get_latest_rows

CUSTOMER_VALUES = ("name", "age", "city", "salary")
LANDING_ORDER = ("landed_at", "row_id")
ABSENT = "Absent"

# A partition is skewed if it exceeds this multiple of the mean size plus a small row allowance.
_CROWDED_FACTOR = 1.1
_NEGLIGIBLE_ROWS = 10_000


def list_export_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct export dates in ascending order."""
    return sorted(
        day for (day,) in snapshots.select("extract_date").distinct().collect()
    )


def filter_by_export_dates(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given export dates. The predicate is pushed down to the scan."""
    return snapshots.filter(col("extract_date").isin(list(days)))


def daily_customers(
    snapshots: DataFrame, values: Sequence[str] = CUSTOMER_VALUES
) -> DataFrame:
    """Deduplicate to the most recently landed row per non-null id and `extract_date`."""
    keys = ["id", "extract_date"]
    valid_rows = snapshots.filter(col("id").isNotNull()).select(
        *keys, *LANDING_ORDER, *values
    )
    return get_latest_rows(valid_rows, keys, LANDING_ORDER).select(*keys, *values)


def diff_exports(
    snapshots: DataFrame, values: Sequence[str] = CUSTOMER_VALUES
) -> DataFrame:
    """Return the customers `added`, `removed` or `changed` in each export since the previous one.

    Rows hold their new values, or their last values if removed. `changed_columns` lists the
    columns that differ. Ids and dates are scanned eagerly. A single shuffle by id then serves both
    the daily deduplication and the comparison between days.
    """
    days, is_skewed = _get_dates_and_skew_condition(snapshots)
    daily = daily_customers(_repartition_by_id(snapshots, values, is_skewed), values)
    states = daily.select("id", "extract_date", struct(*values).alias("state"))
    before = col("before")
    after = col("after")
    changed_cols = (
        when(~before[name].eqNullSafe(after[name]), name) for name in values
    )
    change_type = when(before.isNull(), "added").when(after.isNull(), "removed")
    return (
        _build_state_transitions(states, "extract_date", days)
        .filter(~before.eqNullSafe(after))
        .select(
            "extract_date",
            "id",
            change_type.otherwise("changed").alias("change_type"),
            when(change_type.isNull(), concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            *(coalesce(after, before)[name].alias(name) for name in values),
        )
    )


def count_band_transitions(snapshots: DataFrame) -> DataFrame:
    """Count customers by month, previous month's salary band and current salary band.

    The band comes from the customer's latest row in the month, or is `Absent` if there is none.
    """
    keys = ["id", "year_month"]
    order_by = ["extract_date", *LANDING_ORDER]
    banded = with_salary_band(
        with_export_month(snapshots.filter(col("id").isNotNull()))
    )
    states = banded.select(*keys, *order_by, col("salary_category").alias("state"))
    transitions = _build_state_transitions(
        get_latest_rows(states, keys, order_by).drop(*order_by), "year_month", banded
    ).groupBy(
        "year_month",
        ifnull("before", lit(ABSENT)).alias("from_category"),
        ifnull("after", lit(ABSENT)).alias("to_category"),
    )
    return transitions.agg(count("*").alias("customer_count"))


def _get_dates_and_skew_condition(
    snapshots: DataFrame,
) -> tuple[DataFrame, Column | None]:
    """Return the export dates and a predicate for rows whose id hashes to a skewed partition.

    The predicate is None if there is no skew. Both come from a single scan that collects a row
    count per date and per shuffle partition.
    """
    spark = snapshots.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_id = when(col("id").isNotNull(), pmod(F.hash("id"), lit(num_partitions)))
    assignments = snapshots.select("extract_date", partition_id.alias("task"))
    groups = assignments.groupingSets(
        [["extract_date"], ["task"]], "extract_date", "task"
    )
    counts = groups.count().toArrow()
    days = counts.select(["extract_date"]).drop_null()
    sizes = counts.select(["task", "count"]).drop_null().to_pylist()
    limit = (
        _CROWDED_FACTOR * sum(row["count"] for row in sizes) / num_partitions
        + _NEGLIGIBLE_ROWS
    )
    skewed_partitions = [row["task"] for row in sizes if row["count"] > limit]
    return (
        spark.createDataFrame(days, assignments.select("extract_date").schema).coalesce(
            1
        ),
        partition_id.isin(skewed_partitions) if skewed_partitions else None,
    )


def _repartition_by_id(
    snapshots: DataFrame, values: Sequence[str], is_skewed: Column | None
) -> DataFrame:
    """Repartition by id, first deduplicating the rows that match `is_skewed` by id and date.

    This costs an extra scan, but avoids sending all duplicates of a hot key to one task.
    """
    keys = ["id", "extract_date"]
    df = snapshots.select(*keys, *LANDING_ORDER, *values)
    if is_skewed is not None:
        df = df.filter(~is_skewed).union(
            get_latest_rows(df.filter(is_skewed), keys, LANDING_ORDER)
        )
    return df.repartition("id")


def _build_state_transitions(
    states: DataFrame, period: str, source: DataFrame
) -> DataFrame:
    """Return each id's `state` `before` and `after` the transition into each period in `source`.

    `states` has one row per id and period. Either side is null where the id is absent. Each row
    emits the transition into its own period, and into the next period if the id is missing there.
    """
    period_window = Window.orderBy(period)
    calendar = (
        source.select(period)
        .distinct()
        .select(
            period,
            lag(period).over(period_window).alias("previous"),
            lead(period).over(period_window).alias("next"),
        )
    )
    id_window = Window.partitionBy("id").orderBy(period)
    in_previous_period = lag(period).over(id_window) == col("previous")
    # Safe to broadcast: the calendar has at most one small row per day, for any customer count.
    joined = states.join(broadcast(calendar), period).withColumns(
        {
            "earlier": when(in_previous_period, lag("state").over(id_window)),
            "leaves": ~lead(period).over(id_window).eqNullSafe(col("next")),
        }
    )

    def make_transition(
        to_period: str, before: Column, after: Column, condition: Column
    ) -> Column:
        fields = {
            period: col(to_period),
            "before": before,
            "after": after,
            "happens": condition,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    entry = make_transition(
        period, col("earlier"), col("state"), col("previous").isNotNull()
    )
    removal = make_transition("next", col("state"), lit(None), col("leaves"))
    transitions = joined.select("id", inline(array(entry, removal)))
    return transitions.filter("happens").drop("happens")
