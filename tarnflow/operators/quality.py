"""Data quality checks for feeds: validation rules, daily volume, distribution drift and delays.

Each check first aggregates to one row per day or band, so its windows are bounded in size.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    ifnull,
    inline,
    lag,
    last_day,
    lead,
    lit,
    ln,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    zip_with,
)

from tarnflow.functions.bands import AGE_BANDS, SALARY_BANDS, UNKNOWN, Bands

VALID_AGE_RANGE = (0, 120)
VALID_SALARY_RANGE = (1, 1_000_000)
# Delays in seconds. A row is early if the source clock is ahead of the data lake's (clock skew).
DELAY_BANDS = Bands(
    limits=(0, 60, 3600, 86400, 7 * 86400),
    labels=(
        "early",
        "under_a_minute",
        "under_an_hour",
        "under_a_day",
        "under_a_week",
        "later",
    ),
)


def check_rules(
    snapshots: DataFrame, cities: DataFrame, max_failure_rate: float = 0.2
) -> DataFrame:
    """Report `checked_rows`, `failed_rows` and `passed` for each day and validation rule.

    The rules are `id_present`, `id_unique` (within the day), `age_valid`, `salary_valid` and
    `city_known`. A null age, salary or city fails its rule.
    """
    row_rules = {
        "id_present": col("id").isNotNull(),
        "age_valid": col("age").between(*VALID_AGE_RANGE),
        "salary_valid": col("salary") > 0,
        "city_known": col("_known"),
    }
    known_cities = cities.select("city", lit(True).alias("_known"))
    per_id = (
        snapshots.join(known_cities, "city", "left")
        .groupBy("extract_date", "id")
        .agg(
            F.count("*").alias("rows"),
            *(
                count_if(~check.eqNullSafe(True)).alias(rule)
                for rule, check in row_rules.items()
            ),
        )
    )
    count = col("rows")
    per_day = per_id.groupBy("extract_date").agg(
        F.sum(count).alias("checked_rows"),
        F.sum(when(col("id").isNotNull() & (count > 1), count).otherwise(0)).alias(
            "id_unique"
        ),
        *(F.sum(rule).alias(rule) for rule in row_rules),
    )
    max_failed_rows = col("checked_rows") * lit(Decimal(str(max_failure_rate)))
    report = per_day.unpivot(
        ["extract_date", "checked_rows"], None, "rule_name", "failed_rows"
    )
    return report.select(
        "extract_date",
        "rule_name",
        "checked_rows",
        "failed_rows",
        (col("failed_rows") <= max_failed_rows).alias("passed"),
    )


def check_deliveries(
    snapshots: DataFrame, baseline_days: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Return counts and a `status` (missing, short, surplus or ok) for each calendar day.

    A day is short or surplus if its row count deviates from the baseline by more than the
    relative `tolerance`. The baseline is the mean export size over the preceding `baseline_days`.
    """
    day = col("extract_date")
    landed_on = to_date("landed_at")
    counts = {
        "row_count": F.count("*"),
        "customer_count": count_distinct("id"),
        "late_rows": count_if(landed_on > day),
        "next_month_rows": count_if(landed_on > last_day(day)),
    }
    per_day = snapshots.groupBy(day).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )

    date_window = Window.orderBy(unix_date(day))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    # Multiply both sides by the number of baseline exports to keep the comparison exact.
    baseline_total = F.sum("row_count").over(baseline_window)
    delta = col("row_count") * F.count("*").over(baseline_window) - baseline_total
    threshold = baseline_total * lit(Decimal(str(tolerance)))
    status = (
        when(delta < -threshold, "short")
        .when(delta > threshold, "surplus")
        .otherwise("ok")
    )
    gap_end = ifnull(date_sub(lead(day).over(date_window), 1), day)

    # Fill date gaps by exploding each export date into itself and the missing days after it.
    calendar = per_day.withColumns({"status": status, "gap_end": gap_end}).withColumn(
        "calendar_day", explode(sequence(unix_date(day), unix_date("gap_end")))
    )
    has_rows = col("calendar_day") == unix_date(day)
    return calendar.select(
        date_from_unix_date("calendar_day").alias("extract_date"),
        *(when(has_rows, col(name)).otherwise(0).alias(name) for name in counts),
        when(has_rows, col("status")).otherwise("missing").alias("status"),
    )


def measure_drift(
    snapshots: DataFrame, bands: Mapping[str, Bands] | None = None
) -> DataFrame:
    """Compute the population stability index (PSI) per day and column against the previous export.

    The bins are the column's bands plus one for nulls. Add-one smoothing keeps `drift` finite
    when a bin is empty.
    """
    bands = bands or {"age": AGE_BANDS, "salary": SALARY_BANDS}
    histograms = array(
        *(_bin_distribution(name, col_bands) for name, col_bands in bands.items())
    )
    daily = snapshots.groupBy("extract_date").agg(histograms.alias("mixes"))
    date_window = Window.partitionBy("column_name").orderBy("extract_date")
    with_previous = daily.select("extract_date", inline("mixes")).withColumns(
        {
            "previous_date": lag("extract_date").over(date_window),
            "previous_shares": lag("shares").over(date_window),
        }
    )
    psi_terms = zip_with("shares", "previous_shares", lambda p, q: (p - q) * ln(p / q))
    return with_previous.filter(col("previous_date").isNotNull()).select(
        "extract_date",
        "column_name",
        "previous_date",
        aggregate(psi_terms, lit(0.0), lambda total, term: total + term).alias("drift"),
    )


def measure_delays(
    df: DataFrame, event_time: Column, arrival_time: Column
) -> DataFrame:
    """Count rows per delay band, with the `cumulative_share` of rows up to and including it.

    Both timestamps are timezone-naive. Rows where either is null are excluded.
    """
    seconds = (arrival_time - event_time).cast("decimal(18,6)")
    delays = df.select(seconds.alias("seconds")).dropna()
    band_counts = delays.groupBy(DELAY_BANDS.label("seconds").alias("delay")).agg(
        F.count("*").alias("row_count"), F.min("seconds").alias("seconds")
    )
    cumulative_count = F.sum("row_count").over(Window.orderBy("seconds"))
    share = cumulative_count / F.sum("row_count").over(Window.partitionBy())
    return band_counts.select("delay", "row_count", share.alias("cumulative_share"))


def _bin_distribution(name: str, bands: Bands) -> Column:
    bins = (*bands.labels, UNKNOWN)
    band = bands.label(name, UNKNOWN)
    shares = [
        (count_if(band == label) + 1) / (F.count("*") + len(bins)) for label in bins
    ]
    return struct(lit(name).alias("column_name"), array(*shares).alias("shares"))
