"""Enrich customers with bands and a processing timestamp. All other columns pass through."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tarnflow.functions.bands import AGE_BANDS, SALARY_BANDS
from tarnflow.functions.numbers import measure
from tarnflow.functions.times import utc_year_month, year_month


def with_age_band(customers: DataFrame, null_label: str | None = None) -> DataFrame:
    """Add `age_category`. Null or non-numeric values get `null_label` if set, else `Senior`."""
    band = AGE_BANDS.label(measure(customers, "age"), null_label)
    return customers.withColumn("age_category", band)


def with_salary_band(customers: DataFrame, null_label: str | None = None) -> DataFrame:
    """Add `salary_category`. Null or non-numeric values get `null_label` if set, else `High`."""
    band = SALARY_BANDS.label(measure(customers, "salary"), null_label)
    return customers.withColumn("salary_category", band)


def with_bands(customers: DataFrame, null_label: str | None = None) -> DataFrame:
    """Add `age_category` and `salary_category`."""
    return with_salary_band(with_age_band(customers, null_label), null_label)


def with_processing_time(
    df: DataFrame, run_time: datetime | Column | None = None
) -> DataFrame:
    """Add the run timestamp as `processed_date`, and its UTC month as `year_month`.

    Defaults to the current time, captured once so that every action on the result sees the same
    timestamp. Naive datetimes are treated as UTC.
    """
    run_time = datetime.now(UTC) if run_time is None else run_time
    if isinstance(run_time, datetime):
        run_time = lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC))
    return df.withColumns(
        {"processed_date": run_time, "year_month": utc_year_month(run_time)}
    )


def with_export_month(snapshots: DataFrame) -> DataFrame:
    """Add the month of `extract_date` as `year_month`."""
    return snapshots.withColumn("year_month", year_month("extract_date"))
