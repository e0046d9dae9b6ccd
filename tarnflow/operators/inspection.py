"""Table inspection: row previews, schema reports and column profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    row_number,
    struct,
    trim,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from tarnflow.functions.columns import column

PREVIEW_ROWS = 10


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return a deterministic preview, sorted by `order_by` (default: all columns) with nulls last.

    Adds the row number `row_no` and the table's row count `total_records`. No full sort is needed:
    each task keeps only its own first `num_rows` rows.
    """
    sort_cols = [column(name).asc_nulls_last() for name in order_by or df.columns]
    return (
        df.orderBy(*sort_cols)
        .limit(num_rows)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("row_no"),
            "*",
            df.select(count("*")).scalar().alias("total_records"),
        )
    )


def get_schema_report(df: DataFrame) -> DataFrame:
    """Return the schema as rows of `ordinal`, `column_name` and `data_type`."""
    entries = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.sparkSession.tvf.inline(array(*entries))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan: null, blank and distinct counts, range and max length."""
    profiles = array(*map(_build_column_profile, df.schema))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _build_column_profile(field: StructField) -> Column:
    value = column(field.name)
    string_value = (
        value if isinstance(field.dataType, StringType) else lit(None).cast("string")
    )
    numeric_value = lit(None).cast("bigint")
    if isinstance(field.dataType, NumericType):
        numeric_value = value.cast(
            "bigint" if isinstance(field.dataType, IntegralType) else "double"
        )
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_if(trim(string_value) == "").alias("blank_count"),
        count_distinct(value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length(string_value)).cast("bigint").alias("max_length"),
    )
