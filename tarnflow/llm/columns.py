"""Column helpers that prevent name collisions between intermediate and input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ifnull, inline, lit, make_valid_utf8, struct

from tarnflow.functions.columns import column


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(ifnull(column(col_name).cast("string"), lit("")))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid column name collisions."""
    return struct(*map(column, df.columns)).alias("row")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator. Spark does not inline a generator's input into
    downstream filters and projections, so it is evaluated once per row however it is used.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)
