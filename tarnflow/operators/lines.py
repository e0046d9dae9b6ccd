"""Parse customer CSV lines into typed rows and validate them."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, trim, when

from tarnflow.functions import csv_text
from tarnflow.functions.columns import column
from tarnflow.functions.numbers import decimal_number, whole_number
from tarnflow.operators.joins import join_lookup
from tarnflow.storage.scratch import materialize

CUSTOMER_HEADER = ("id", "name", "age", "city", "salary")
ACCEPTED = "ok"

_NUMERIC_PARSERS = {"id": whole_number, "age": decimal_number, "salary": decimal_number}


def parse_customers(
    lines: DataFrame, header: Sequence[str] = CUSTOMER_HEADER
) -> DataFrame:
    """Apply `split_fields`, then `cast_numeric_columns`. Malformed lines never raise an error."""
    return cast_numeric_columns(split_fields(lines, header))


def split_fields(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Replace `line` with one string column per `header` entry, using `_c<index>` if unnamed.

    Blank lines and repeated headers are skipped. Missing and empty fields become null, and
    extra fields are ignored.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    fields = (
        _get_field(index + 1).alias(name or f"_c{index}")
        for index, name in enumerate(header)
    )
    return _split_records(lines, header).select(*passthrough_cols, *fields)


def cast_numeric_columns(df: DataFrame, as_text: Collection[str] = ()) -> DataFrame:
    """Parse `id` as an integer and `age` and `salary` as decimal numbers, or null if invalid.

    Other columns remain strings, as do those whose lowercase names are in `as_text`.
    """
    parsers = {
        name: parser for name, parser in _NUMERIC_PARSERS.items() if name not in as_text
    }
    numeric_cols = [name for name in df.columns if name.lower() in parsers]
    return df.withColumns(
        {name: parsers[name.lower()](column(name)) for name in numeric_cols}
    )


def validate_customers(lines: DataFrame) -> DataFrame:
    """Add typed columns and a `status` to each record: `ok` or the first validation error.

    The errors are `bad_quoting`, `field_count`, `bad_id`, `bad_age`, `bad_salary` and
    `duplicate_id` (a valid line with a lower `line_id` has the same id). Each line is parsed once.
    """
    status = col("status")
    line_id = col("line_id")
    fields = {name: _get_field(index + 1) for index, name in enumerate(CUSTOMER_HEADER)}
    parsed = cast_numeric_columns(
        _split_records(lines, CUSTOMER_HEADER).withColumns(fields)
    )
    validated = parsed.select(
        *lines.columns, *CUSTOMER_HEADER, _row_validation_status().alias("status")
    )
    validated = materialize(validated).rows
    duplicate_ids = (
        validated.filter(status == ACCEPTED)
        .groupBy("id")
        .agg(F.min(line_id).alias("first_line_id"), count("*").alias("lines"))
        .filter(col("lines") > 1)
        .drop("lines")
    )
    is_duplicate = (status == ACCEPTED) & (line_id > col("first_line_id"))
    return (
        join_lookup(validated, duplicate_ids, ["id"])
        .withColumn("status", when(is_duplicate, "duplicate_id").otherwise(status))
        .drop("first_line_id")
    )


def _split_records(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    line = col("line")
    records = lines.filter((trim(line) != "") & (line != ",".join(header)))
    return records.withColumn("_fields", csv_text.fields(line))


def _get_field(position: int) -> Column:
    return csv_text.field_at(col("_fields"), position)


def _row_validation_status() -> Column:
    def has_parse_error(name: str) -> Column:
        return (
            col(name).isNull() & _get_field(CUSTOMER_HEADER.index(name) + 1).isNotNull()
        )

    return (
        when(~csv_text.is_well_quoted(col("line")), "bad_quoting")
        .when(size("_fields") != len(CUSTOMER_HEADER), "field_count")
        .when(col("id").isNull(), "bad_id")
        .when(has_parse_error("age"), "bad_age")
        .when(has_parse_error("salary"), "bad_salary")
        .otherwise(ACCEPTED)
    )
