"""Parse, sum and bucket numbers. Invalid strings parse to null regardless of ANSI mode."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    ifnull,
    lit,
    log2,
    nvl2,
    raise_error,
    shiftright,
    signum,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Column types from narrowest to widest; each type can be widened to any later one.
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def whole_number(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse `text` as a finite double. An exponent is allowed; `NaN` and `inf` are not."""
    value = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def type_width(text: Column) -> Column:
    """Return the index in `TYPES_BY_WIDTH` of the narrowest type that can represent `text`."""
    # In a 32-bit integer, all bits above bit 30 are sign bits.
    needs_64_bits = ~shiftright(whole_number(text), 31).isin(0, -1)
    return ifnull(needs_64_bits.cast("int"), nvl2(decimal_number(text), lit(2), lit(3)))


def measure(df: DataFrame, column_name: str) -> Column:
    """Return a column as numeric, even if a malformed value caused it to be inferred as string."""
    is_string = isinstance(df.select(column_name).schema[0].dataType, StringType)
    return decimal_number(col(column_name)) if is_string else col(column_name)


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType, column_name: str
) -> Column:
    """Cast a column to `target_type`, failing the job if that type cannot represent a value.

    For numeric targets, non-numeric strings become null, as elsewhere in this module.
    """

    def cast_or_raise(original: Column, original_type: DataType | str | None) -> Column:
        converted = original.try_cast(target_type)
        is_lossless = converted.isNotNull()
        if original_type:
            is_lossless = converted.try_cast(original_type) == original
        error_prefix = lit(
            f"column '{column_name}' is of type {target_type.simpleString()} and cannot hold "
        )
        cast_error = raise_error(concat(error_prefix, original.cast("string")))
        return when(original.isNull() | is_lossless, converted).otherwise(cast_error)

    if source_type == target_type:
        return value
    if not isinstance(source_type, StringType):
        return cast_or_raise(value, source_type)
    if not isinstance(target_type, NumericType):
        return cast_or_raise(value, None)
    from_double = cast_or_raise(decimal_number(value), "double")
    if isinstance(target_type, IntegralType):
        return ifnull(cast_or_raise(whole_number(value), "bigint"), from_double)
    return from_double


def exact_sum(value: Column) -> Column:
    """Return the sum of up to 2^42 64-bit integers as an exact decimal.

    Three 21-bit parts are summed as plain integers, which is much faster than summing decimals.
    """
    long_value = value.cast("bigint")
    base = 2**21
    high = F.sum(shiftright(long_value, 42)).cast("decimal(19,0)")
    middle = F.sum(shiftright(long_value, 21).bitwiseAND(base - 1))
    low = F.sum(long_value.bitwiseAND(base - 1))
    return ((high * base + middle) * base + low).cast("decimal(38,0)")


def magnitude_slice(value: Column, slices_per_doubling: int = 128) -> Column:
    """Assign values to order-preserving, log-scale buckets that widen with distance from zero.

    All 64-bit integers fall into at most `128 * slices_per_doubling` buckets, so a group of any
    size can be distributed across buckets and then aggregated into a bounded number of rows.
    """
    double_value = value.cast("double")
    return floor(
        signum(double_value) * log2(F.abs(double_value) + 1) * slices_per_doubling
    )
