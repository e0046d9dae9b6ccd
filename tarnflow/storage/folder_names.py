"""Partition directory naming, with surrogates for strings that are unsafe as directory names.

File systems and object stores limit names to 255 bytes, and Spark reserves one name for null, so a
single dirty value could fail an entire write or fail to round-trip. Such values use a hash-based
surrogate as their directory name. The original value is stored in the data files of the same
write, as JSON in the `_full_values` column, which is null for all other rows.
"""

import hashlib
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    ifnull,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from tarnflow.functions.object_names import NULL_PARTITION

FULL_VALUES = "_full_values"

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_SURROGATE_PREFIX = "~sha256-"
_RESERVED_PATTERN = rf"^{_SURROGATE_PREFIX}|^{NULL_PARTITION}|\x00"
_MAX_NAME_BYTES = 255


def partition_dir_name(name: str, value: object) -> str:
    """Return the directory name for the given value of partition column `name`."""
    if value is None or value == "":
        return f"{name}={NULL_PARTITION}"
    text = str(value).lower() if isinstance(value, bool) else str(value)
    dir_name = (
        name + "=" + re.sub(_ESCAPED_CHARS_PATTERN, lambda m: f"%{ord(m[0]):02X}", text)
    )
    if len(dir_name.encode()) > _MAX_NAME_BYTES or re.search(_RESERVED_PATTERN, text):
        return f"{name}={_SURROGATE_PREFIX}{hashlib.sha256(text.encode()).hexdigest()}"
    return dir_name


def get_string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    """Return the string-typed partition columns, which may need surrogates."""
    string_cols = {
        field.name.lower() for field in schema if isinstance(field.dataType, StringType)
    }
    return [name for name in partition_by if name.lower() in string_cols]


def needs_surrogate(schema: StructType, partition_by: Sequence[str]) -> Column:
    """Return a predicate for rows with a partition value that is unsafe as a directory name."""
    return reduce(
        or_,
        map(
            _is_unsafe_partition_value,
            get_string_partition_columns(schema, partition_by),
        ),
        lit(False),
    )


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Replace unsafe partition values with surrogates, keeping the originals in `_full_values`."""
    string_cols = get_string_partition_columns(df.schema, partition_by)
    if not string_cols:
        return df
    full_values = when(
        needs_surrogate(df.schema, string_cols), to_json(struct(*string_cols))
    )
    return df.withColumns(
        {
            **{name: _encode_partition_value(name) for name in string_cols},
            FULL_VALUES: full_values,
        }
    )


def decode_partition_values(
    encoded_df: DataFrame, partition_by: Sequence[str], data_df: DataFrame | None = None
) -> DataFrame:
    """Restore the original partition values. For a file listing, look them up in `data_df`.

    Regular and surrogate partitions are read separately so the regular ones can still be pruned.
    """
    string_cols = get_string_partition_columns(encoded_df.schema, partition_by)
    if (
        not string_cols
        or FULL_VALUES not in (encoded_df if data_df is None else data_df).columns
    ):
        return encoded_df.drop(FULL_VALUES)
    has_surrogate = ifnull(reduce(or_, map(_is_surrogate, string_cols)), lit(False))
    surrogate_df = encoded_df.filter(has_surrogate)
    if data_df is not None:
        join_key = struct(*string_cols).alias("_folder")
        lookup_df = (
            data_df.filter(has_surrogate)
            .groupBy(join_key)
            .agg(F.max(FULL_VALUES).alias(FULL_VALUES))
        )
        surrogate_df = surrogate_df.select("*", join_key).join(
            lookup_df, "_folder", "left"
        )
    full_values = from_json(FULL_VALUES, "map<string, string>")
    decoded_cols = {
        name: ifnull(when(_is_surrogate(name), full_values[name]), name)
        for name in string_cols
    }
    decoded_df = surrogate_df.withColumns(decoded_cols).drop("_folder", FULL_VALUES)
    return encoded_df.filter(~has_surrogate).drop(FULL_VALUES).unionByName(decoded_df)


def _encode_partition_value(name: str) -> Column:
    surrogate = concat(lit(_SURROGATE_PREFIX), sha2(name, 256))
    return when(_is_unsafe_partition_value(name), surrogate).otherwise(col(name))


def _is_surrogate(name: str) -> Column:
    return col(name).startswith(_SURROGATE_PREFIX)


def _is_unsafe_partition_value(name: str) -> Column:
    value = col(name)
    max_value_bytes = _MAX_NAME_BYTES - len(f"{name}=".encode())
    escaped_bytes = octet_length(value) + 2 * regexp_count(
        value, lit(_ESCAPED_CHARS_PATTERN)
    )
    # Escaping at most triples the length, so typical short values can skip the regex.
    too_long = (octet_length(value) * 3 > max_value_bytes) & (
        escaped_bytes > max_value_bytes
    )
    return (
        too_long
        | _is_surrogate(name)
        | value.startswith(NULL_PARTITION)
        | value.contains("\0")
    )
