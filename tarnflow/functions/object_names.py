"""Column expressions for parsing object store keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

# Spark's placeholder for a null or empty value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parent_folder(name: Column) -> Column:
    """Return the key prefix through the last slash, or an empty string if there is no slash."""
    return left(name, length(name) - length(substring_index(name, "/", -1)))


def slash_count(name: Column) -> Column:
    """Count the slashes in an object key."""
    return octet_length(name) - octet_length(replace(name, lit("/")))


def is_hidden(name: Column) -> Column:
    """Check whether any path segment starts with an underscore or dot. Readers skip such paths."""
    return (
        name.startswith("_")
        | name.startswith(".")
        | name.contains("/_")
        | name.contains("/.")
    )


def partition_value(escaped: Column) -> Column:
    """Decode a partition directory value, unescaping ASCII `%XX` sequences exactly once."""
    # Escape anything that URL decoding would misinterpret, then URL-decode.
    sanitized = regexp_replace(escaped, "%(?![0-7][0-9A-Fa-f])", "%25")
    decoded = url_decode(replace(sanitized, lit("+"), lit("%2B")))
    return when(escaped.contains("%"), decoded).when(escaped != NULL_PARTITION, escaped)
