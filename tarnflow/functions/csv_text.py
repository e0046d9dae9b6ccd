"""Parse CSV text stored in a string column.

`from_csv` requires a fixed schema and a single record. Use these expressions when the header varies
by row, the field count matters, or the column contains an entire file. Quoting follows
RFC 4180, and an unclosed quote extends to the end of the text.

All regex quantifiers are possessive, so matching takes linear time and constant stack space
regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf",({_OPEN_QUOTE}|[^,]*+)[^,]*+"
_VALID_FIELD = rf'(?:{_OPEN_QUOTE}"|[^",]*+)'
_FIELD_IN_FILE = rf'(?:{_OPEN_QUOTE}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# Matches one record, skipping any leading byte order mark and empty lines.
_RECORD_IN_FILE = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"


def records(body: Column) -> Column:
    """Split file contents into records, including the header. Quoted fields may span lines."""
    return array_remove(regexp_extract_all(body, lit(_RECORD_IN_FILE), 1), "")


def first_record(body: Column) -> Column:
    """Return the first record of a file, or an empty string if it has none."""
    return regexp_extract(body, _RECORD_IN_FILE, 1)


def fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def field_at(field_array: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is missing or empty."""
    return nullif(get(field_array, position - 1), lit(""))


def is_well_quoted(record: Column) -> Column:
    """Check that every quote in a record opens a field, closes it or is doubled inside it."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
