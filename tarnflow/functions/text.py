"""Normalize strings into keys for matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim, when


def header_key(name: Column) -> Column:
    """Trim a column name and lowercase its ASCII letters."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def normalize_person_name(name: Column) -> Column:
    """Trim and lowercase a person's name."""
    return lower(trim(name))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text, collapsing consecutive spaces into one."""
    single_spaced = when(
        text.contains("  "), regexp_replace(text, " +", " ")
    ).otherwise(text)
    return lower(trim(single_spaced))
