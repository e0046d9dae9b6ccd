"""Helpers for columns whose names come from data, such as a file header."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tarnflow.errors import SchemaMismatchError


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise `SchemaMismatchError` if `df` lacks a required column (case-insensitive)."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise SchemaMismatchError(
            f"missing columns: {', '.join(missing_columns)}; found {df.columns}"
        )
