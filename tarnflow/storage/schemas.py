"""Schema enforcement and evolution for writes to an existing table."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tarnflow.errors import SchemaMismatchError
from tarnflow.functions.columns import column


class SchemaPolicy(Enum):
    """How a write handles the table's existing schema."""

    REPLACE = "forget the stored columns"
    GROW = "keep the stored columns and add new ones after them"
    FIXED = "keep the stored columns and refuse new ones"


def conform_to_schema(
    df: DataFrame, target_schema: StructType | None, policy: SchemaPolicy
) -> DataFrame:
    """Align `df` with `target_schema`, or raise `SchemaMismatchError` naming the offending columns.

    Columns are matched by name, case-insensitively, never by position. Target columns missing from
    `df` are filled with null. Type changes are always rejected: Spark would otherwise cast
    silently, or fail only after the old files have been deleted.
    """
    if target_schema is None or policy is SchemaPolicy.REPLACE:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    aligned_cols = []
    errors = []
    for target_field in target_schema:
        source_field = source_fields.pop(target_field.name.lower(), None)
        if source_field is None:
            aligned_cols.append(
                lit(None).cast(target_field.dataType).alias(target_field.name)
            )
            continue
        old_type = target_field.dataType.simpleString()
        new_type = source_field.dataType.simpleString()
        if new_type != old_type:
            errors.append(
                f"column '{target_field.name}' would change from {old_type} to {new_type}"
            )
        aligned_cols.append(column(source_field.name).alias(target_field.name))
    if policy is SchemaPolicy.FIXED:
        errors += [f"column '{field.name}' is new" for field in source_fields.values()]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(
        *aligned_cols, *(column(field.name) for field in source_fields.values())
    )
