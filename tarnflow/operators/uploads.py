"""Validate and parse CSV files with varying headers, stored one file per row in `body`."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    get,
    ifnull,
    lit,
    max_by,
    min_by,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from tarnflow.functions import csv_text
from tarnflow.functions.numbers import TYPES_BY_WIDTH, type_width
from tarnflow.functions.text import header_key
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.latest import get_latest_rows
from tarnflow.storage.scratch import materialize

_ARRIVAL_ORDER = ("uploaded_at", "upload_id")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each object name, which supersedes earlier ones."""
    metadata = uploads.select("object_name", *_ARRIVAL_ORDER)
    latest = get_latest_rows(metadata, ["object_name"], _ARRIVAL_ORDER)
    return uploads.join(latest.select("upload_id"), "upload_id", "semi")


def parse_records_by_header(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per CSV record, with `record_no` and the requested columns as strings.

    Header matching ignores ASCII case and surrounding spaces, and uses the first of any duplicate
    headers. Missing columns, missing fields and empty fields are null.
    """
    names = _parse_header_names(F.col("body"))
    files = uploads.select("upload_id", "body", names.alias("names")).select(
        "upload_id",
        "body",
        array(*(array_position("names", name).cast("int") for name in columns)).alias(
            "at"
        ),
    )
    records = _explode_records(files).filter(F.col("record_no") > 0)
    return records.select(
        "upload_id",
        F.col("record_no").cast("bigint"),
        *(
            csv_text.field_at(F.col("fields"), F.col("at")[index]).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest `data_type` that fits all non-empty values, per file and column."""
    header = csv_text.fields(csv_text.first_record(F.col("body")))
    records = _explode_records(
        uploads.select("upload_id", "body", header.alias("header"))
    )
    # Use posexplode_outer so Spark does not re-parse every header just to check it is non-empty.
    cells = records.select(
        "*", posexplode_outer("header").alias("index", "column_name")
    )
    # Keep the header record, with null values, so that header-only files are still reported.
    ordinal = F.col("index") + 1
    cell = when(F.col("record_no") > 0, csv_text.field_at(F.col("fields"), ordinal))
    value = F.col("value")
    width = F.max(when(value.isNotNull(), type_width(value)))
    return (
        cells.select(
            "upload_id", ordinal.alias("ordinal"), "column_name", cell.alias("value")
        )
        .groupBy("upload_id", "ordinal", "column_name")
        .agg(
            ifnull(get(lit(list(TYPES_BY_WIDTH)), width), lit("string")).alias(
                "data_type"
            ),
            F.count(value).alias("value_count"),
        )
    )


def compare_headers(
    uploads: DataFrame, expected_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Report how each file's header differs from `expected_cols`.

    A file is `runnable` if each of `required_cols` appears exactly once.
    """
    names = F.col("names")
    expected = lit(list(expected_cols))
    added = transform(
        array_except(names, expected),
        lambda col: when(col == "", "(unnamed)").otherwise(col),
    )
    return uploads.select(
        "upload_id", _parse_header_names(F.col("body")).alias("names")
    ).select(
        "upload_id",
        array_join(array_except(expected, names), ",").alias("missing_columns"),
        array_join(added, ",").alias("added_columns"),
        (array_intersect(names, expected) != array_intersect(expected, names)).alias(
            "reordered"
        ),
        (size(array_distinct(names)) < size(names)).alias("repeated"),
        _has_required_columns_once(names, required_cols).alias("runnable"),
    )


def validate_uploads(uploads: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Report whether each file is `accepted`, with a `reason` if it is rejected.

    The reason is `cut_short` if the file has fewer bytes than the source reported, or
    `unusable_header` if any of `required_cols` is missing or duplicated.
    """
    reason = when(F.col("is_short"), "cut_short").when(
        ~_has_required_columns_once(F.col("names"), required_cols), "unusable_header"
    )
    annotated = uploads.withColumns(
        {
            "is_short": octet_length("body") < F.col("source_bytes"),
            "names": _parse_header_names(F.col("body")),
        }
    )
    return annotated.select(
        "object_name",
        *_ARRIVAL_ORDER,
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def check_integrity(uploads: DataFrame) -> DataFrame:
    """Check each file's size against the source's reported size, adding `copy_of` and `is_current`.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    stored_bytes = octet_length("body")
    source_bytes = F.col("source_bytes")
    upload_id = F.col("upload_id")
    status = (
        when(stored_bytes < source_bytes, "short")
        .when(stored_bytes == source_bytes, "complete")
        .when(stored_bytes > source_bytes, "long")
        .otherwise("unknown")
    )
    files = materialize(
        uploads.select(
            "object_name",
            *_ARRIVAL_ORDER,
            stored_bytes.cast("bigint").alias("stored_bytes"),
            status.alias("status"),
            unhex(sha2("body", 256)).alias("digest"),
        )
    ).rows

    def aggregate_duplicates(key: str, agg_expr: Column) -> DataFrame:
        groups = files.groupBy(key).agg(agg_expr, F.count("*").alias("uploads"))
        return groups.filter(F.col("uploads") > 1).drop("uploads")

    sort_key = struct(*_ARRIVAL_ORDER)
    originals = aggregate_duplicates(
        "digest", min_by(upload_id, sort_key).alias("first_id")
    )
    latest = aggregate_duplicates(
        "object_name", max_by(upload_id, sort_key).alias("last_id")
    )
    with_original = join_lookup(files, originals, ["digest"])
    return join_lookup(with_original, latest, ["object_name"]).select(
        upload_id,
        "stored_bytes",
        "status",
        nullif("first_id", upload_id).alias("copy_of"),
        (ifnull("last_id", upload_id) == upload_id).alias("is_current"),
    )


def _has_required_columns_once(names: Column, required_cols: Sequence[str]) -> Column:
    occurrences = (
        size(names) - size(array_remove(names, name)) for name in required_cols
    )
    return reduce(and_, (count == 1 for count in occurrences))


def _parse_header_names(body: Column) -> Column:
    header = csv_text.first_record(body)
    names = transform(csv_text.fields(header), header_key)
    return when(header != "", names).otherwise(array())


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode `body` into one row per record, with its `fields`. The header has `record_no` 0."""
    other_cols = [name for name in files.columns if name != "body"]
    records = posexplode(csv_text.records(F.col("body"))).alias("record_no", "record")
    return files.select(*other_cols, records).select(
        *other_cols, "record_no", csv_text.fields(F.col("record")).alias("fields")
    )
