"""Read and write CSV files with a header row.

Spark's default options trim spaces, escape quotes with a backslash, split records at quoted line
breaks and treat empty strings as null. The options here follow RFC 4180 and are lossless: a
null is an empty field, and an empty string is `""`.
"""

import csv
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tarnflow.errors import NoDataError
from tarnflow.functions import csv_text
from tarnflow.functions.text import header_key
from tarnflow.storage import files

# Multiline CSV files are not splittable, so file size determines the size of a read task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite `path` with UTF-8 CSV files, each with a header and no index column."""
    files.require_no_input_overlap(df, path)
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, preserving every value."""
    # Spark reads any field equal to `nullValue` as null, even when quoted. With a sentinel
    # that appears in no file, only unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    return read_csv(
        spark,
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        nullValue=null_sentinel,
        mode="FAILFAST",
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files, taking column names from the header.

    Without a `schema`, types are inferred, which costs an extra pass over the files. A header
    mismatch fails the read instead of loading values into the wrong columns.
    """
    defaults = {**_CSV_OPTIONS, "inferSchema": not schema, "enforceSchema": False}
    reader = spark.read.options(**defaults | options)
    df = reader.csv(path, schema=schema)
    if any(name == f"_c{index}" for index, name in enumerate(df.columns)):
        # Spark's header validation would reject its own generated names for unnamed columns,
        # so validate the headers in a separate pass.
        read_records(spark.read, path, read_first_header(spark, path)).count()
        return reader.csv(path, schema=df.schema, enforceSchema=True)
    return df


def write_lines(lines_df: DataFrame, path: str, header: Sequence[str]) -> None:
    """Overwrite `path` with files containing a header followed by the `line` column, verbatim.

    Each task writes one file with no shuffle, even if the input is skewed.
    """
    files.require_no_input_overlap(lines_df, path)
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    header_prefix = when(is_first_row, ",".join(header) + "\n").otherwise("")
    output_df = lines_df.select(concat(header_prefix, "line"))
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files (batch or streaming) into a `line` column, stripping LF or CRLF endings."""
    return reader.text(path, lineSep="\n").select(_line_without_cr())


def read_first_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of one of the CSV files at `path`."""
    header_row = (
        _read_non_blank_lines(spark.read, path).filter(col("file") != 0).first()
    )
    if header_row is None:
        raise NoDataError(f"the CSV files at {path} have no header")
    return next(csv.reader([header_row.line]))


def read_records(
    reader: DataFrameReader | DataStreamReader, path: str, header: Sequence[str]
) -> DataFrame:
    """Read CSV records (batch or streaming) into a `line` column, skipping headers and blanks.

    Only the first line of each file is treated as a header. It must match `header`, ignoring
    case, or the read fails, since values would otherwise map to the wrong columns.
    """
    line = col("line")
    actual, expected = (
        transform(names, header_key)
        for names in (csv_text.fields(line), lit(list(header)))
    )
    header_error = raise_error(
        concat(lit(f"the header {','.join(header)} differs from "), line)
    )
    is_record = (
        when(~col("opens_file"), True)
        .when(actual == expected, False)
        .otherwise(header_error)
    )
    lines_df = _read_non_blank_lines(reader, path).withColumn(
        "opens_file", _is_first_line(col("file"))
    )
    return lines_df.filter(is_record).select(line)


def _line_without_cr() -> Column:
    line = col("value")
    stripped_line = left(line, length(line) - 1)
    return when(line.endswith("\r"), stripped_line).otherwise(line).alias("line")


def _read_non_blank_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read non-blank lines. The `file` column is the path hash in a file's first split, else 0."""
    in_first_split = col("_metadata.file_block_start") == 0
    file_hash = (
        when(in_first_split, xxhash64("_metadata.file_path")).otherwise(0).alias("file")
    )
    return (
        reader.text(path, lineSep="\n")
        .select(_line_without_cr(), file_hash)
        .filter(trim("line") != "")
    )


def _is_first_line(file_hash: Column) -> Column:
    """Flag the first line of each file, as identified by `file_hash`.

    No built-in function can access the previous row without a shuffle, so this uses a UDF. Only
    the hash is sent to Python; the text stays in the JVM.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.r_[hashes[-1:], batch.to_numpy()]
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))

    return differs_from_previous.asNondeterministic()(file_hash)
