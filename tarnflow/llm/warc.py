"""Write web pages as WARC 1.1 archives, and read archives in splittable byte ranges.

Each record is a separate gzip member, so many tasks can read one large archive in parallel. Tasks
open files through Arrow file systems, which support `file:`, `hdfs:`, `s3a:` and `gs:` paths.
"""

import gzip
import io
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    ifnull,
    least,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tarnflow.llm.columns import row_as_struct, sanitize_text, with_struct_fields
from tarnflow.llm.warc_members import (
    BLANK_LINE,
    CorruptArchiveError,
    WarcRecord,
    read_records_in_range,
)
from tarnflow.operators.joins import join_lookup
from tarnflow.session import add_package_to_worker_path
from tarnflow.storage import files
from tarnflow.storage.listing import list_files

PAGE_ID_HEADER = "WARC-Page-ID"

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PATTERN = re.compile(
    r"(?s)(?P<scheme>[^:/]+):(//(?P<authority>[^/]*))?(?P<path>.*)"
)
_MIN_RANGE_BYTES = 2**20
_MAX_RANGE_BYTES = 2**27
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per page (`page_id`, `url`, `html`) and return the record count.

    `folder` must be new or empty. The payload is the UTF-8 encoded HTML, or empty if that is null.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is
    written as the response and the rest as revisit records with no payload. A page without an id
    is always a response. A null URL becomes `about:blank`, and line breaks in URLs are escaped.
    Each task writes one archive to a temporary file and renames it on completion, so a retried
    task overwrites its own output.
    """
    spark = pages.sparkSession
    if not files.is_empty(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    records = _mark_revisits(pages, min_revisit_bytes).select(
        _serialize_record(captured_at or datetime.now(UTC))
    )
    add_package_to_worker_path(spark)
    write_partition = partial(_write_archive, folder=files.qualify_path(spark, folder))
    counts = records.mapInArrow(write_partition, "records long")
    return counts.agg(zeroifnull(F.sum("records"))).first()[0]


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read all records from the `*.warc.gz` files at or under `path`, one task per byte range.

    The columns are the gzip member's `path` and `offset`, `record_type`, `record_id`, `refers_to`,
    `url`, `headers` keyed by lowercase name, and the content block split into `http_head` (null
    for non-HTTP records) and `payload`. By default, ranges are sized between 1 and 128 MB to keep
    all cores busy. Corrupt data fails the read unless `skip_damaged` is set, in which case reading
    resumes at the next valid record.
    """
    archives = list_files(spark, path).where(col("path").endswith(_SUFFIX))
    size = col("size_bytes")
    total_bytes = archives.agg(zeroifnull(F.sum(size))).first()[0]
    if range_bytes is None:
        bytes_per_task = total_bytes // (4 * spark.sparkContext.defaultParallelism)
        range_bytes = min(max(bytes_per_task, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES)
    ranges = (
        archives.withColumn(
            "start", explode(sequence(lit(0), size - 1, lit(range_bytes)))
        )
        .select(
            "path", size, "start", least(col("start") + range_bytes, size).alias("end")
        )
        .repartition(max(math.ceil(total_bytes / range_bytes), 1))
    )
    add_package_to_worker_path(spark)
    read_partition = partial(_read_ranges, skip_damaged=skip_damaged)
    return ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct holding `columns` from the record that each revisit `refers_to`.

    The struct is null for non-revisit records and when the referenced record is missing. `records`
    is scanned three times, so materialize it first.
    """
    referenced_ids = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    candidates = records.select("record_id", struct(*columns).alias("original"))
    originals = (
        join_lookup(candidates, referenced_ids, ["record_id"], "semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min("original").alias("original"))
    )
    keyed_records = records.select("refers_to", row_as_struct(records.drop("original")))
    return join_lookup(keyed_records, originals, ["refers_to"]).select(
        "row.*", "original"
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its `payload`, its `digest` and, for revisits, the `original` page."""
    url = ifnull(nullif(sanitize_text("url"), lit("")), lit("about:blank"))
    for line_break, escaped in (("\r", "%0D"), ("\n", "%0A")):
        url = replace(url, lit(line_break), lit(escaped))
    sanitized = pages.select(
        "page_id", url.alias("url"), sanitize_text("html").alias("payload")
    )
    hashed = with_struct_fields(sanitized, struct(sha2("payload", 256).alias("digest")))
    duplicates = (
        hashed.where(octet_length("payload") >= min_revisit_bytes)
        .dropna(subset="page_id")
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = col("page_id") != col("original.page_id")
    return join_lookup(hashed, duplicates.drop("copies"), ["digest"]).withColumn(
        "original", when(is_revisit, col("original"))
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Build the uncompressed WARC record as a binary column, omitting headers with null values."""
    is_revisit = col("original").isNotNull()
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")

    def build_record_id(page: Column) -> Column:
        hex_digest = md5(concat_ws(" ", page.page_id, page.url, "digest", date))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        )

    def format_headers(start_line: str, fields: dict[str, Column]) -> Column:
        lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
        return concat(
            concat_ws("\r\n", lit(start_line), *lines), lit(BLANK_LINE.decode())
        )

    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    body = when(is_revisit, "").otherwise(col("payload"))
    block = concat(format_headers("HTTP/1.1 200 OK", http_fields), body)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(struct("page_id", "url")),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id(col("original"))),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    record = concat(
        format_headers("WARC/1.1", warc_fields), block, lit(BLANK_LINE.decode())
    )
    return record.cast("binary").alias("record")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, output_dir = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
    temp_path = f"{output_dir}/.{filename}.{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
        for batch in chain([first_batch], batches):
            for record in batch["record"]:
                archive.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
            record_count += len(batch)
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"records": [record_count]})


def _read_ranges(
    batches: Iterator[pa.RecordBatch], skip_damaged: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, size, start, end = byte_range.values()
        fs, fs_path = _resolve_filesystem(path)
        try:
            with io.BufferedReader(
                fs.open_input_file(fs_path), _BUFFER_BYTES
            ) as archive:
                for record in read_records_in_range(
                    archive, size, start, end, skip_damaged
                ):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.block) + record.end - record.offset
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    http_head, payload = None, record.block
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = record.block.partition(BLANK_LINE)
    return {
        "path": path,
        "offset": record.offset,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "http_head": http_head,
        "payload": payload,
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped Hadoop path."""
    uri = _URI_PATTERN.fullmatch(path)
    scheme = "s3" if uri["scheme"] == "s3a" else uri["scheme"]
    fs, root = FileSystem.from_uri(f"{scheme}://{uri['authority'] or ''}/")
    return fs, root.rstrip("/") + uri["path"]
