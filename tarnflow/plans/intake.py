"""Validate and ingest raw CSV upstream of the customer job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnflow.jobs.branches import BranchRefresh
from tarnflow.jobs.customers import REQUIRED_COLUMNS
from tarnflow.jobs.intake import UPLOAD_COLUMNS, load_uploads, quarantine_lines
from tarnflow.jobs.refresh import Lake
from tarnflow.operators.lines import ACCEPTED, CUSTOMER_HEADER
from tarnflow.operators.uploads import check_integrity, compare_headers, infer_schemas
from tarnflow.plans import _sql
from tarnflow.sources.feeds import LINES, UPLOADS
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.storage.table import Table
from tarnflow.streaming.replay import split_by_arrival

_FIELD_SQL = r'(?:"(?:[^"]|"")*"?)?[^,\n]*?'
# Parse each upload into `records`, which holds one list of fields per CSV record.
_UPLOAD_RECORDS_SQL = rf"""(
    SELECT *, list_transform(
        list_filter(
            regexp_extract_all(
                regexp_replace(body, '^\x{{FEFF}}', ''),
                '({_FIELD_SQL}(?:,{_FIELD_SQL})*)(?:\r?\n|$)', 1),
            lambda record: record <> ''),
        lambda record: {_sql.fields("record")}) AS records
    FROM customer_uploads)"""
_HEADER_NAMES_SQL = """list_transform(coalesce(records[1], []), lambda name:
    translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines as customers, quarantine the rest, and return each line's status."""
    accepted, quarantine = (
        Table(spark, create_scratch_dir(spark, name)) for name in ("ok", "quarantine")
    )
    quarantine_lines(LINES.read(spark, data_dir), accepted, quarantine)
    accepted_df = accepted.read().select(
        "line_id", "object_name", lit(ACCEPTED).alias("status")
    )
    return accepted_df.union(
        quarantine.read().select("line_id", "object_name", "reason")
    )


CSV_QUARANTINE_SQL = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') THEN 'bad_quoting'
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN id IS NULL THEN 'bad_id'
        WHEN age IS NULL AND f[3] <> '' THEN 'bad_age'
        WHEN salary IS NULL AND f[5] <> '' THEN 'bad_salary' END AS fault
    FROM {_sql.PARSED_LINES})
SELECT line_id, object_name, coalesce(fault, CASE
    WHEN line_id > min(line_id) OVER (PARTITION BY fault, id) THEN 'duplicate_id'
    ELSE 'ok' END) AS status
FROM judged
"""


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's inferred schema to reveal numeric columns inferred as strings."""
    return infer_schemas(UPLOADS.read(spark, data_dir))


CSV_SCHEMA_REPORT_SQL = f"""
WITH headed AS (
    SELECT upload_id, records, generate_subscripts(records[1], 1)::INT AS ordinal
    FROM {_UPLOAD_RECORDS_SQL}),
filled AS (
    SELECT upload_id, ordinal, records[1][ordinal] AS column_name,
        [record[ordinal] FOR record IN records[2:] IF record[ordinal] <> ''] AS cells
    FROM headed),
typed AS (
    SELECT *, len(cells) AS value_count, [{_sql.parse_integer("c")} FOR c IN cells] AS wholes,
        [{_sql.parse_decimal("c")} FOR c IN cells] AS decimals
    FROM filled)
SELECT upload_id, ordinal, column_name, CASE
    WHEN value_count = 0 OR list_count(decimals) < value_count THEN 'string'
    WHEN list_count(wholes) < value_count THEN 'double'
    WHEN list_min(wholes) < -2147483648 OR list_max(wholes) > 2147483647 THEN 'bigint'
    ELSE 'int' END AS data_type, value_count
FROM typed
"""


def upload_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest upload of each file into one raw table, matching columns by name."""
    raw_table = Table(spark, create_scratch_dir(spark, "raw_customers"))
    load_uploads(UPLOADS.read(spark, data_dir), raw_table)
    return raw_table.read()


UPLOAD_INGEST_BY_HEADER_SQL = f"""
WITH current AS (
    SELECT upload_id, {_HEADER_NAMES_SQL} AS names, records[2:] AS body FROM {_UPLOAD_RECORDS_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1)
SELECT upload_id, record_no,
    {", ".join(f"nullif(f[list_position(names, '{n}')], '') AS {n}" for n in UPLOAD_COLUMNS)}
FROM (SELECT upload_id, names, generate_subscripts(body, 1) AS record_no, unnest(body) AS f
    FROM current)
"""


def branch_upload_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest branch uploads in batches and return the final statistics."""
    tables = Lake(spark, create_scratch_dir(spark, "branch_lake")).tables
    refresh = BranchRefresh(
        tables, Table(spark, create_scratch_dir(spark, "upload_ledger"))
    )
    for batch in split_by_arrival(
        UPLOADS.read(spark, data_dir), "uploaded_at", num_batches
    ):
        refresh.run(batch)
    return tables.statistics.read()


BRANCH_UPLOAD_REFRESH_SQL = f"""
WITH current AS (
    SELECT {_HEADER_NAMES_SQL} AS names, records[2:] AS content FROM {_UPLOAD_RECORDS_SQL}
    WHERE strlen(body) >= coalesce(source_bytes, 0) AND ['age', 'city', 'salary']
        = list_sort([n FOR n IN names IF n IN ('age', 'city', 'salary')])
    QUALIFY row_number() OVER (
        PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1),
customers AS (
    SELECT nullif(f[list_position(names, 'city')], '') AS city,
        {_sql.parse_decimal("f[list_position(names, 'age')]")} AS age,
        {_sql.parse_decimal("f[list_position(names, 'salary')]")} AS salary
    FROM (SELECT names, unnest(content) AS f FROM current))
SELECT {_sql.CITY_AND_AGE}, {_sql.STATISTICS} FROM customers GROUP BY ALL
"""


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each upload's header and whether the job can still process it."""
    return compare_headers(
        UPLOADS.read(spark, data_dir), CUSTOMER_HEADER, REQUIRED_COLUMNS
    )


UPLOAD_SCHEMA_DRIFT_SQL = f"""
WITH named AS (
    SELECT upload_id, {_HEADER_NAMES_SQL} AS names, {list(CUSTOMER_HEADER)} AS expected
    FROM {_UPLOAD_RECORDS_SQL}),
once AS (SELECT *, list_filter(names, lambda n, i: list_position(names, n) = i) AS seen FROM named)
SELECT upload_id,
    array_to_string([n FOR n IN expected IF n NOT IN seen], ',') AS missing_columns,
    array_to_string([if(n = '', '(unnamed)', n) FOR n IN seen IF n NOT IN expected], ',')
        AS added_columns,
    [n FOR n IN seen IF n IN expected] <> [n FOR n IN expected IF n IN seen] AS reordered,
    len(seen) < len(names) AS repeated,
    list_sort([n FOR n IN names IF n IN ('age', 'city', 'salary')]) = ['age', 'city', 'salary']
        AS runnable
FROM once
"""


def upload_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag truncated, duplicate and superseded uploads."""
    return check_integrity(UPLOADS.read(spark, data_dir))


UPLOAD_INTEGRITY_CHECK_SQL = """
SELECT upload_id, strlen(body) AS stored_bytes,
    CASE WHEN source_bytes IS NULL THEN 'unknown' WHEN stored_bytes < source_bytes THEN 'short'
        WHEN stored_bytes = source_bytes THEN 'complete' ELSE 'long' END AS status,
    nullif(first_value(upload_id) OVER (PARTITION BY body ORDER BY uploaded_at, upload_id),
        upload_id) AS copy_of,
    row_number() OVER (PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
        AS is_current
FROM customer_uploads
"""
