"""Customer ETL: add bands and a processing time, then publish the detail and statistics tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nullif, zeroifnull
from pyspark.sql.types import StructField, StructType

from tarnflow.functions.columns import column, require_columns
from tarnflow.functions.numbers import cast_lossless
from tarnflow.layout import DETAIL_PARTITIONS, STATISTICS_NAME
from tarnflow.operators.enrich import with_bands, with_processing_time
from tarnflow.operators.inspection import PREVIEW_ROWS
from tarnflow.operators.lines import split_fields, cast_numeric_columns
from tarnflow.operators.running import assign_range_bucket, with_running_aggregates
from tarnflow.operators.statistics import (
    CITY_AND_AGE,
    reconcile_statistics,
    compute_salary_statistics,
)
from tarnflow.sources.csv_files import read_first_header, read_csv, read_records
from tarnflow.storage import files
from tarnflow.storage.atomic import AtomicTable
from tarnflow.storage.schemas import SchemaPolicy
from tarnflow.storage.table import Table

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("age", "city", "salary")

_MAX_REPORTED_GROUPS = 20


@dataclass(frozen=True)
class CustomerTables:
    """The job's two outputs: the partitioned detail table and its aggregated statistics."""

    detail: Table | AtomicTable
    statistics: Table | AtomicTable

    def __post_init__(self) -> None:
        files.require_disjoint_paths(
            self.detail.spark, self.detail.path, self.statistics.path
        )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        detail_path: str,
        statistics_path: str | None = None,
        table_format: str = "parquet",
        atomic: bool = False,
    ) -> Self:
        """Return the tables at these paths. Statistics default to a sibling of `detail_path`."""
        table_cls = AtomicTable if atomic else Table
        statistics_path = statistics_path or files.sibling_path(
            detail_path, STATISTICS_NAME
        )
        return cls(
            table_cls(spark, detail_path, DETAIL_PARTITIONS, table_format),
            table_cls(spark, statistics_path, (), table_format),
        )

    def require_apart_from(self, input_path: str) -> None:
        """Raise if `input_path` overlaps either output path."""
        files.require_disjoint_paths(
            self.detail.spark, input_path, self.detail.path, self.statistics.path
        )

    def replace_detail(self, df: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the detail table, keeping existing columns and appending new ones."""
        self.detail.overwrite(df, SchemaPolicy.GROW, {"run_id": run_id})

    def replace_statistics(self, statistics: DataFrame) -> None:
        """Overwrite the statistics table, rejecting writes that add a column."""
        self.statistics.overwrite(statistics, SchemaPolicy.FIXED)

    def audit(self) -> DataFrame:
        """Reconcile the stored statistics against the detail table, group by group."""
        return reconcile_statistics(self.detail.read(), self.statistics.read())


@dataclass(frozen=True)
class RunReport:
    """Summary of a run's input and output. The report is deterministic for a given input."""

    input_path: str
    tables: CustomerTables
    input_schema: StructType
    detail_schema: StructType
    preview: pa.Table
    statistics: pa.Table
    record_count: int

    @classmethod
    def of(
        cls, input_path: str, input_schema: StructType, tables: CustomerTables
    ) -> Self:
        """Build the report from the output tables to avoid rescanning the raw files."""
        detail = tables.detail.read()
        statistics = tables.statistics.read()
        preview = _collect_top_rows(detail, input_schema.names, PREVIEW_ROWS)
        stats_preview = _collect_top_rows(
            statistics, CITY_AND_AGE, _MAX_REPORTED_GROUPS
        )
        (record_count,) = statistics.agg(zeroifnull(F.sum("customer_count"))).first()
        return cls(
            input_path,
            tables,
            input_schema,
            detail.schema,
            preview,
            stats_preview,
            record_count,
        )

    def sections(self) -> DataFrame:
        """Union the `raw` and `processed` previews with all `statistics`, numbered per section."""
        row_numbers = pa.array(range(1, len(self.preview) + 1), pa.int64())
        numbered_preview = self.preview.add_column(0, "row_no", row_numbers)
        processed_df = self.tables.detail.spark.createDataFrame(numbered_preview)
        raw_df = processed_df.select("row_no", *map(column, self.input_schema.names))

        groups = self.tables.statistics.read().withColumn("no_city", isnull("city"))
        order_by = ["no_city", *CITY_AND_AGE]
        ranked_df = with_running_aggregates(
            groups,
            {"n": lit(1)},
            F.sum,
            [],
            assign_range_bucket(groups, order_by),
            order_by,
        )
        row_no = (zeroifnull("n_before") + 1).alias("row_no")
        statistics = ranked_df.select(row_no, *self.statistics.column_names)

        def with_section(name: str, df: DataFrame) -> DataFrame:
            return df.select(lit(name).alias("section"), "*")

        return (
            with_section("raw", raw_df)
            .unionByName(
                with_section("processed", processed_df), allowMissingColumns=True
            )
            .unionByName(
                with_section("statistics", statistics), allowMissingColumns=True
            )
            .withColumn("total_records", lit(self.record_count).cast("bigint"))
        )

    def __str__(self) -> str:
        def format_rows(table: pa.Table) -> str:
            return "".join(f"  {row}\n" for row in table.to_pylist())

        return (
            f"Input: {self.input_path}\n{self.input_schema.treeString()}"
            f"{format_rows(self.preview.select(self._raw_columns))}"
            f"Records: {self.record_count}\n"
            f"Detail: {self.tables.detail.path}\n{self.detail_schema.treeString()}"
            f"{format_rows(self.preview)}"
            f"Statistics: {self.tables.statistics.path}\n{format_rows(self.statistics)}"
        )

    @property
    def _raw_columns(self) -> list[str]:
        stored_names = {name.lower(): name for name in self.detail_schema.names}
        return [stored_names[name.lower()] for name in self.input_schema.names]


def to_customer_detail(customers: DataFrame) -> DataFrame:
    """Add bands and normalize `city` to match partition values: a string, or null if empty."""
    require_columns(customers, REQUIRED_COLUMNS)
    city = nullif(col("city").cast("string"), lit(""))
    return with_bands(customers.withColumn("city", city))


def publish_customers(
    customers: DataFrame,
    tables: CustomerTables,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the detail table and then the statistics, and return the stored detail rows.

    The input is read once. Statistics are computed from three columns of the stored table, so they
    match exactly what readers see. If a run with this `run_id` has already written the detail
    table and then failed, the job resumes after that write.
    """
    if run_id is not None and tables.detail.progress().get("run_id") == run_id:
        log.info("Run %s has already stored %s", run_id, tables.detail.path)
    else:
        tables.replace_detail(
            with_processing_time(to_customer_detail(customers), run_time), run_id
        )
    detail = tables.detail.read()
    tables.replace_statistics(compute_salary_statistics(detail))
    return detail


def read_raw_customers(
    spark: SparkSession,
    path: str,
    header: Sequence[str] | None = None,
    infer_types: bool = False,
    multiline: bool = False,
    type_overrides: Sequence[StructField] = (),
) -> DataFrame:
    """Read customers from CSV files that share a `header`, by default read from one of the files.

    Without schema inference, `cast_numeric_columns` assigns fixed types. This takes one pass, and
    a malformed value cannot change the table's schema. In either mode, columns in `type_overrides`
    are cast to the given type, provided the cast is lossless. With `multiline`, quoted fields may
    contain line breaks; each file is then read by a single task.
    """
    target_types = {field.name.lower(): field.dataType for field in type_overrides}
    if infer_types or multiline:
        df = read_csv(spark, path, inferSchema=infer_types, multiLine=multiline)
    else:
        header = header or read_first_header(spark, path)
        df = split_fields(read_records(spark.read, path, header), header)
    if not infer_types:
        # An intermediate cast to double would lose precision for large integers.
        df = cast_numeric_columns(df, as_text=target_types.keys() - {"id"})

    def cast_field(field: StructField) -> Column:
        target_type = target_types.get(field.name.lower(), field.dataType)
        return cast_lossless(
            column(field.name), field.dataType, target_type, field.name
        )

    return df.select([cast_field(field).alias(field.name) for field in df.schema])


def run_customer_job(
    input_path: str,
    tables: CustomerTables,
    run_time: datetime | None = None,
    run_id: str | None = None,
    header: Sequence[str] | None = None,
    infer_types: bool = False,
    multiline: bool = False,
    schema: StructType | None = None,
) -> RunReport:
    """Publish the raw CSV files at `input_path` and return a run report.

    Existing column types in the detail table take precedence over those declared in `schema`.
    A type mismatch fails the run, leaving both tables untouched, only if a value does not fit.
    """
    tables.require_apart_from(input_path)
    type_overrides = [*(schema or ()), *(tables.detail.schema() or ())]
    spark = tables.detail.spark
    customers = read_raw_customers(
        spark, input_path, header, infer_types, multiline, type_overrides
    )
    publish_customers(customers, tables, run_time, run_id)
    report = RunReport.of(input_path, customers.schema, tables)
    log.info("Published the customers\n%s", report)
    return report


def _collect_top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> pa.Table:
    sort_exprs = [column(name).asc_nulls_last() for name in order_by]
    return df.orderBy(sort_exprs).limit(limit).toArrow()
