"""Atomic overwrites for non-transactional table formats."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.errors import LayoutMismatchError
from tarnflow.storage import files
from tarnflow.storage.manifest import Manifest
from tarnflow.storage.schemas import SchemaPolicy, conform_to_schema
from tarnflow.storage.table import Table


@dataclass(frozen=True)
class AtomicTable:
    """A double-buffered table whose readers see the most recently committed copy.

    An overwrite targets the inactive copy and becomes visible only on success. Output from a
    failed write is never read, and the next write replaces it. New data may be derived from the
    active copy, and a reader's files remain valid until the second overwrite after the read began.
    Readers resolve the active copy through this class, so a path is atomic or plain, never both.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def current(self) -> Table:
        """Return the active copy. Its `path` can be passed to external readers."""
        return self._copy(self._version())

    def schema(self) -> StructType | None:
        """Return the table schema, or `None` before the first commit."""
        return self.current().schema()

    def progress(self) -> dict:
        """Return the input progress metadata recorded by the last commit."""
        return self.current().progress()

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.current().read()

    def data_files(self) -> DataFrame:
        """List the data files of the latest committed version."""
        return self.current().data_files()

    def overwrite(
        self,
        df: DataFrame,
        schema_policy: SchemaPolicy = SchemaPolicy.REPLACE,
        progress: dict | None = None,
    ) -> None:
        """Atomically overwrite the table, leaving it unchanged if the write fails."""
        version = self._version() + 1
        if version == 1 and Table(self.spark, self.path, format=self.format).schema():
            raise LayoutMismatchError(
                f"{self.path} holds a plain table, not an atomic one"
            )
        inactive_copy = self._copy(version)
        files.require_no_input_overlap(df, inactive_copy.path)
        inactive_copy.overwrite_in_place(
            conform_to_schema(df, self.schema(), schema_policy), progress
        )
        Manifest(self.spark, self.path).commit(version)

    def finish_interrupted_write(self) -> None:
        """Do nothing, since atomic writes need no recovery."""

    def _version(self) -> int:
        return Manifest(self.spark, self.path).current().get("version", 0)

    def _copy(self, version: int) -> Table:
        # The underscore prefix hides both copies from direct reads of the table directory.
        path = files.child_path(self.path, "_copies", str(version % 2))
        return Table(self.spark, path, self.partition_by, self.format)


def open_table(spark: SparkSession, path: str, table_format: str = "parquet") -> Table:
    """Return the plain table at `path`, or the active copy if the table is atomic."""
    if Manifest(spark, path).current():
        return AtomicTable(spark, path, format=table_format).current()
    return Table(spark, path, format=table_format)
