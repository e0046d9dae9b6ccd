"""Staging directory next to a table that holds new rows until they are fully written."""

from collections.abc import Iterator, Set
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

from pyspark.sql import SparkSession

from tarnflow.storage import files
from tarnflow.storage.manifest import Manifest


@dataclass(frozen=True)
class StagingArea:
    """Staged rows and a pending commit record that tracks the steps left to publish them.

    Without a pending commit, any files are leftovers from a failed write, and the next write
    overwrites them. With one, the rows are complete, and the next writer publishes them first.
    """

    spark: SparkSession
    table_path: str

    @property
    def rows_path(self) -> str:
        """The path that staged rows are written to."""
        return files.child_path(self._folder, "rows")

    def note(self) -> dict:
        """Return the pending commit record, or an empty dict if there is none."""
        return Manifest(self.spark, self._folder).current().get("note", {})

    def record(self, pending_commit: dict) -> None:
        """Replace the pending commit record. A crash mid-write leaves the previous one intact."""
        manifest = Manifest(self.spark, self._folder)
        manifest.commit(manifest.current().get("version", 0) + 1, note=pending_commit)

    def smallest_files(self) -> list[str]:
        """Return the smallest file in each staged partition, as a path relative to `rows_path`."""
        part_files = files.iter_part_files(self.spark, self.rows_path)
        partitions = groupby(part_files, key=lambda file: dirname(file[0]))
        return [min(group, key=itemgetter(1))[0] for _, group in partitions]

    def move_files_except(self, excluded_files: Set[str]) -> None:
        """Move all staged files except `excluded_files` into the matching table partitions."""
        staging_path = self.rows_path
        table_path = self.table_path
        for name, _ in files.iter_part_files(self.spark, staging_path):
            if name not in excluded_files:
                files.move(
                    self.spark,
                    files.child_path(staging_path, name),
                    files.child_path(table_path, name),
                )

    @contextmanager
    def in_use(self) -> Iterator[str]:
        """Yield the staging path to a block that writes and publishes rows.

        On success, the directory it created is deleted. A pre-existing staging root is kept.
        """
        cleanup_path = (
            self.rows_path if files.exists(self.spark, self._folder) else self._folder
        )
        yield self.rows_path
        fs, hadoop_path = files.locate(self.spark, cleanup_path)
        fs.delete(hadoop_path, True)

    @property
    def _folder(self) -> str:
        return files.hidden_sibling_path(self.spark, self.table_path, "staged")
