"""Manifest that tracks a table's last committed write."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tarnflow.storage import files


@dataclass(frozen=True)
class Manifest:
    """A small JSON record with an increasing `version`, written alternately to two files.

    A commit never modifies the current version's file, so that version stays valid after a crash
    mid-commit. This avoids renames, which object stores do not support.
    """

    spark: SparkSession
    folder: str

    def current(self) -> dict:
        """Return the latest committed record, or an empty dict before the first commit."""
        records = [
            files.read_json(self.spark, self._path(version)) for version in (0, 1)
        ]
        return max(
            filter(None, records), key=lambda record: record["version"], default={}
        )

    def commit(self, version: int, **content: object) -> None:
        """Commit `content` as `version`, which must directly follow the current version."""
        files.write_json(
            self.spark, self._path(version), {"version": version, **content}
        )

    def _path(self, version: int) -> str:
        return files.child_path(self.folder, f"_manifest-{version % 2}.json")
