"""Exceptions that jobs raise for known failure conditions."""


class LakeError(Exception):
    """Base class for all lake and data errors raised by this library."""


class UnsupportedFormatError(LakeError):
    """A table format is not installed, or does not support the operation."""


class StorageUnavailableError(LakeError):
    """The storage backend for a path is unreachable, or no shared directory is configured."""


class LayoutMismatchError(LakeError):
    """A path contains an atomic table where a plain table is expected, or vice versa."""


class NoDataError(LakeError):
    """A table that should contain rows is missing or empty."""


class OverlappingPathsError(LakeError):
    """Two paths are equal or nested, so overwriting one would corrupt the other."""


class SchemaMismatchError(LakeError):
    """A required column is missing, or the schema is incompatible with the stored table."""


class StreamMismatchError(LakeError):
    """The stream writing to a table does not match the one in the table's progress metadata."""


class TableMaintenanceError(LakeError):
    """A compaction or erasure could not be completed."""
