"""Helpers for paths and small metadata files, using the session's Hadoop FileSystem API.

Table data never passes through this module; Spark reads and writes it.
"""

import json
from collections.abc import Iterator
from itertools import combinations

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tarnflow.errors import StorageUnavailableError, OverlappingPathsError


def child_path(path: str, *segments: str) -> str:
    """Join `segments` onto `path`."""
    return "/".join([path.rstrip("/"), *segments])


def sibling_path(path: str, name: str) -> str:
    """Return the path of `name` in the parent directory of `path`."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return parent + separator + name


def hidden_sibling_path(spark: SparkSession, path: str, suffix: str) -> str:
    """Return the sibling path `_<name>.<suffix>`, which readers of the parent directory ignore."""
    qualified_path = qualify_path(spark, path)
    return sibling_path(
        qualified_path, f"_{qualified_path.rpartition('/')[2]}.{suffix}"
    )


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, with `.` and `..` resolved."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is missing or an empty directory."""
    fs, hadoop_path = locate(spark, path)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob pattern. Intended for small result sets."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_part_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and byte size of each Spark part file under `path`."""
    fs, hadoop_path = locate(spark, path)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            for relative_path, size_bytes in iter_part_files(
                spark, child_path(path, name)
            ):
                yield child_path(name, relative_path), size_bytes
        elif name.startswith("part-"):
            yield name, status.getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise StorageUnavailableError(f"cannot create the folder {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    make_folder(spark, sibling_path(target, ""))
    fs, source_path = locate(spark, source)
    if not fs.rename(source_path, locate(spark, target)[1]):
        raise StorageUnavailableError(f"cannot move {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of `source` into `target`, with marker files such as `_SUCCESS` last."""
    make_folder(spark, target)
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    paths = (status.getPath() for status in fs.listStatus(source_path))
    paths_by_name = {path.getName(): path for path in paths}
    for name in sorted(paths_by_name, key=lambda name: name.startswith("_")):
        if not fs.rename(paths_by_name[name], target_path.suffix(f"/{name}")):
            raise StorageUnavailableError(
                f"cannot move {name} from {source} to {target}"
            )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create or overwrite a small JSON file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file; return `None` if missing or malformed (e.g. truncated by a crash)."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise `OverlappingPathsError` if any two paths are equal or nested."""
    directories = [child_path(qualify_path(spark, path), "") for path in paths]
    for first, second in combinations(directories, 2):
        if first.startswith(second) or second.startswith(first):
            raise OverlappingPathsError(f"{first} and {second} are equal or nested")


def require_no_input_overlap(df: DataFrame, path: str) -> None:
    """Raise `OverlappingPathsError` if `df` reads from `path`, a descendant or an ancestor.

    An overwrite clears the target directory first, so it would delete its own input.
    """
    target_dir = child_path(qualify_path(df.sparkSession, path), "")
    for root in _iter_scan_paths(df):
        if child_path(root, "").startswith(target_dir) or target_dir.startswith(
            child_path(root, "")
        ):
            raise OverlappingPathsError(
                f"{path} cannot be replaced by rows that are read from it"
            )


def require_reachable(spark: SparkSession, root: str) -> None:
    """Create the `root` directory if needed; raise `StorageUnavailableError` on storage failure."""
    try:
        make_folder(spark, root)
    except (Py4JJavaError, PySparkException) as error:
        raise StorageUnavailableError(f"cannot reach the lake at {root}") from error


def _iter_scan_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of a DataFrame's file scans, rather than every file under them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                yield from relation.location().rootPaths().mkString("\0").split("\0")
