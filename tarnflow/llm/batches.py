"""Process Arrow batches in slices to keep task memory usage independent of the batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from tarnflow.session import add_package_to_worker_path

_SLICE_BYTES = 2**20


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*span) for span in pairwise([0, *boundaries.tolist(), len(values)])
        )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `slice_bytes`, excluding their first text."""
    return iter_equal_runs(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column,
    return_type: DataType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a non-null column, in slices of about `slice_bytes`."""

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch, slice_bytes):
                yield func(batch[row_slice])
            release_memory()

    add_package_to_worker_path(SparkSession.active())
    return apply_in_slices(text_col)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers don't compete with the JVM for it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's row index, where row `r` spans `offsets[r]:offsets[r + 1]`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
