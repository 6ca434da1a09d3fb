"""Run vectorized text operations in Python workers, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyweave.workers import ship_library

# Small enough that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size; this also caps the number of rows per chunk.
ROW_BYTES = 64


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total at most ``target_size`` plus their last element."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    bounds = [
        *np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def chunk_slices(values: pa.Array, target_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of a string or list array with about ``target_size`` bytes or elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slices_by_size(
        length_fn(values).fill_null(0).to_numpy() + ROW_BYTES, target_size
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column. Individual values are never split."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def make_chunked_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``function`` to bounded chunks of a string or list column."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in chunk_slices(array):
                yield function(array[chunk])

    ship_library(spark)
    # Mark as nondeterministic so the optimizer won't copy the call into every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the values of a binary column into one flat NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array whose element i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
