"""Convert Arrow text batches to flat NumPy arrays, slicing them to bound Python worker memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# Fixed overhead added to each row's size, so slices of very short texts also have a bounded row count.
_ROW_BYTES = 256

Kernel = Callable[[pa.Array], pa.Array]


def map_slices(
    values: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a string or binary column. ``kernel_factory`` is called once per task."""

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, iter_slices(batch, slice_bytes))

    return apply_kernel(values)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over consecutive binary slices without splitting any value. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    return (
        values[rows]
        for rows in slice_by_size(np.diff(flatten(values)[1]) + _ROW_BYTES, slice_bytes)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def flatten(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and the offsets of the values within it."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from flat data, with one value per pair of consecutive element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )
