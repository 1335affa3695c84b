"""Task-local helpers for ragged arrays: variable-length lists stored as values and offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process rows in slices of about this many bytes to bound memory usage.
SLICE_BYTES = 4 * 2**20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split lists into chunks of at most ``size``; return each chunk's parent index and length."""
    n_chunks = -(-lengths // size)
    parents = parent_indices(n_chunks)
    return parents, np.minimum(
        lengths[parents] - size * concat_ranges(np.zeros_like(n_chunks), n_chunks), size
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def slices_within_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices of total size up to ``budget``. An oversized item gets its own."""
    offsets, begin = lengths_to_offsets(sizes), 0
    while begin < len(sizes):
        end = max(
            begin + 1,
            int(np.searchsorted(offsets, offsets[begin] + budget, "right")) - 1,
        )
        yield slice(begin, end)
        begin = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``budget`` bytes in ``column``, or a single row."""
    for batch in batches:
        for row_slice in slices_within_budget(
            pc.binary_length(batch[column]).to_numpy(), budget
        ):
            yield batch[row_slice]


def group_batches(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer ``slice_batches`` output into lists, flushing each on reaching ``budget`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= budget:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.binary())
    _, offset_buffer, data = strings.buffers()
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each list."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
