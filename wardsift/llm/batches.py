"""NumPy views of the Arrow batches in which tasks receive texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, and bounds: value i is `data[bounds[i]:bounds[i + 1]]`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `items[bounds[i]:bounds[i + 1]]` for every i, without copying them."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """A copy of the bytes of each range; ranges may overlap."""
    whole = data.tobytes()
    ranges = zip(starts.tolist(), stops.tolist())
    return pa.array([whole[start:stop] for start, stop in ranges], pa.binary())


def split_by_size(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut values with these bounds into runs of at most `most` units; a larger value is alone."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
        )
        yield start, stop
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most_bytes` of a column, or of one longer text."""
    for batch in batches:
        for start, stop in split_by_size(
            flatten_binary_array(batch[column])[1], most_bytes
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Like `text_batches`, with small batches joined for as long as they fit."""
    held, size = [], 0
    for batch in split_batches(batches, most_bytes, column):
        if held and size + batch[column].nbytes > most_bytes:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
        held.append(batch)
        size += batch[column].nbytes
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
