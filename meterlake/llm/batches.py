"""Arrow batches of texts in slices of bounded size, and flat arrays of lists of varying length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by a task, in bytes; a longer single text makes a slice of its own.
SLICE_BYTES = 8 << 20

# Values of lists handled at once by a task.
SLICE_VALUES = 1 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], text_column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts as Python strings (a null text is an empty one)."""
    for batch in batches:
        column = batch.column(text_column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
            part = batch.slice(first, last - first)
            yield part, [text or "" for text in part.column(text_column).to_pylist()]
            first = last


def list_slices(batches: Iterator[pa.RecordBatch], column: str, values: int = SLICE_VALUES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose lists in `column` hold about `values` values at most; a longer list has a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + values, side="right")))
            yield batch.slice(first, last - first)
            first = last


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts in the flat array, with the total length at the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_lists(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The lists numbered `chosen`, one after another, from a flat array of lists."""
    lengths = starts[chosen + 1] - starts[chosen]
    into = starts_of(lengths)
    return values[np.arange(into[-1]) + np.repeat(starts[chosen] - into[:-1], lengths)]
