"""Words of many texts at once, found and hashed as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the arrays made for them take about 60 times as much.
SLICE_BYTES = 3 << 20

# Bytes that end a word: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

# A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Odd, so that it has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
_WIDE = (1 << 64) - 1


@dataclass
class Words:
    """Word k of the slice is `data[start[k]:end[k]]`, in text `text[k]`; `first[t]` is text t's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    text_start: np.ndarray


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The texts of a batch; a null text becomes an empty one."""
    return batch.column(name).cast(pa.large_string()).fill_null("")


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts in them, with the end of the last."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], name: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches in slices of about SLICE_BYTES of text; a longer text has a slice of its own."""
    for batch in batches:
        texts = text_column(batch, name)
        _, ends = text_bytes(texts)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(first, last - first), texts.slice(first, last - first)
            first = last


def find_words(texts: pa.LargeStringArray, ends_word: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """The maximal runs of bytes that don't end a word. No word spans two texts."""
    data, at = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~ends_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = at[:-1][at[:-1] < at[1:]]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[cuts] = True
    stop_at = np.flatnonzero(stops)
    end = stop_at[np.searchsorted(stop_at, start, side="right")]
    first = np.searchsorted(start, at)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, text, first, at)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatters 64-bit numbers so that all bits depend on all bits."""
    x = values + np.uint64((seed * BASE + 0x632BE59BD9B4E019) & _WIDE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 7)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of words, the same for the same word in any text, slice or task."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, words: Words) -> np.ndarray:
        n = len(words.data)
        if n > len(self.up):
            size = max(n, 2 * SLICE_BYTES)
            self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[words.data] * self.up[:n], out=sums[1:])
        found = (sums[words.end] - sums[words.start]) * self.down[:n][words.start] if n else sums[:0]
        return mix(found + (words.end - words.start).astype(np.uint64))
