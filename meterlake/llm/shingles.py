"""Sets of word shingles of many texts, and their fast similarity sketches.

A sketch has `size` coordinates. In each of the first `size` rounds every shingle draws
one coordinate and a value that grows with the round, and a coordinate keeps its smallest
value. A coordinate that is still empty then gets a round of its own, in which all shingles
compete for it, so every coordinate of a set that isn't empty is filled. Two sets agree in a
coordinate with a chance equal to their Jaccard similarity, and the share of coordinates
that agree is concentrated around it as if they were independent.
"""

from __future__ import annotations

import numpy as np

from meterlake.llm.words import BASE, Words, mix


def shingle_sets(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one text after another, and where each begins.

    A text with fewer than `size` words has its whole sequence as the only shingle; one
    without words has none.
    """
    counts = np.diff(words.first)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(BASE) + hashes[k : k + len(rolled)]
    rolled = mix(rolled, 1)
    sets = []
    for first, count in zip(words.first[:-1], counts):
        if count >= size:
            found = np.sort(rolled[first : first + count - size + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            whole = np.zeros(min(count, 1), np.uint64)
            for k in range(count):
                whole = whole * np.uint64(BASE) + hashes[first + k]
            sets.append(mix(whole, 2 + int(count)))
    starts = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=starts[1:])
    return np.concatenate([*sets, np.empty(0, np.uint64)]), starts


def sketches(values: np.ndarray, starts: np.ndarray, size: int = 128) -> np.ndarray:
    """One row of `size` 64-bit coordinates for every set (`size` a power of two); all ones for an empty set."""
    n, empty = len(starts) - 1, np.uint64(0xFFFFFFFFFFFFFFFF)
    found = np.full((n, size), empty)
    flat, low = found.reshape(-1), np.uint64(size - 1)
    open_sets = np.flatnonzero(np.diff(starts))
    for turn in range(2 * size):
        if not len(open_sets):
            break
        lengths = starts[open_sets + 1] - starts[open_sets]
        ends = np.cumsum(lengths)
        members = values[np.arange(ends[-1]) + np.repeat(starts[open_sets] - ends + lengths, lengths)]
        drawn = mix(members, 100 + turn)
        # The round in the top bits: what an earlier round has placed stays.
        value = np.uint64(turn << 48) | drawn >> np.uint64(16)
        if turn < size:
            at = np.repeat(open_sets * size, lengths) + (drawn & low).astype(np.int64)
            np.minimum.at(flat, at, value)
        else:
            least = np.minimum.reduceat(value, ends - lengths)
            found[open_sets, turn - size] = np.minimum(found[open_sets, turn - size], least)
        open_sets = open_sets[(found[open_sets] == empty).any(axis=1)]
    return found
