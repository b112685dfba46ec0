"""Search with one error in a list of words, by an FM-index over their delimited text.

The index holds the words one after another, each ended by a mark, in the order of their
suffixes read backwards. All places where some string begins a word then form one interval of
ranks, and a step through the index finds the interval of that string with one more character.
`near_words` looks for many patterns at once: the first half of each must match exactly, and
the rest may hold one inserted, deleted or replaced character. The same search over reversed
words and patterns covers errors in the other half.
"""

from __future__ import annotations

import numpy as np

from meterlake.llm.batches import gather_lists


class WordIndex:
    """`codes` are the characters (from 1) of all words, one after another; word k is `codes[starts[k]:starts[k + 1]]`."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        lengths = np.diff(starts)
        n, size = len(lengths), len(codes) + len(lengths)
        # Backwards: a mark (0), then a word from its end, for every word.
        text = np.zeros(size, np.int64)
        first = starts[:-1] + np.arange(n)
        place = np.arange(len(codes)) - np.repeat(starts[:-1], lengths)
        text[np.repeat(first + lengths, lengths) - place] = codes
        order = _suffix_order(text, int(lengths.max(initial=0)) + 2)
        follows = text[order - 1]
        self.size, self.words = size, n
        self.follows = follows
        # Sorted by character and rank, so that one search gives the rank after a step.
        self.steps = np.sort(follows * size + np.arange(size))
        # Marks come first, ordered by the word read backwards from them.
        word_at = np.zeros(size, np.int64)
        word_at[first] = np.arange(n)
        self.word_of = word_at[order[:n]]

    def step(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more character each."""
        return np.searchsorted(self.steps, code * self.size + low), np.searchsorted(self.steps, code * self.size + high)

    def next_codes(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each character that follows in each interval, as (number of the interval, character). Intervals must not overlap."""
        own, at = np.unique(low, return_inverse=True)
        until = np.zeros(len(own), np.int64)
        until[at] = high
        widths = until - own
        ends = np.cumsum(widths)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(own - ends + widths, widths)
        top = int(self.follows.max(initial=0)) + 1
        found = np.unique(np.repeat(np.arange(len(own)), widths) * top + self.follows[rows])
        found = found[found % top > 0]
        first = np.searchsorted(found, np.arange(len(own) + 1) * top)
        counts = np.diff(first)[at]
        return np.repeat(np.arange(len(low)), counts), gather_lists(found, first, at) % top


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the `depth` characters from there on (the text is read in a circle)."""
    rank, width = text, 1
    while True:
        _, rank = np.unique(rank, return_inverse=True)
        if width >= depth or rank.max(initial=0) + 1 == len(text):
            return np.argsort(rank, kind="stable")
        rank, width = rank * len(text) + np.roll(rank, -width % len(text)), width * 2


def near_words(
    index: WordIndex, codes: np.ndarray, starts: np.ndarray, halves: np.ndarray, strict: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (pattern, word) that differ by exactly one character and share the pattern's first `halves` characters.

    An error in a run of equal characters may be placed anywhere in it, and counts as the last
    place. With `strict`, pairs are left out whose error may as well lie in the first half
    or between the halves, so that a search from the other side finds them alone.
    """
    lengths = np.diff(starts)
    changes = np.ones(len(codes) + 1, bool)
    changes[1:-1] = codes[1:] != codes[:-1]
    changes[starts] = True
    run_start = np.maximum.accumulate(np.where(changes[:-1], np.arange(len(codes)), 0)) if len(codes) else codes
    pattern = np.arange(len(lengths))
    low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), index.words)
    empty = np.empty(0, np.int64)
    # With one error so far, at the present place of the pattern: pattern and interval.
    near = (empty, empty, empty)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def together(*parts):
        return tuple(np.concatenate(columns) for columns in zip(*parts))

    for at in range(int(lengths.max(initial=0)) + 1):
        open_ = (lengths[pattern] >= at) & (low < high)
        pattern, low, high = pattern[open_], low[open_], high[open_]
        if not len(pattern) and not len(near[0]):
            break
        ended = lengths[pattern] == at
        code = np.where(ended, 0, codes[np.minimum(starts[pattern] + at, len(codes) - 1)])
        branching = np.flatnonzero(halves[pattern] <= at)
        rows, other = index.next_codes(low[branching], high[branching])
        rows = branching[rows]
        differs = other != code[rows]
        rows, other = rows[differs], other[differs]
        branched = (pattern[rows], *index.step(low[rows], high[rows], other))
        # Where the error begins if the run before it consists of the same character.
        inserted = np.ones(len(rows), bool)
        deleted = ~ended & (halves[pattern] <= at)
        here = starts[pattern] + at
        if strict:
            before = np.maximum(here[rows] - 1, 0)
            joins = (at > 0) & (codes[before] == other)
            begin = np.where(joins, run_start[before], here[rows]) - starts[pattern[rows]]
            inserted = begin > halves[pattern[rows]]
            deleted[deleted] = run_start[here[deleted]] - starts[pattern[deleted]] >= halves[pattern[deleted]]
        deleted[deleted] = changes[here[deleted] + 1]
        near = together(near, tuple(column[inserted] for column in branched))
        # Patterns that end here: a word must end, too.
        over = lengths[near[0]] == at
        low_end, high_end = index.step(near[1][over], near[2][over], np.zeros(over.sum(), np.int64))
        hit = low_end < high_end
        found.append((near[0][over][hit], index.word_of[low_end[hit]]))
        near = tuple(column[~over] for column in near)
        # One character on, for those with an error and those without.
        next_code = codes[starts[near[0]] + at]
        near = (near[0], *index.step(near[1], near[2], next_code))
        replaced = ~ended[rows]
        near = together(near, tuple(c[replaced] for c in branched), (pattern[deleted], low[deleted], high[deleted]))
        alive = near[1] < near[2]
        near = tuple(column[alive] for column in near)
        pattern, low, high, code = pattern[~ended], low[~ended], high[~ended], code[~ended]
        low, high = index.step(low, high, code)
    return together(*found) if found else (empty, empty)
