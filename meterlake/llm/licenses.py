"""License notices in documents, found even with small changes.

Short phrases that name a license are counted exactly. Longer notices may be misspelt or
edited: a notice allowed E edits is split into E + 1 seeds, one of which must be intact in
any copy with no more than E edits. Seeds are found exactly, and only around them the
bounded-error search of the `regex` library looks for the notice and gives its span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import find_words, slices, text_bytes

# Bytes that are no part of a word: ASCII without digits and lower-case letters.
ENDS_WORD = np.array([b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A) for b in range(256)])
_BETWEEN = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Phrases that name a license, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices that may be changed a little, with their labels. Case and white space don't count.
NOTICES = {
    "licensed under the apache license, version 2.0": "apache-2.0-notice",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit-notice",
    "redistribution and use in source and binary forms, with or without modification": "bsd-notice",
    "under the terms of the gnu general public license": "gpl-notice",
    "subject to the terms of the mozilla public license": "mpl-notice",
    "released under the mit license": "mit-release",
    "this work is licensed under a creative commons attribution": "cc-by-notice",
}

# One edit (a character added, left out or changed) for so many characters of a notice.
CHARACTERS_PER_EDIT = 12


def _phrase_pattern() -> re.Pattern[bytes]:
    phrases = b"|".join(rb"(" + (_BETWEEN + rb"+").join(p.encode().split()) + rb")" for p in PHRASES)
    return re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + phrases + rb")(?![0-9a-z\x80-\xff])")


class NoticeSearch:
    """Finds the notices in texts whose A-Z are lower-cased."""

    def __init__(self, notices: dict[str, str]):
        self.notices, self.seeds = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // CHARACTERS_PER_EDIT
            search = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")
            self.notices.append((notice, label, edits, search))
            cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(notice[start:end], []).append((number, end))
        for seed, ends in places.items():
            self.seeds.add_word(seed, ends)
        self.seeds.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, str, int]]:
        """(start, end, label, edits) of each notice; white space of any length counts as one space."""
        words = text.split()
        folded = " ".join(words)
        windows: dict[int, list[list[int]]] = {}
        for last, ends in self.seeds.iter(folded):
            for number, seed_end in ends:
                notice, _, edits, _ = self.notices[number]
                start = max(0, last + 1 - seed_end - edits)
                end = min(len(folded), last + 1 - seed_end + len(notice) + edits)
                own = windows.setdefault(number, [])
                if own and start <= own[-1][1]:
                    own[-1] = [min(start, own[-1][0]), max(end, own[-1][1])]
                else:
                    own.append([start, end])
        found = [
            (m.start(), m.end(), self.notices[number][1], sum(m.fuzzy_counts))
            for number, spans in windows.items()
            for start, end in spans
            for m in self.notices[number][3].finditer(folded, start, end)
        ]
        if not found:
            return []
        starts = np.array([m.start() for m in re.finditer(r"\S+", text)])
        folded_starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])

        def place(at: int) -> int:
            word = np.searchsorted(folded_starts, at, side="right") - 1
            return int(starts[word] + at - folded_starts[word])

        return sorted((place(start), place(end - 1) + 1, label, edits) for start, end, label, edits in found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrase, search = _phrase_pattern(), NoticeSearch(NOTICES)
    labels = list(PHRASES.values())
    notice_kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("edits", pa.int64())])
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
    for part, texts in slices(batches):
        words = find_words(texts, ENDS_WORD)
        data, (_, at) = words.data.tobytes(), text_bytes(texts)
        rows = []
        for k in range(len(texts)):
            # Cut out, so that a phrase at the start isn't held against the text before.
            first, own = int(at[k]), data[at[k] : at[k + 1]]
            places = [
                (int(np.searchsorted(words.start, first + m.start()) - words.first[k]), labels[m.lastindex - 1])
                for m in (phrase.finditer(own) if b"license" in own else ())
            ]
            notices = search.spans(own.decode())
            base = sorted({label for _, label in places})
            every = sorted({*base, *(n[2] for n in notices)})
            best = max([1.0] * bool(places) + [1 - n[3] / max(1, n[1] - n[0]) for n in notices], default=0.0)
            starts = [p for p, _ in places]
            rows.append((
                len(places), min(starts, default=None), max(starts, default=None), ",".join(base), ",".join(every),
                max(0.0, best), [dict(zip(("start", "end", "label", "edits"), n)) for n in notices],
            ))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64(), pa.list_(notice_kind)]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.first)), *columns], names)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licenses it names and the notices it holds.

    Returns doc_id, n_words, n_base (places of the exact phrases), first_word and last_word
    (their smallest and largest start, in words from 0), base_labels and labels (sorted,
    comma-joined), score (1 for an exact phrase, less for each edit of a notice, 0 for none)
    and `notices` (start and end in code points, label, edits). Null texts count as empty.
    """
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _scan,
        f"doc_id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_base long, first_word long, "
        "last_word long, base_labels string, labels string, score double, "
        "notices array<struct<start: long, end: long, label: string, edits: long>>",
    )
