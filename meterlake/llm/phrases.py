"""Collocations: phrases whose words occur together far more often than by chance.

Counts of phrases come from suffix trees cut off at five words. The tree of a whole corpus
fits nowhere, so it is partitioned vertically: every suffix belongs to the shortest of its
prefixes that the memory budget allows, and prefixes are grouped until a group fills it. A
group's subtree is built by itself, and the counts of its inner nodes are sums over its leaves.

No phrase is more frequent than the rarest of its words. So a prefix that ends with a word
within the budget is within it, too, and only the few words beyond the budget must be known to
deal out all suffixes. Equal suffixes are counted before they are dealt out, so a passage that
a third of all documents share costs a row for each task and not for each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.batches import starts_of
from meterlake.llm.words import BASE, Words, WordHasher, find_words, mix, slices
from meterlake.sources.lake import shared_root

MOST_WORDS = 5
LEAST_COUNT = 100

# Suffixes in one subtree.
GROUP_SUFFIXES = 2_000_000

# The most frequent words have numbers that all tasks know; suffixes bring the keys of other words along.
NUMBERED_WORDS = 1 << 19

# Bits of the filter for frequent words. It never misses one; rarer words that it lets pass are counted in vain.
FILTER_BITS = 1 << 26

# A piece ends at these; a word also at spaces and tabs.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])

NO_LANGUAGE = "und"


class LanguageWords:
    """The words of a slice of documents, with numbers that differ between languages, and the piece of each."""

    def __init__(self, hasher: WordHasher, part: pa.RecordBatch, texts: pa.LargeStringArray):
        self.words: Words = find_words(texts, ENDS_WORD)
        lang = part.column("lang").cast(pa.string()).fill_null(NO_LANGUAGE).dictionary_encode()
        self.names, self.lang = lang.dictionary, lang.indices.to_numpy()[self.words.text]
        own = hasher(find_words(self.names.cast(pa.large_string()), np.zeros(256, bool), lower=False))
        # A language without a name has no bytes and so no word.
        salt = np.zeros(len(self.names), np.uint64)
        salt[pc.binary_length(self.names).to_numpy(zero_copy_only=False) > 0] = own
        self.keys = mix(hasher(self.words) + mix(salt, 5)[self.lang], 3)
        self.piece = np.cumsum(ENDS_PIECE[self.words.data])[self.words.start] if len(self.words.data) else self.words.start


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for part, texts in slices(batches):
        found = LanguageWords(hasher, part, texts)
        keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
        words = found.words
        at = starts_of(words.end[first] - words.start[first])
        data = words.data[np.arange(at[-1]) + np.repeat(words.start[first] - at[:-1], np.diff(at))]
        text = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(at), pa.py_buffer(data)).cast(pa.string())
        lang = found.names.take(pa.array(found.lang[first]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), lang, text, pa.array(counts)], ["key", "lang", "word", "n"]
        )


def word_filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each `key`, in a filter of fixed size."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    rows = frequent.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(pmod(key, 64) AS int))").alias("bit"))
    rows = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint8)


def passes(word_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(FILTER_BITS - 1)
    return (word_bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Numbers:
    """Numbers of words from 1, the most frequent first. The first `large` of them are beyond the budget of a group."""

    def __init__(self, keys: np.ndarray, large: int):
        self.keys, self.large = np.append(np.uint64(0), keys), large
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of `keys`, and the key of every number. Unknown words come after the known ones."""
        numbers, known = np.zeros(len(keys), np.int32), np.zeros(len(keys), bool)
        if len(self.sorted):
            at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
            known = self.sorted[at] == keys
            numbers[known] = self.order[at[known]] + 1
        others, at = np.unique(keys[~known], return_inverse=True)
        numbers[~known] = len(self.keys) + at
        return numbers, np.concatenate([self.keys, others])


def merge(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct row of numbers once and in order, with the sum of its counts."""
    wide = rows.astype(np.int64)
    order = np.lexsort((wide[:, 4], wide[:, 2] << 32 | wide[:, 3], wide[:, 0] << 32 | wide[:, 1]))
    rows = rows[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
    return rows[first], np.add.reduceat(counts[order], first) if len(first) else counts


def suffixes(found: LanguageWords, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of two to five words of one piece, a row of numbers each (0: none), and how often each occurs.

    They end before a word that has the number 0.
    """
    text, piece, frequent = found.words.text, found.piece, numbers > 0
    goes_on = frequent[:-1] & frequent[1:] & (text[:-1] == text[1:]) & (piece[:-1] == piece[1:])
    first = np.flatnonzero(goes_on)
    rows = np.zeros((len(first), MOST_WORDS), np.int32)
    rows[:, 0], rows[:, 1] = numbers[first], numbers[first + 1]
    open_ = np.arange(len(first))
    for k in range(2, MOST_WORDS):
        last = first[open_] + k - 1
        open_ = open_[(last < len(goes_on)) & goes_on[np.minimum(last, len(goes_on) - 1)]] if len(open_) else open_
        rows[open_, k] = numbers[first[open_] + k]
    return merge(rows, np.ones(len(rows), np.int64))


def pack_rows(rows: np.ndarray) -> bytes:
    """Rows of numbers with all first bytes together, then all second ones and so on: sorted rows then compress well."""
    return np.ascontiguousarray(rows, "<u4").view(np.uint8).T.tobytes()


def unpack_rows(packed: bytes, width: int = MOST_WORDS + 1) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4 * width, -1).T).view("<u4").astype(np.int64)


def _deal(word_bits, shared, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Suffixes with their counts, packed by group, and the keys of words without a shared number."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), shared.value
        for part, texts in slices(batches):
            found = LanguageWords(hasher, part, texts)
            frequent = passes(word_bits.value, found.keys)
            numbers = np.zeros(len(frequent), np.int32)
            numbers[frequent], keys = known(found.keys[frequent])
            rows, counts = suffixes(found, numbers)
            prefix, open_ = keys[rows[:, 0]], rows[:, 0] <= known.large
            for k in range(1, MOST_WORDS):
                prefix[open_] = mix(prefix[open_] * np.uint64(BASE) + keys[rows[open_, k]])
                open_ &= (rows[:, k] > 0) & (rows[:, k] <= known.large)
            group = (mix(prefix, 4) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group, rows = group[order], np.column_stack([rows[order], counts[order]])
            cuts = np.flatnonzero(np.append(np.diff(group, prepend=-1), 1))
            others, packed = [], []
            for a, b in zip(cuts, cuts[1:]):
                own = rows[a:b]
                other = own[:, :MOST_WORDS] >= len(known.keys)
                used = np.empty(0, np.int64)
                if other.any():
                    used, at = np.unique(own[:, :MOST_WORDS][other], return_inverse=True)
                    own[:, :MOST_WORDS][other] = len(known.keys) + at
                others.append(keys[used].tobytes())
                packed.append(pack_rows(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[cuts[:-1]]), pa.array(others, pa.binary()), pa.array(packed, pa.binary())], ["part", "others", "suffixes"]
            )

    return deal


def _subtree(shared, least_count: int) -> Callable[[pa.Table], pa.Table]:
    """The inner nodes and leaves of a group's suffixes: phrases with their counts."""

    def build(part: pa.Table) -> pa.Table:
        known = shared.value
        others = [np.frombuffer(value, np.uint64) for value in part["others"].to_pylist()]
        own, at = np.unique(np.concatenate(others), return_inverse=True)
        keys = np.concatenate([known.keys, own])
        lists, counts = [], []
        for value, first in zip(part["suffixes"].to_pylist(), starts_of([len(x) for x in others])):
            rows = unpack_rows(value)
            other = rows[:, :MOST_WORDS] >= len(known.keys)
            rows[:, :MOST_WORDS][other] = len(known.keys) + at[first + rows[:, :MOST_WORDS][other] - len(known.keys)]
            lists.append(rows[:, :MOST_WORDS].astype(np.int32))
            counts.append(rows[:, MOST_WORDS])
        rows, counts = merge(np.concatenate(lists), np.concatenate(counts))
        # Words beyond the budget are prefixes of several groups, each of which has a part of their count.
        spread = rows[:, 0] <= known.large
        opens = np.ones(len(rows), bool)
        opens[1:] = rows[1:, 0] != rows[:-1, 0]
        phrases, totals = [], []
        for k in range(1, MOST_WORDS):
            opens[1:] |= rows[1:, k] != rows[:-1, k]
            nodes = np.flatnonzero(opens)
            total = np.add.reduceat(counts, nodes)
            chosen = (rows[nodes, k] > 0) & (spread[nodes] | (total >= least_count))
            phrases.append(keys[rows[nodes[chosen], : k + 1]].reshape(-1))
            totals.append(total[chosen])
            spread &= rows[:, k] <= known.large
        ends = starts_of(np.repeat(np.arange(2, MOST_WORDS + 1), [len(x) for x in totals]))
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(phrases).view(np.int64)))
        return pa.table({"phrase": found, "a": pa.array(np.concatenate(totals))})

    return build


def phrase_counts(spark: SparkSession, docs: DataFrame, words: DataFrame, least_count: int = LEAST_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """`phrase` (two to five word keys) and `a`, how often it occurs, of all phrases with `least_count` or more.

    `words` has the `key` and number `n` of the frequent words.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = -(-2 * total // group_suffixes) or 1
    known = words.orderBy(F.desc("n"), "key").limit(NUMBERED_WORDS).select("key", "n").toArrow()
    large = int((known["n"].to_numpy() > group_suffixes).sum())
    shared = spark.sparkContext.broadcast(Numbers(known["key"].to_numpy().view(np.uint64), large))
    word_bits = spark.sparkContext.broadcast(word_filter(words))
    dealt = docs.select("lang", "text").mapInArrow(_deal(word_bits, shared, groups), "part long, others binary, suffixes binary")
    nodes = dealt.groupBy("part").applyInArrow(_subtree(shared, least_count), "phrase array<long>, a long")
    return nodes.groupBy("phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= least_count)


def collocations(
    spark: SparkSession, docs: DataFrame, most: int = 2000, least_count: int = LEAST_COUNT, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """The `most` strongest phrases of every language, by rank.

    `docs` has text and lang (null: `und`); other columns are not read. Words are lower-cased
    (A-Z) runs without white space, and no phrase goes beyond punctuation or a line's end. A
    phrase has two to five words and occurs `a` >= `least_count` times. Cut in two, its parts
    occur `l` and `r` times, and its score is 1000 * a * n / (l * r), with `n` words in the
    language; the cut with the lowest score counts, of equal ones the first. Phrases that only
    occur inside a longer one are left out. Ties are ordered by `a`, then by the phrase's
    bytes. Null and empty texts have no phrases; an empty table gives no rows.
    """
    shared_root(spark)
    counted = docs.select("lang", "text").mapInArrow(_count_words, "key long, lang string, word string, n long")
    counted = counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counted.filter(F.col("n") >= least_count)
    phrases = phrase_counts(spark, docs, words, least_count, group_suffixes).checkpoint()

    parts = words.select(F.array("key").alias("part"), F.col("n").alias("found")).union(phrases)
    size = F.size("phrase")
    both = F.array(F.slice("phrase", F.lit(1), F.col("k")), F.slice("phrase", F.col("k") + 1, size - F.col("k")))
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("phrase", "a", "k", F.posexplode(both).alias("side", "part"))
    cuts = cuts.join(parts, "part").groupBy("phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("found"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("found"))).alias("r")
    ).checkpoint()
    # A phrase that occurs only inside a longer one does so inside one with a single word more.
    inside = F.array(
        F.when((F.col("k") == size - 1) & (F.col("l") == F.col("a")), F.slice("phrase", F.lit(1), size - 1)),
        F.when((F.col("k") == 1) & (F.col("r") == F.col("a")), F.slice("phrase", F.lit(2), size - 1)),
    )
    inside = cuts.filter(size > 2).select(F.explode(inside).alias("phrase")).filter("phrase IS NOT NULL").distinct()
    first_word = words.select(F.col("key").alias("first"), "lang")
    wide = "decimal(38,0)"
    score = F.expr(f"cast((1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0))) AS {wide}) div cast(cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)) AS {wide})")
    scored = cuts.join(inside, "phrase", "left_anti").join(first_word, F.get("phrase", F.lit(0)) == F.col("first")).join(sizes, "lang")
    scored = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r")
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most).drop("rank")
    spelled = best.select("*", F.posexplode("phrase").alias("at", "key")).join(words.select("key", "word"), "key")
    spelled = spelled.groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text")).cast("long")
    return spelled.withColumn("rank", rank).filter(F.col("rank") <= most).select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"
    )
