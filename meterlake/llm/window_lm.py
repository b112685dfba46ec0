"""Scores documents by how well each word is predicted from the words on both sides of it.

A small network sees the words around a masked one and gives the masked word's log probability;
a document's score is the sum over its words, its pseudo-log-likelihood. The corpus decides how
much the network knows: its vocabulary grows with the root of the number of words, as the number
of different words in a language does, and its window with their logarithm. For a word outside the
vocabulary, the network predicts its shape (length and kinds of characters); the word's share of
that shape comes from how often it occurs in all texts, which Spark counts without a bound.

The network is trained in numpy, in the tasks that read the texts. Each task starts from the same
weights, learns from all of its texts, and returns only the weights of words that it met; Spark
averages them word by word. Training is by noise contrast: the network tells each word from words
drawn at random, which makes its scores log probabilities without a sum over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt, log10

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.words import WordHasher, find_words, slices

# Token 0 stands for a text's edge; shapes follow; the rest are the words of the vocabulary.
SHAPES = 6 * 4
HIDDEN = 16
NOISE = 32
BATCH = 2048
LEARNING_RATE = 0.1


@dataclass
class Vocabulary:
    """Sorted hashes of the known words, each token's share of all words, and how often other words of each shape occur."""

    words: np.ndarray
    shares: np.ndarray
    others: np.ndarray
    window: int


def _hashed(texts: pa.Array, hasher: WordHasher):
    """The lower-cased words of the texts with their hashes and shape tokens."""
    words = find_words(texts)
    data = words.data
    counts = np.zeros((2, len(data) + 1), np.int32)
    digit = (data >= 0x30) & (data <= 0x39)
    for row, found in zip(counts, (digit, (data < 0x61) & ~digit)):
        np.cumsum(found, out=row[1:])
    digits, marks = (row[words.end] - row[words.start] for row in counts)
    length = np.digitize(words.end - words.start, [3, 5, 7, 10, 16])
    return words, hasher(words), 1 + length * 4 + 2 * (digits > 0) + (marks > 1)


def vocabulary_size(n_words: int) -> int:
    """Words that the network knows: twice the root of the corpus, and 16384 that small corpora need."""
    return (1 << 14) + 2 * isqrt(n_words)


def window_size(n_words: int) -> int:
    """Words seen on each side: one for every thousandfold growth of the corpus."""
    return max(1, int(log10(max(n_words, 1)) / 3))


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    """The most frequent words of all texts that occur at least twice, with their counts."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for _, texts in slices(batches):
            _, hashes, shape = _hashed(texts, hasher)
            found, at, times = np.unique(hashes, return_index=True, return_counts=True)
            columns = [pa.array(found.view(np.int64)), pa.array(shape[at]), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "shape", "times"])

    found = docs.select("text").mapInArrow(counts, "word long, shape long, times long")
    words = found.groupBy("word", "shape").agg(F.sum("times").alias("times")).persist(StorageLevel.DISK_ONLY)
    shapes = words.groupBy("shape").agg(F.sum("times").alias("times")).toArrow()
    n_words = sum(shapes["times"].to_pylist())
    known = words.where("times > 1").orderBy(F.desc("times"), "word").limit(vocabulary_size(n_words)).toArrow()
    words.unpersist()

    hashes, times, shape = known["word"].to_numpy().view(np.uint64), known["times"].to_numpy(), known["shape"].to_numpy()
    order = np.argsort(hashes)
    others = -np.bincount(shape, times, 1 + SHAPES)
    others[shapes["shape"].to_numpy()] += shapes["times"].to_numpy()
    weights = np.concatenate([others, times[order]]) + 0.5
    return Vocabulary(hashes[order], weights / weights.sum(), others, window_size(n_words))


def _tokens(texts: pa.Array, hasher: WordHasher, known: np.ndarray):
    """The words of the texts, their hashes and their tokens."""
    words, hashes, token = _hashed(texts, hasher)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        token = np.where(known[at] == hashes, 1 + SHAPES + at, token)
    return words, hashes, token


def _stretches(count: int, window: int) -> Iterator[tuple[slice, slice]]:
    """Words to handle at once, with the neighbours that they need on both sides, and which of them are no mere neighbours."""
    for start in range(0, count, BATCH):
        first, end = max(0, start - window), min(count, start + BATCH)
        yield slice(first, min(count, end + window)), slice(start - first, end - first)


class WindowNetwork:
    """Predicts a masked token from the tokens around it.

    Each token has one row of weights: what it says to the words after it, what it says to the
    words before it, how it answers to what its neighbours say, and how likely it is by itself.
    """

    def __init__(self, shares: np.ndarray, window: int, weights: np.ndarray | None = None):
        self.window = window
        self.log_shares = np.log(shares).astype(np.float32)
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, (len(shares), 3 * HIDDEN + 1)).astype(np.float32)
            weights[:, 2 * HIDDEN : 3 * HIDDEN] = 0
            weights[:, -1] = self.log_shares
        self.weights = weights

    def hidden(self, rows: np.ndarray, text: np.ndarray) -> np.ndarray:
        """What the network makes of each word's neighbours in its text; nearer ones weigh more, and edges count as words."""
        before, after = rows[:, :HIDDEN], rows[:, HIDDEN : 2 * HIDDEN]
        first, last = np.split(self.weights[0, : 2 * HIDDEN], 2)
        said = np.zeros((len(rows), HIDDEN), np.float32)
        for k in range(1, self.window + 1):
            same = (text[k:] == text[:-k])[:, None]
            said[k:] += np.where(same, before[:-k], first) / np.float32(k)
            said[:k] += first / np.float32(k)
            said[:-k] += np.where(same, after[k:], last) / np.float32(k)
            said[-k:] += last / np.float32(k)
        return np.tanh(said)

    def log_chances(self, token: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Log probability of each token between its neighbours."""
        rows = self.weights.take(token, axis=0)
        return np.einsum("ij,ij->i", self.hidden(rows, text), rows[:, 2 * HIDDEN : -1]) + rows[:, -1]


class Trainer:
    """Improves a network by noise contrast, with step sizes that shrink as a weight is corrected (Adagrad)."""

    def __init__(self, network: WindowNetwork):
        self.network = network
        self.squares = np.full_like(network.weights, 0.01)
        self.cumulated = np.cumsum(np.exp(network.log_shares, dtype=np.float64))[:-1]
        self.random = np.random.default_rng(1)

    def _step(self, tokens: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        ordered = tokens[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        total = np.add.reduceat(slopes.take(order, axis=0), first, axis=0)
        squares = self.squares.take(ordered[first], axis=0) + total**2
        self.squares[ordered[first]] = squares
        self.network.weights[ordered[first]] -= LEARNING_RATE * total / np.sqrt(squares)

    def learn(self, token: np.ndarray, text: np.ndarray, own: slice = slice(None)) -> None:
        """One step towards telling the words in `own` from noise, given their neighbours."""
        net = self.network
        noise = np.searchsorted(self.cumulated, self.random.random(NOISE), side="right")
        rows, drawn = net.weights.take(token, axis=0), net.weights.take(noise, axis=0)
        answers, noise_answers = rows[:, 2 * HIDDEN : -1], drawn[:, 2 * HIDDEN : -1]
        hidden = net.hidden(rows, text)
        noisiness = net.log_shares + np.float32(np.log(NOISE))
        learnt = np.zeros(len(token), np.float32)
        learnt[own] = 1
        real = np.einsum("ij,ij->i", hidden, answers) + rows[:, -1] - noisiness[token]
        real = -learnt / (1 + np.exp(np.minimum(real, 30)))
        false = hidden @ noise_answers.T + (drawn[:, -1] - noisiness[noise])
        false = learnt[:, None] / (1 + np.exp(np.minimum(-false, 30)))
        said = (real[:, None] * answers + false @ noise_answers) * (1 - hidden**2)

        # One row of slopes for each word, each drawn word, and the edge of a text.
        slopes = np.zeros((len(token) + NOISE + 1, 3 * HIDDEN + 1), np.float32)
        words, edge, ones = slopes[: len(token)], slopes[-1], np.ones(len(token), np.float32)
        for k in range(1, net.window + 1):
            part = said / np.float32(k)
            total = ones @ part
            same = (text[k:] == text[:-k])[:, None]
            for side, heard, into in ((slice(0, HIDDEN), part[k:], words[:-k]), (slice(HIDDEN, 2 * HIDDEN), part[:-k], words[k:])):
                inside = heard * same
                into[:, side] += inside
                edge[side] += total - ones[: len(inside)] @ inside
        words[:, 2 * HIDDEN : -1], words[:, -1] = real[:, None] * hidden, real
        slopes[len(token) : -1, 2 * HIDDEN : -1], slopes[len(token) : -1, -1] = false.T @ hidden, false.sum(axis=0)
        self._step(np.concatenate([token, noise, [0]]), slopes)


def train_network(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The weights of a network that has learnt from every text; tasks' weights count by how often they met a token."""
    spark = docs.sparkSession
    columns = [f"w{k}" for k in range(3 * HIDDEN + 1)]
    shared = spark.sparkContext.broadcast(vocabulary)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hasher = shared.value, WordHasher()
        trainer = Trainer(WindowNetwork(known.shares, known.window))
        times = np.zeros(len(known.shares))
        for _, texts in slices(batches):
            words, _, token = _tokens(texts, hasher, known.words)
            for part, own in _stretches(len(token), known.window):
                trainer.learn(token[part], words.text[part], own)
            times += np.bincount(token, minlength=len(times))
            times[0] += len(texts)
        met = np.flatnonzero(times)
        for start in range(0, len(met), 1 << 14):
            tokens = met[start : start + (1 << 14)]
            values = trainer.network.weights[tokens] * times[tokens, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens), pa.array(times[tokens]), *(pa.array(row.astype(np.float32)) for row in values.T)],
                ["token", "times", *columns],
            )

    learnt = docs.select("text").mapInArrow(train, ", ".join(["token long, times double", *(f"{c} float" for c in columns)]))
    means = learnt.groupBy("token").agg(*((F.sum(c) / F.sum("times")).cast("float").alias(c) for c in columns)).toArrow()
    weights = WindowNetwork(vocabulary.shares, vocabulary.window).weights
    if len(means):
        weights[means["token"].to_numpy()] = np.column_stack([means[c].to_numpy() for c in columns])
    return weights


def rare_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For every different text with words outside the vocabulary: the mean log of how often these occur in all texts.

    Columns: text_key (the text's hash) and log_count. No word is too frequent for one task here,
    since the most frequent ones are in the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part, texts in slices(batches):
            words, hashes, token = _tokens(texts, hasher, shared.value.words)
            rare = token <= SHAPES
            columns = [part.column("text_key").take(pa.array(words.text[rare])), pa.array(hashes[rare].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "word"])

    words = docs.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(found, "text_key long, word long")
    counted = words.withColumn("times", F.count("*").over(Window.partitionBy("word")))
    return counted.groupBy("text_key").agg(F.avg(F.log("times")).alias("log_count"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all of `docs`.

    Returns doc_id, n_tokens, log_likelihood (the sum over all words of the log probability of
    each, given its neighbours) and mean_log_likelihood, which is null for texts without words.
    Null texts count as empty; repeated rows are scored alike. Higher values mean more usual text.
    """
    vocabulary = learn_vocabulary(docs)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, train_network(docs, vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        hasher, network = WordHasher(), WindowNetwork(known.shares, known.window, weights)
        among_others = np.zeros(len(weights))
        among_others[: 1 + SHAPES] = np.log(np.maximum(known.others, 1))
        for part, texts in slices(batches):
            words, _, token = _tokens(texts, hasher, known.words)
            sums = np.zeros((2, len(token) + 1))
            np.cumsum(token <= SHAPES, out=sums[0, 1:])
            sums[1, 1:] -= among_others[token]
            done = 1
            for stretch, own in _stretches(len(token), known.window):
                chances = network.log_chances(token[stretch], words.text[stretch])[own]
                sums[1, done : done + len(chances)] += chances
                done += len(chances)
            np.cumsum(sums[1], out=sums[1])
            rare, likelihood = sums[:, words.first[1:]] - sums[:, words.first[:-1]]
            columns = [part.column("doc_id"), part.column("text_key"), *map(pa.array, (np.diff(words.first), rare, likelihood))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_tokens", "n_rare", "known"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        score, f"doc_id {kind}, text_key long, n_tokens long, n_rare double, known double"
    )
    likelihood = F.col("known") + F.when(F.col("n_rare") > 0, F.col("n_rare") * F.col("log_count")).otherwise(0)
    return (
        scored.join(rare_words(docs, vocabulary), "text_key", "left")
        .select("doc_id", "n_tokens", likelihood.alias("log_likelihood"))
        .withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
    )
