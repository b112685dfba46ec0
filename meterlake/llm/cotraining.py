"""Quality classifier that learns from few labels by co-training two views of a document.

One view sees the text: what it is made of, its layout and how far it compresses. The other
knows only what is stored about the page: its source, language and size. In each round every view labels the documents that it
is sure of for the other one, over the whole corpus, and both are fitted anew. Their
calibrated log odds are added for the final score.

A view is a ridge regression on the labels. Each task adds up products of features, so a fit
covers all labelled and pseudo-labelled documents whatever their number, and the driver only
receives sums of a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.words import WordHasher, find_words, slices, text_bytes
from meterlake.sources.lake import shared_root

PAIR_FEATURES = 96
LAYOUT_FEATURES = 11
TEXT_FEATURES = PAIR_FEATURES + LAYOUT_FEATURES + 6
NAME_FEATURES = 24
PAGE_FEATURES = NAME_FEATURES + 4

# Bytes of text at which the text view's evidence counts half: short texts say little about themselves.
HALF_EVIDENCE = 200

# Log odds of a good document before it is looked at.
PRIOR_ODDS = 2.0

# Log odds beyond which a view labels a document for the other view.
SURE = 5.0


def text_view(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """What each text is made of: shares of pairs of characters and of kinds of words, and its layout.

    No text has a part in the features of another one.
    """
    words = find_words(texts, lower=False)
    n, data = len(texts), words.data
    owner = np.repeat(np.arange(n), np.diff(words.text_start))
    pairs = (data[:-1].astype(np.int64) * 31 + data[1:] * 7) % PAIR_FEATURES
    sizes = np.diff(words.text_start) + 1.0
    inside = owner[:-1] == owner[1:]
    shares = np.bincount((owner[:-1] * PAIR_FEATURES + pairs)[inside], minlength=n * PAIR_FEATURES).reshape(n, -1) / sizes[:, None]
    hashes = hasher(words)
    first, last = data[words.start], data[words.end - 1]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    letter = lambda b: ((b | 0x20) >= 0x61) & ((b | 0x20) <= 0x7A) | (b >= 0x80)
    capital = lambda b: (b >= 0x41) & (b <= 0x5A)
    second = data[np.minimum(words.start + 1, words.end - 1)]
    kinds = [again, ~letter(first), ~letter(last), capital(first) & capital(second), words.end - words.start > 15]
    counts = np.diff(words.first) + 1.0
    shares = [10 * shares, *(np.bincount(words.text, kind, n)[:, None] / counts[:, None] for kind in kinds)]
    return np.hstack([*shares, layout(texts), np.ones((n, 1))]).astype(np.float32)


def layout(texts: pa.Array) -> np.ndarray:
    """Size, lines and words of each text, and how far it compresses."""
    data, at = text_bytes(texts)
    found = np.zeros((len(texts), LAYOUT_FEATURES), np.float32)
    for k, (start, end) in enumerate(zip(at, at[1:])):
        text, size = data[start:end].tobytes(), float(end - start)
        lines, spaces = text.count(b"\n") + 1, text.count(b" ") + 1
        packed = max(0, len(zlib.compress(text, 1)) - 11) / (size + 1)
        per_word, big = size / spaces, np.log1p(size)
        facts = (packed, packed**2, packed * big, min(per_word, 30) / 10, (min(per_word, 30) / 10) ** 2, big / 10)
        found[k] = (*facts, (big / 10) ** 2, np.log1p(lines) / 5, np.log1p(size / lines) / 10, packed * per_word / 10, np.log1p(spaces) / 10)
    return found


def page_view(source: list[str], language: list[str], size: np.ndarray) -> np.ndarray:
    """What is stored about each page: source, language and size (NaN: unknown)."""
    found = np.zeros((len(source), PAGE_FEATURES), np.float32)
    for k, (name, lang) in enumerate(zip(source, language)):
        found[k, zlib.crc32(name.encode()) % 16] = 0.1
        found[k, 16 + zlib.crc32(lang.encode()) % 8] = 1
    big = np.log1p(np.maximum(np.nan_to_num(size), 0)) / 10
    found[:, NAME_FEATURES:] = np.column_stack([big, big**2, np.isnan(size), np.ones(len(size))])
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for part, texts in slices(batches):
        names = (part.column(c).fill_null("").to_pylist() for c in ("source", "lang"))
        stored = part.column("n_chars").cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        views = text_view(texts, hasher), page_view(*names, stored)
        columns = [pa.array([row.tobytes() for row in view], pa.binary()) for view in views]
        sizes = np.diff(text_bytes(texts)[1])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *columns, pa.array(sizes / (sizes + HALF_EVIDENCE))],
            ["doc_id", "text_view", "page_view", "evidence"],
        )


@dataclass(frozen=True)
class View:
    """A fitted view: its score's weights, and the line that turns a score into log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def odds(self, features: np.ndarray, evidence: np.ndarray | float) -> np.ndarray:
        return np.clip(self.slope * (features @ self.weights) + self.shift, -20, 20) * evidence


def _features(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(batch.column(c).to_pylist()), np.float32).reshape(batch.num_rows, size).astype(np.float64)
        for c, size in (("text_view", TEXT_FEATURES), ("page_view", PAGE_FEATURES))
    ]


def _evidence(batch: pa.RecordBatch) -> tuple[np.ndarray, float]:
    """How much each view's odds count: those of the text less if it is short."""
    return batch.column("evidence").to_numpy(), 1.0


def _summed(described: DataFrame, add) -> np.ndarray:
    """The sum over all documents of `add(features, labels, evidence)`, each of the first and last for both views.

    The sum is an array of fixed size; tasks add up their own rows first.
    """
    def each_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                labels = batch.column("label").cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
                total = total + add(_features(batch), labels, _evidence(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = described.mapInArrow(each_task, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    found = np.zeros(len(rows))
    for place, value in rows:
        found[place] = value
    return found


def fit_views(described: DataFrame, rounds: int = 3) -> list[View] | None:
    """Co-trains the text view and the page view; None if the labels lack good or bad documents."""
    views: list[View] | None = None
    sizes = (TEXT_FEATURES, PAGE_FEATURES)
    for _ in range(rounds):
        def products(features: list[np.ndarray], labels: np.ndarray, evidence: tuple, views=views) -> np.ndarray:
            out = []
            for k, own in enumerate(features):
                target = np.where(labels > 0.5, 1.0, -1.0)
                known = ~np.isnan(labels)
                if views:
                    # The other view speaks where no label is given and it is sure.
                    odds = views[1 - k].odds(features[1 - k], evidence[1 - k])
                    target = np.where(known, target, np.sign(odds))
                    known = known | (np.abs(odds) > SURE)
                for side in (-1.0, 1.0):
                    rows = own[known & (target == side)]
                    out += [(rows.T @ rows).ravel(), rows.sum(axis=0), [len(rows)]]
            return np.concatenate(out)

        sums = _summed(described, products)
        weights, at = [], 0
        for size in sizes:
            squares, means = np.eye(size) * 1e-4, np.zeros(size)
            for side in (-1.0, 1.0):
                block, total, count = np.split(sums[at : at + size * size + size + 1], [size * size, size * size + size])
                if not len(count) or not count[0]:
                    return None
                # Good and bad documents weigh the same, however many there are of either.
                squares += block.reshape(size, size) / count[0]
                means += side * total / count[0]
                at += size * size + size + 1
            weights.append(np.linalg.solve(squares, means))

        def moments(features: list[np.ndarray], labels: np.ndarray, evidence: tuple, weights=weights) -> np.ndarray:
            out = []
            for own, w in zip(features, weights):
                for side in (0.0, 1.0):
                    score = own[labels == side] @ w
                    out += [len(score), score.sum(), (score**2).sum()]
            return np.array(out)

        found = _summed(described, moments).reshape(2, 2, 3)
        views = []
        for w, ((n0, s0, q0), (n1, s1, q1)) in zip(weights, found):
            m0, m1 = s0 / n0, s1 / n1
            spread = max((q0 - n0 * m0**2 + q1 - n1 * m1**2) / (n0 + n1), 1e-3)
            # Scores of either class spread alike around their mean: log odds are a line in the score.
            views.append(View(w, (m1 - m0) / spread, (m0**2 - m1**2) / (2 * spread)))
    return views


def _described(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Both views of every document, with its label or null."""
    size = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double").alias("n_chars")
    views = docs.select("doc_id", "text", F.col("source").cast("string"), F.col("lang").cast("string"), size).mapInArrow(
        _describe,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_view binary, page_view binary, evidence double",
    )
    return views.join(labels, "doc_id", "left")


def classify_documents(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    rounds: int = 3,
    least_odds: float = 0.0,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Every document with the log odds of both views, their combined `quality` (0 to 1) and `kept`.

    `docs` has doc_id, text, source, lang and, if known, n_chars; `labels` has doc_id and 1 for good, 0 for bad
    documents. The views learn from `docs` or, if given, from the documents `learn_from`, which
    may hold bad ones that are gone from `docs`. Documents are kept if the sum of log odds, PRIOR_ODDS included, is at least `least_odds`. Null texts
    and names count as empty. Null labels are ignored; of several labels of a document the
    largest counts. If good or bad labels are missing, nothing can be learnt: the odds are
    null, quality is 1 and every document is kept.
    """
    shared_root(spark)
    labels = labels.groupBy("doc_id").agg(F.max(F.col(label_column).cast("int")).alias("label"))
    described = _described(docs, labels).checkpoint()
    views = fit_views(described if learn_from is None else _described(learn_from, labels).checkpoint(), rounds)
    if views is None:
        return described.select(
            "doc_id", *(F.lit(None).cast("double").alias(c) for c in ("text_odds", "page_odds")),
            F.lit(1.0).alias("quality"), F.lit(True).alias("kept"),
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text, page = (view.odds(own, evidence) for view, own, evidence in zip(views, _features(batch), _evidence(batch)))
            both = text + page + PRIOR_ODDS
            columns = [batch.column("doc_id"), *map(pa.array, (text, page, 1 / (1 + np.exp(-both)), both >= least_odds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_odds", "page_odds", "quality", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(score, f"doc_id {kind}, text_odds double, page_odds double, quality double, kept boolean")


def keep_good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    dropped = classify_documents(spark, docs, labels, **settings).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
