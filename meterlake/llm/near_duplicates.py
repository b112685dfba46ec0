"""Groups of near-duplicate documents by MinHash sketches and exact comparison.

1. Every document's set of word shingles gets a fast similarity sketch, cut into bands.
   Documents with the same set are one class, which its smallest id stands for.
2. Classes with an equal band are candidates. They are joined into candidate groups
   through the smallest class of each band, so a band with many classes costs one row each.
3. The shingle sets of a candidate group meet in one or, for large groups, several parts,
   where an inverted index counts the shingles that sets share. Links are decided on the
   full sets. No pairs are written, only which component a document belongs to.
4. In a group of several parts, a few of its documents visit every part and tie most of the
   group together. What is not in the group's main component afterwards is dealt into blocks,
   and every block is compared with every part, so no link is lost and no task holds more
   than a part and a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.shingles import shingle_sets, sketches
from meterlake.llm.words import WordHasher, find_words, slices
from meterlake.sources.lake import shared_root

# 42 bands of 6 coordinates: a pair of similarity 0.8 shares no band with a chance of 3 in a million.
SKETCH_SIZE = 256
BAND_SIZE = 6

# Shingles of a candidate group that one task compares at once.
PART_SHINGLES = 1_000_000


def _prints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part, texts in slices(batches):
            words = find_words(texts)
            values, starts = shingle_sets(words, hasher(words), shingle)
            sizes = np.diff(starts)
            bands = SKETCH_SIZE // BAND_SIZE
            keys = sketches(values, starts, SKETCH_SIZE)[:, : bands * BAND_SIZE].reshape(len(texts), bands, BAND_SIZE)
            factors = np.uint64(0xD6E8FEB86659FD93) ** np.arange(1, BAND_SIZE + 1, dtype=np.uint64)
            keys = (keys * factors).sum(axis=2) + np.arange(bands, dtype=np.uint64)
            sets = [
                hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(starts, starts[1:])
            ]
            keys[sizes == 0] = 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(sets, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return make


def _sets(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part, texts in slices(batches):
            words = find_words(texts)
            values, starts = shingle_sets(words, hasher(words), shingle)
            sets = pa.array([values[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("candidates"), pa.array(np.diff(starts)), sets],
                ["doc_id", "candidates", "n_shingles", "shingles"],
            )

    return make


class SharedShingles:
    """Counts how many shingles a set has in common with each of many sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        values, self.owners = values[order], owners[order]
        self.first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        self.values, self.first = values[self.first], np.append(self.first, len(values))

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The sets whose Jaccard similarity to the query is at least `percent` in a hundred."""
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        at = at[self.values[at] == query]
        lengths = self.first[at + 1] - self.first[at]
        ends = np.cumsum(lengths)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[at] - ends + lengths, lengths)
        shared = np.bincount(self.owners[rows], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(query) - shared))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component.

    Sets already tied to the first one need no search of their own: a link between two
    components has an end outside the first one's, and that end is searched for.
    """
    over = np.arange(len(sets))
    index = SharedShingles(sets)
    for k, own in enumerate(sets):
        if k and over[k] == over[0]:
            continue
        tied = np.unique(over[index.linked(own, percent)])
        if len(tied) > 1:
            over[np.isin(over, tied)] = tied[0]
    return over


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def _link_within(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by("doc_id")
        over = linked_sets(_arrays(part["shingles"]), percent)
        return pa.table({"a": part["doc_id"], "b": part["doc_id"].take(pa.array(over))})

    return link


def _link_visitors(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(part: pa.Table) -> pa.Table:
        ids, components = part["doc_id"].to_numpy(), part["component"].to_numpy()
        visits, sets = part["visits"].to_numpy(), _arrays(part["shingles"])
        own, visitors = np.flatnonzero(~visits), np.flatnonzero(visits)
        found: list[tuple[int, int]] = []
        if len(own):
            index = SharedShingles([sets[k] for k in own])
            for k in visitors:
                found += [(ids[k], c) for c in np.unique(components[own[index.linked(sets[k], percent)]])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return link


def link_candidates(spark: SparkSession, members: DataFrame, percent: int = 80, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Components of all links inside candidate groups, as `node` and `component`.

    `members`: doc_id, candidates (the group, named by a member), n_shingles, shingles.
    """
    size = members.groupBy("candidates").agg(
        F.ceil(F.sum("n_shingles") / part_shingles).cast("long").alias("parts"), F.count("*").alias("documents")
    )
    dealt = members.join(size, "candidates").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    columns = ["candidates", "part", "doc_id", "shingles"]
    large = dealt.filter("parts > 1")
    guides = large.filter("doc_id = candidates OR pmod(xxhash64(doc_id, 1), documents) < 8")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    guides = guides.withColumn("own", F.col("part")).withColumn("part", every_part).filter("part != own")
    links = dealt.select(columns).union(guides.select(columns)).groupBy("candidates", "part").applyInArrow(
        _link_within(percent), "a long, b long"
    ).checkpoint()
    found = connected_components(spark, links)
    if large.isEmpty():
        return found
    placed = large.join(found, F.col("doc_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    sizes = placed.groupBy("candidates", "component").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("n_shingles"))
    main = sizes.groupBy("candidates").agg(
        F.max_by(F.struct("component", "n_shingles"), "documents").alias("main"), F.sum("n_shingles").alias("all_shingles")
    ).select(
        "candidates", F.col("main.component").alias("main"),
        F.ceil((F.col("all_shingles") - F.col("main.n_shingles")) / part_shingles).cast("long").alias("blocks"),
    ).filter("blocks > 0")
    placed = placed.join(main, "candidates")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    visitors = placed.filter("component != main").withColumn("part", every_part).withColumn(
        "block", F.expr("pmod(xxhash64(doc_id, 2), blocks)")
    )
    columns += ["component", "block"]
    more = placed.withColumn("block", every_block).select(*columns, F.lit(False).alias("visits")).union(
        visitors.select(*columns, F.lit(True))
    )
    more = more.groupBy("candidates", "part", "block").applyInArrow(_link_visitors(percent), "a long, b long")
    return connected_components(spark, links.union(more))


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    part_shingles: int = PART_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document with the smallest id it is linked to, directly or through others.

    Documents are linked if their sets of `shingle`-word shingles (A-Z lower-cased) have a
    Jaccard similarity of `percent` in a hundred or more. Returns doc_id, n_shingles,
    component_id and kept (the document is its component's smallest). A null or empty text
    is linked with nothing, a text of fewer words is one shingle. Ids are whole numbers that
    name one document each; a row without an id is its own component, which is null, and is
    kept. Other columns are not read.
    """
    shared_root(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = texts.mapInArrow(
        _prints(shingle), "doc_id long, n_shingles long, set_key binary, bands array<long>"
    ).checkpoint()
    classes = prints.filter("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")
    )
    bands = classes.select("class_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low < high")
    edges = bands.join(shared, "band").select(F.col("class_id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(spark, edges).select(F.col("node").alias("doc_id"), F.col("component").alias("candidates"))
    members = texts.join(groups, "doc_id").mapInArrow(
        _sets(shingle), "doc_id long, candidates long, n_shingles long, shingles binary"
    ).checkpoint()
    links = link_candidates(spark, members, percent, part_shingles)
    components = classes.select("set_key", "class_id").join(links, F.col("class_id") == F.col("node"), "left")
    return (
        prints.drop("bands")
        .join(components, "set_key", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id; all columns stay.

    Of rows that repeat both id and text one is kept. Rows without an id all stay.
    """
    dropped = near_duplicates(spark, docs, shingle, percent).filter("NOT kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_apart", apart).dropDuplicates(["doc_id", "text", "_apart"]).select(docs.columns)
