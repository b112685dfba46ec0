"""Exact search for the vectors with the largest inner products, over a pivot-distance index.

With one more component each, chosen so that all vectors have the same length, a large inner
product means a small distance. Every vector is keyed by its nearest pivot and its distance
to it, and the index holds blocks of neighbouring keys. By the triangle inequality a ring of a
block is at least as far from a query as their distances to the pivot differ. Rings are
searched from the nearest on, and those that can't hold a better vector are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.sources.lake import shared_root

# Vectors that pivots are drawn from, and whose scores give each query a first bound. Every vector is indexed.
SAMPLE = 1024
PIVOTS = 32
BLOCK_ROWS = 8192
RING_ROWS = 512
QUERY_ROWS = 1024


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and floor(scale * component) of each vector as binary; vectors with a null or no finite component go."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for key, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if key is None or not values.is_valid or values.values.null_count:
                    continue
                numbers = np.floor(scale * values.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(numbers).all():
                    ids.append(key)
                    found.append(numbers.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, vector binary")


def _matrix(values: list[bytes], size: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * size, b"\0") for v in values), np.float64).reshape(len(values), size)


def _lifted(rows: np.ndarray, length: float) -> np.ndarray:
    """The rows with one more component, so that the squares of each sum up to `length`."""
    return np.column_stack([rows, np.sqrt(np.maximum(length - (rows**2).sum(axis=1), 0))])


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, ties to smaller ids."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def top_inner_products(
    spark: SparkSession, vectors: DataFrame, is_query: str = "vec_id % 100 = 0", count: int = 10, scale: int = 1024
) -> DataFrame:
    """The `count` other vectors with the highest inner product for each query, exactly.

    `vectors` has vec_id (unique) and embedding (array of numbers); the condition `is_query`
    on vec_id names the queries. Components become floor(scale * component), so scores are
    whole numbers. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Vectors that are null or hold a null or non-finite component take no part,
    shorter vectors count as ending in zeros. An empty table gives no rows.
    """
    shared_root(spark)
    whole = whole_vectors(vectors, scale).checkpoint()

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(v, np.float64) for v in batch.column("vector").to_pylist()]
            size, length = max(map(len, rows), default=0), max((float(r @ r) for r in rows), default=0.0)
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([length])], ["size", "length"])

    size, length = whole.mapInArrow(facts, "size long, length double").agg(F.max("size"), F.max("length")).first()
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    size, length = size or 0, length or 0.0
    known_ids, known = np.array([r["vec_id"] for r in sample], np.int64), _matrix([bytes(r["vector"]) for r in sample], size)
    pivots = _lifted(known[:PIVOTS], length)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lifted(_matrix(batch.column("vector").to_pylist(), size), length), pivots)
                near = away.argmin(axis=1)
                columns = [*batch.columns, pa.array(near), pa.array(away[np.arange(len(near)), near])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "pivot", "distance"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("pivot").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(near)) + 1), len(near)] if len(near) else [0]
            for first, end in zip(cuts, cuts[1:]):
                for at in range(first, end, BLOCK_ROWS):
                    own = batch.slice(at, min(BLOCK_ROWS, end - at))
                    rows = _matrix(own.column("vector").to_pylist(), size)
                    values = [own.column("vec_id").to_numpy().tobytes(), own.column("distance").to_numpy().tobytes(), rows.tobytes()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(near[at])]), *(pa.array([v], pa.binary()) for v in values)],
                        ["pivot", "ids", "distances", "rows"],
                    )

    # The id in the sort key lets a pivot with very many vectors, even equal ones, spread over tasks.
    index = (
        whole.mapInArrow(keyed, "vec_id long, vector binary, pivot long, distance double")
        .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
        .mapInArrow(blocks, "pivot long, ids binary, distances binary, rows binary")
        .checkpoint()
    )

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                own = batch.slice(at, QUERY_ROWS)
                ids, rows = own.column("vec_id").to_numpy(), _matrix(own.column("vector").to_pylist(), size)
                scores = rows @ known.T
                scores[ids[:, None] == known_ids] = -np.inf
                least = np.full(len(ids), -np.inf)
                if len(known) >= count:
                    least = np.partition(scores, len(known) - count, axis=1)[:, len(known) - count]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.tobytes()], pa.binary()) for v in (ids, rows, least)], ["query_ids", "query_rows", "least"]
                )

    queries = whole.filter(is_query).mapInArrow(packs, "query_ids binary, query_rows binary, least binary").checkpoint()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, away = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["distances"], np.float64)
                rows = np.frombuffer(row["rows"], np.float64).reshape(len(ids), size)
                names, least = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["least"], np.float64).copy()
                asked = np.frombuffer(row["query_rows"], np.float64).reshape(len(names), size)
                own = _distances(_lifted(asked, length), pivots[row["pivot"] : row["pivot"] + 1])[:, 0]
                starts = np.arange(0, len(ids), RING_ROWS)
                low, high = away[starts], away[np.minimum(starts + RING_ROWS, len(ids)) - 1]
                gap = np.maximum(np.maximum(low - own[:, None], own[:, None] - high), 0)
                # A distance bounds the inner product from above; the margin covers rounding.
                most = length - gap**2 / 2 + 1e-6 * (1 + length)
                found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(names)
                for ring in np.argsort(gap.min(axis=0), kind="stable"):
                    open_ = np.flatnonzero(most[:, ring] >= least)
                    part = slice(starts[ring], starts[ring] + RING_ROWS)
                    scores = asked[open_] @ rows[part].T
                    for k, values in zip(open_, scores):
                        better = np.flatnonzero((values >= least[k]) & (ids[part] != names[k]))
                        if len(better):
                            both = np.append(found[k][0], ids[part][better]), np.append(found[k][1], values[better])
                            best = _best(both[1], both[0], count)
                            found[k] = both[0][best], both[1][best]
                            if len(best) == count:
                                least[k] = max(least[k], found[k][1][-1])
                sizes = [len(f[0]) for f in found]
                columns = np.repeat(names, sizes), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    # Blocks of queries meet blocks of the index, not rows meeting rows.
    found = index.crossJoin(queries).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
