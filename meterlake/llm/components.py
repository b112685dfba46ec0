"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.lake import shared_root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every node of the edges (`a`, `b`) with the smallest node it can reach: `node`, `component`.

    Each turn hangs a node's larger neighbours, then its smaller ones, under its smallest
    neighbour, until all edges lead to a component's smallest node. A turn makes at most as
    many edges as there were. Minima are partly taken before the shuffle, and the joins have
    no state that ties a busy node to one task. Nulls and loops are left out.
    """
    shared_root(spark)
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = small.filter("a > b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
