"""Mixing sources to target weights that change over the course of training.

Every source has a weight schedule: a weight at each of some moments of the training, which
runs from 0 to 1, and straight lines between them. Its integral is the source's share of all
words. A source's documents lie one after another in a random but fixed order, and again from
the start as often as the share asks for. Where a document lies in this queue is the amount
that the source must have been asked for before; inverting the integral gives the moment at
which that happens, the document's position in the training. Sorting by position by range
mixes the sources as scheduled, over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.quality_rules import WHITE_SPACE
from meterlake.sources.lake import shared_root

# A document is used at most so many times.
MOST_PASSES = 3

# Parts of a source that are laid one after another; each is ordered by itself.
SOURCE_PARTS = 4096

# Weights of the sources in the order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Runs of other characters than white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def alternating_schedules(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`source`, `moments`, `weights`: sources in the order of their names, null last, take `weights` in turn.

    Every other source starts at one and a half times its weight and ends at half of it, the
    others the other way round, so the mix shifts from the first kind to the second.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    tilt = F.when(place % 2 == 0, 0.5).otherwise(-0.5)
    return sources.select("source", F.array(F.lit(0.0), F.lit(1.0)).alias("moments"), F.array(weight * (1 + tilt), weight * (1 - tilt)).alias("weights"))


def source_targets(sizes: DataFrame, schedules: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words that the mix takes from each source; `sizes` has `source` and `source_size`.

    The targets add up to all words and are in proportion to the integrals of the schedules.
    None exceeds `most_passes` times its source: the excess goes to the others by weight. The
    full sources are those that run out first as all targets rise together. Adds `target`,
    `knots` (moment, weight and integral so far of each corner of the schedule) and `integral`.
    """
    areas = "transform(sequence(1, size(moments) - 1), k -> (moments[k] - moments[k - 1]) * (weights[k] + weights[k - 1]) / 2)"
    planned = schedules.withColumn("_areas", F.expr(areas)).select(F.col("source").alias("_source"), F.expr(
        "transform(moments, (m, k) -> struct(m AS moment, weights[k] AS weight, aggregate(slice(_areas, 1, k), 0D, (s, x) -> s + x) AS before))"
    ).alias("knots"))
    rows = sizes.join(planned, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "integral", F.element_at("knots", -1)["before"]
    )
    most = F.col("source_size") * F.lit(float(most_passes))
    # Sources come in the order in which they run out; what is asked of a source then is `most / integral` for each unit of weight.
    by_end = Window.orderBy(most / F.col("integral"), F.col("source").asc_nulls_last())
    earlier = by_end.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_end.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({
        "_most": most, "_all": F.sum("source_size").over(everything), "_weight": F.sum("integral").over(everything),
        "_full": F.coalesce(F.sum(most).over(earlier), F.lit(0.0)), "_gone": F.coalesce(F.sum("integral").over(earlier), F.lit(0.0)),
    })
    runs_out = F.expr("_full + _most / integral * (_weight - _gone) < _all")
    rows = rows.withColumn("_runs_out", runs_out)
    full = F.coalesce(F.sum(F.when(F.col("_runs_out"), F.col("_most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_runs_out"), F.col("integral"))).over(everything)
    target = F.when(F.col("_runs_out"), F.col("_most")).otherwise(F.least("_most", (F.col("_all") - full) * F.col("integral") / open_weight))
    return rows.withColumn("target", target).select("source", "source_size", "target", "knots", "integral")


def moment_of(asked: Column) -> Column:
    """When the integral of the schedule in `knots` reaches `asked`."""
    last = F.size("knots") - 1
    k = F.least(last, F.greatest(F.lit(1), F.size(F.filter("knots", lambda corner: corner["before"] <= asked))))
    a, b = F.get("knots", k - 1), F.get("knots", k)
    more, width = asked - a["before"], b["moment"] - a["moment"]
    root = F.sqrt(F.greatest(F.lit(0.0), a["weight"] * a["weight"] + 2 * more * (b["weight"] - a["weight"]) / width))
    return a["moment"] + F.when(more <= 0, 0.0).otherwise(F.least(width, 2 * more / (a["weight"] + root)))


def mix_documents(
    spark: SparkSession, docs: DataFrame, schedules: DataFrame | None = None, most_passes: int = MOST_PASSES, seed: int = 42
) -> DataFrame:
    """Every document with the words that the mix takes from it and its positions in the training.

    `docs` needs doc_id, text and source; other columns are not read. `schedules` has `source`,
    `moments` (rising from 0 to 1) and `weights` (positive) for every source; without it, see
    `alternating_schedules`. Returns doc_id, source, `size` (words), `source_size`, `target`,
    `taken` and `positions` (one for each use), sorted by first position; documents that aren't
    used come last. Targets are met to the word: a source's last document is used up to where
    its target ends. Null and empty texts have no words and are not used; a null source is a
    source of its own. The same rows, seed and schedules give the same mix on every run;
    repeated rows have places of their own. An empty table gives no rows.
    """
    shared_root(spark)
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SOURCE_PARTS)).alias("part")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), part).checkpoint()
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = parts.withColumn("part_start", before).checkpoint()
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    plan = source_targets(sizes, alternating_schedules(sizes) if schedules is None else schedules, most_passes)
    plan = plan.withColumnRenamed("source", "_source").checkpoint()
    planned = parts.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), "part_start", "source_size", "target", "knots", "integral"
    )
    rows = sized.join(planned, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    order = Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    rows = rows.withColumn("start", F.col("part_start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    uses = F.expr(f"""filter(transform(sequence(0, {most_passes - 1}), pass -> struct(pass * source_size + start AS at,
        greatest(0L, least(size, cast(round(target) AS long) - pass * source_size - start)) AS words)), use -> use.words > 0)""")
    taken = F.expr("aggregate(uses, 0L, (sum, use) -> sum + use.words)")
    rows = rows.withColumn("uses", uses).withColumn("taken", taken)
    # A use stands where half of its words have been asked for.
    asked = F.transform("uses", lambda use: (use["at"] + use["words"] / 2) / F.col("target") * F.col("integral"))
    rows = rows.withColumn("asked", asked).withColumn("positions", F.transform("asked", moment_of))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document: `position`, doc_id, source, `pass` (from 0), sorted by position."""
    uses = mixed.select("doc_id", "source", F.posexplode("positions").alias("pass", "position"))
    return uses.select("position", "doc_id", "source", "pass").orderBy("position", "doc_id", "pass")
