"""Tables that grow by one slice per stream batch and are merged in tiers.

A batch writes a slice of its own, no larger than what it brought. After every `fanout` slices
of one tier, these are merged into one slice of the next tier. So a row is rewritten once per
tier, a merge reads only the slices that it replaces, and a reader opens fewer than `fanout`
slices per tier, however long the stream has run. Slices are named for the batches they hold
and are never changed once complete; a stop at any point leaves the earlier ones readable, and
replaying the batch makes up for what is missing. Merged slices that a larger one covers are no
longer read and may be expired by the owner of the lake.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.streaming.runtime import child_names, path_exists

FANOUT = 8


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _tier(root: str, tier: int, number: int) -> str:
    return f"{root}/tier={tier}/slice={number}"


def live_slices(spark: SparkSession, root: str, fanout: int = FANOUT, batches: range | None = None) -> list[str]:
    """The fewest complete slices that hold all batches, or those in `batches`, each once."""
    found: list[str] = []
    held: list[range] = []
    tiers = sorted((int(name.removeprefix("tier=")) for name in child_names(spark, root) if name.startswith("tier=")), reverse=True)
    for tier in tiers:
        width = fanout**tier
        names = [name for name in child_names(spark, f"{root}/tier={tier}") if name.startswith("slice=")]
        for number in sorted(int(name.removeprefix("slice=")) for name in names):
            own = range(number * width, (number + 1) * width)
            wanted = batches is None or (own.start >= batches.start and own.stop <= batches.stop)
            if wanted and not any(own.start in other for other in held) and _complete(spark, _tier(root, tier, number)):
                found.append(_tier(root, tier, number))
                held.append(own)
    return found


def read_slices(spark: SparkSession, slices: list[str]) -> DataFrame:
    return spark.read.parquet(*slices)


def add_slice(
    spark: SparkSession, root: str, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], fanout: int = FANOUT
) -> None:
    """Store a batch, and merge the tiers that it fills. `merge` makes one slice's rows from those of several.

    Repeating the call with the same batch changes nothing.
    """
    if not _complete(spark, _tier(root, 0, batch_id)):
        rows.write.mode("overwrite").parquet(_tier(root, 0, batch_id))
    tier = 1
    while (batch_id + 1) % fanout**tier == 0:
        number = batch_id // fanout**tier
        target = _tier(root, tier, number)
        if not _complete(spark, target):
            own = range(number * fanout**tier, batch_id + 1)
            merge(read_slices(spark, live_slices(spark, root, fanout, own))).write.mode("overwrite").parquet(target)
        tier += 1
