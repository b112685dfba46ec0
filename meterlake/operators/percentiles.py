"""Exact percentiles per group from counts of distinct values.

Equal values are counted before the shuffle. A group that holds a third of all rows then
costs one row for each distinct value, and no task sorts or holds all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group with `n`, its non-null values, and a column for each of `shares`.

    With n sorted values, the percentile p lies at place 1 + (n - 1) * p; between two places it
    is interpolated. The result is a double.
    """
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_count"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    counted = counted.withColumns({"_upto": F.sum("_count").over(upto), "_n": F.sum("_count").over(group)})

    def at(place):
        return F.min(F.when(F.col("_upto") >= place, F.col(value))).cast("double")

    columns = []
    for name, share in shares.items():
        place = (F.col("_n") - 1) * F.lit(float(share)) + 1
        below, above = at(F.floor(place)), at(F.ceil(place))
        columns.append((below + (above - below) * F.max(place - F.floor(place))).alias(name))
    return counted.groupBy(*keys).agg(F.max("_n").alias("n"), *columns)
