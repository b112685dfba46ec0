"""Running maxima and minima over long groups, spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(
    rows: DataFrame,
    name: str,
    pick: Callable[[Column], Column],
    value: Column,
    blocks: tuple[str, str],
    order: list[Column],
    own_row: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Adds `pick` (F.max or F.min) of `value` over all rows of a group that come before a row.

    `blocks` names the group and a column that cuts it into blocks in the same order, such as the
    day of a time. A window orders the rows of one block only; what earlier blocks add comes from
    one row for each. `own_row` includes the row itself. With `backwards`, `order` is a falling
    one, and later blocks come first.
    """
    group, block = blocks
    either = F.greatest if pick is F.max else F.least
    first = Window.unboundedPreceding
    within = Window.partitionBy(*blocks).orderBy(*order).rowsBetween(first, 0 if own_row else -1)
    before = Window.partitionBy(group).orderBy(F.desc(block) if backwards else F.asc(block)).rowsBetween(first, -1)
    totals = rows.groupBy(*blocks).agg(pick(value).alias("_of_block"))
    totals = totals.select(*blocks, pick(F.col("_of_block")).over(before).alias("_before"))
    found = rows.withColumn("_within", pick(value).over(within)).join(totals, list(blocks))
    return found.withColumn(name, either("_within", "_before")).drop("_within", "_before")
