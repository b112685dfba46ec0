"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `lookup` for broadcast only after checking its size.

    The count reads at most `max_rows + 1` rows of the lookup. Past the bound the
    lookup is returned unmarked, and Spark plans a shuffle join (with AQE free to
    pick a broadcast at run time if the filtered side turns out small).
    """
    seen = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if seen <= max_rows else lookup
