"""Refunds and the charges that they reverse: rows that are equal but for the sign of their money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.schema import RAW_COLUMNS

MONEY = RAW_COLUMNS[RAW_COLUMNS.index("fare_amount") :]


def _is_either():
    return F.coalesce((F.col("total_amount") != 0) & ~F.isnan("total_amount"), F.lit(False))


def _signed(sign) -> list:
    """All raw columns, with money times `sign` and zeros without a sign."""
    return [(F.col(c) * sign + F.lit(0.0)).alias(c) if c in MONEY else F.col(c) for c in RAW_COLUMNS]


def _pairs(trips: DataFrame) -> DataFrame:
    """Every different charge, or refund turned into one, with the number of charges, refunds and pairs of both."""
    refund = F.col("total_amount") < 0
    sided = trips.filter(_is_either()).select(*_signed(F.when(refund, -1.0).otherwise(1.0)), refund.cast("long").alias("refund"))
    counts = sided.groupBy(*RAW_COLUMNS).agg(F.sum("refund").alias("refunds"), F.sum(1 - F.col("refund")).alias("charges"))
    return counts.withColumn("reversed", F.least("refunds", "charges"))


def match_refunds(trips: DataFrame) -> DataFrame:
    """Every different refund, shown as the charge it reverses: how often it occurs, the charges like it, and those reversed."""
    return _pairs(trips).filter("refunds > 0")


def standing_trips(trips: DataFrame) -> DataFrame:
    """The raw trips without reversed charges and the refunds that reverse them."""
    sides = F.array(
        F.struct(F.lit(1.0).alias("sign"), (F.col("charges") - F.col("reversed")).alias("left")),
        F.struct(F.lit(-1.0).alias("sign"), (F.col("refunds") - F.col("reversed")).alias("left")),
    )
    left = _pairs(trips).select(*RAW_COLUMNS, F.inline(sides)).filter("left > 0")
    copies = left.select("*", F.explode(F.sequence(F.lit(1), F.col("left").cast("int")))).select(*_signed(F.col("sign")))
    return trips.filter(~_is_either()).select(*RAW_COLUMNS).unionByName(copies)
