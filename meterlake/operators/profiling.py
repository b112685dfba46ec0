"""Profiling of a raw table: schema, preview, summary statistics and NULL counts.

Each profile is one aggregate pass (or a limit) over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DESCRIBE_COLUMNS = ("fare_amount", "trip_distance", "passenger_count", "tip_amount", "total_amount")


def profile_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and the table's row count."""
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return counted.select(F.inline(F.array(*fields)), "total_rows")


def profile_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows the scan yields, for a look at the data."""
    return df.limit(n)


def profile_describe(df: DataFrame, columns=DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample stddev, min and max per column over non-NULL, non-NaN values."""
    aggs = []
    for i, name in enumerate(columns):
        raw = F.col(name).cast("double")
        v = F.when(~F.isnan(raw), raw)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").alias("value_count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min_value"),
            F.col(f"max{i}").alias("max_value"),
        )
        for i, name in enumerate(columns)
    ]
    return stats.select(F.inline(F.array(*rows)))


def profile_null_counts(df: DataFrame) -> DataFrame:
    """One wide row: the NULL count of every column (NaN is a value, not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
