"""Approximate aggregates for dashboards that trade a bounded error for speed.

Both run as ordinary hash aggregations with small fixed-size sketches per
group (HyperLogLog++ registers and quantile summaries), so memory per group
does not grow with the number of trips and partial sketches merge across
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketch, as a power of two. Small sets are counted exactly;
# for large ones a 5% error lies several standard deviations out.
DISTINCT_BITS = 14
# Rank accuracy of the quantile summaries: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")


def _distinct(column: str, bits: int) -> Column:
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(bits)))
    return F.coalesce(estimate, F.lit(0)).cast("double")


def approx_active_zones_daily(silver: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Per pickup date: exact trips and estimated distinct pickup and dropoff zones."""
    return silver.groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        _distinct("PULocationID", bits).alias("approx_pickup_zones"),
        _distinct("DOLocationID", bits).alias("approx_dropoff_zones"),
    )


def approx_quantiles(
    silver: DataFrame,
    measures=QUANTILE_MEASURES,
    quantiles=QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """p50, p90 and p99 per pickup month and measure, each an actual value of the data.

    One aggregation computes every measure's summary per month; the result is
    then unpivoted to one row per (month, measure).
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_month = silver.groupBy("pickup_month").agg(
        *[F.percentile_approx(m, qs, accuracy).alias(m) for m in measures]
    )
    rows = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("q")) for m in measures]
    )
    return per_month.select("pickup_month", F.inline(rows)).select(
        "pickup_month",
        "measure",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
