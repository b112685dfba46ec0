"""Approximate aggregates against brute force, and the fare model's held-out error."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from meterlake.operators.sketches import approx_active_zones_daily, approx_quantiles
from meterlake.plans import inputs


def test_distinct_zone_estimates_within_5_percent(spark, sf001):
    silver = inputs.silver(spark, sf001)
    exact = {
        r[0]: (r[1], r[2], r[3])
        for r in silver.groupBy(F.to_date("tpep_pickup_datetime"))
        .agg(F.count(F.lit(1)), F.count_distinct("PULocationID"), F.count_distinct("DOLocationID"))
        .collect()
    }
    got = approx_active_zones_daily(silver).collect()
    assert len(got) == len(exact)
    for r in got:
        n, pu, do = exact[r.trip_date]
        assert r.total_trips == n
        assert abs(r.approx_pickup_zones - pu) <= 0.05 * pu
        assert abs(r.approx_dropoff_zones - do) <= 0.05 * do
        assert r.approx_pickup_zones == round(r.approx_pickup_zones)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    silver = inputs.silver(spark, sf001)
    got = approx_quantiles(silver).collect()
    values = {}
    for r in silver.select("pickup_month", *fare_model_measures()).collect():
        for m in fare_model_measures():
            values.setdefault((r.pickup_month, m), []).append(r[m])
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.pickup_month, r.measure)])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in xs
            assert xs[lo - 1] <= v <= xs[hi - 1], (r.pickup_month, r.measure, q)


def fare_model_measures():
    return ("fare_amount", "trip_distance", "trip_duration_minutes")


def _metered_trips(spark, rows):
    """Trips from January to March, in one partition, whose fares follow from their distance."""
    pickup = F.expr("timestampadd(MINUTE, id * 37 % 120000, timestamp_ntz'2024-01-01 00:00:00')")
    return spark.range(0, rows, 1, 1).select(
        pickup.alias("tpep_pickup_datetime"), F.timestamp_add("MINUTE", F.lit(12), pickup).alias("tpep_dropoff_datetime"),
        (F.col("id") % 20 + 1.0).alias("trip_distance"), (3.0 + 2 * (F.col("id") % 20 + 1.0)).alias("fare_amount"),
        F.lit(12.0).alias("trip_duration_minutes"), F.hour(pickup).alias("pickup_hour"), F.dayofweek(pickup).alias("pickup_day_of_week"),
        F.lit(1).alias("passenger_count"), F.lit(1).alias("RatecodeID"),
    )


def test_two_zones_are_never_taken_for_one(spark):
    from pyspark.sql import functions as F

    zones = spark.range(1, 266)
    pairs = zones.join(zones.withColumnRenamed("id", "other"), F.expr("id < other"))
    rows = pairs.select(F.concat_ws("-", "id", "other").alias("pair"), F.explode(F.array("id", "other")).alias("zone"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("zone", F.lit(14)))
    assert rows.groupBy("pair").agg(estimate.alias("n")).filter("n != 2").isEmpty()
