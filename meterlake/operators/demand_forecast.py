"""Hourly pickups per zone in a coming month, from a zone's level and the city's daily rhythm.

The model has two small tables. `zones` holds each zone's mean pickups per hour, `rhythm` how far
each hour of a working day or a weekend lies above or below the mean. The rhythm is shared by all
zones, since most zones have too few trips to show their own. Both come from one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import ntz_literal

# Pickups at the mean rate that each hour of the rhythm is given beside its own.
PRIOR_TRIPS = 20.0


def _hours(spark: SparkSession, first: dt.date, end: dt.date) -> DataFrame:
    """Every clock hour from `first` up to `end`."""
    last = ntz_literal(dt.datetime.combine(end, dt.time()) - dt.timedelta(hours=1))
    return spark.range(1).select(F.explode(F.sequence(ntz_literal(first), last, F.lit(dt.timedelta(hours=1)))).alias("hour_start"))


def _with_rhythm_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"hour": F.hour("hour_start"), "weekend": F.dayofweek("hour_start").isin(1, 7)})


def _pickups(silver: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    time = F.col("tpep_pickup_datetime")
    rows = silver.filter((time >= ntz_literal(first)) & (time < ntz_literal(end)))
    hour = F.date_trunc("hour", time).cast("timestamp_ntz")
    return rows.groupBy("PULocationID", hour.alias("hour_start")).agg(F.count("*").alias("trips"))


def train(silver: DataFrame, first: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """The model's tables, from pickups on the dates from `first` up to `end`."""
    spark = silver.sparkSession
    pickups, hours = _pickups(silver, first, end), (end - first).days * 24
    zones = pickups.groupBy("PULocationID").agg((F.sum("trips") / hours).alias("hourly_trips"))
    keys = ["hour", "weekend"]
    seen = _with_rhythm_keys(pickups).groupBy(*keys).agg(F.sum("trips").alias("trips"))
    rhythm = _with_rhythm_keys(_hours(spark, first, end)).groupBy(*keys).agg(F.count("*").alias("hours")).join(seen, keys, "left")
    mean = zones.agg(F.sum("hourly_trips").alias("mean"))
    expected = F.coalesce("mean", F.lit(0.0)) * F.col("hours")
    factor = (F.coalesce("trips", F.lit(0)) + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    return {"zones": zones, "rhythm": rhythm.join(mean).select(*keys, factor.alias("factor"))}


def save(model: dict[str, DataFrame], path: str) -> None:
    for name, table in model.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")


def load(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}") for name in ("zones", "rhythm")}


def forecast(model: dict[str, DataFrame], silver: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Actual and predicted pickups for every known zone and every hour from `first` up to `end`."""
    last = ntz_literal(dt.datetime.combine(end, dt.time()) - dt.timedelta(hours=1))
    hours = F.explode(F.sequence(ntz_literal(first), last, F.lit(dt.timedelta(hours=1)))).alias("hour_start")
    grid = _with_rhythm_keys(model["zones"].select("PULocationID", "hourly_trips", hours)).join(model["rhythm"], ["hour", "weekend"])
    return grid.join(_pickups(silver, first, end), ["PULocationID", "hour_start"], "left").select(
        "PULocationID", "hour_start", F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        (F.col("hourly_trips") * F.col("factor")).alias("predicted_trips"),
    )
