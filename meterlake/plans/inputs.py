"""Access to the input tables of a data folder and to the lazily derived layers.

A data folder holds one Parquet file per table (`yellow_trips`, `taxi_zones`,
`trip_feed`). Silver, gold and marts can be derived lazily from the raw trips
without writing anything; Catalyst then plans the whole chain as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import gold, marts
from meterlake.operators.silver import silver_from_raw
from meterlake.sources.lake import read_feed, read_raw, read_zones, shared_root, table_path
from meterlake.sources.schema import VEHICLE_SCHEMA

TRIPS = "yellow_trips"
ZONES = "taxi_zones"
FEED = "trip_feed"
VEHICLE_LOG = "vehicle_trips"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, TRIPS))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, ZONES))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, FEED))


def vehicle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(VEHICLE_SCHEMA).parquet(table_path(data_dir, VEHICLE_LOG))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows derived from the raw trips (same rows and columns as the written layer)."""
    return silver_from_raw(raw_trips(spark, data_dir))


def gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return gold.build_gold(silver(spark, data_dir))[name]


def gold_in_one_scan(silver_trips: DataFrame) -> dict[str, DataFrame]:
    """All four gold tables from one scan of the trips, by way of stored trip totals."""
    shared_root(silver_trips.sparkSession)
    return gold.gold_from_totals(gold.trip_totals(silver_trips).checkpoint())


def peak_hours(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    return marts.mart_peak_hours(gold_table(spark, data_dir, "hourly_stats"), **thresholds)


def revenue_trends(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return marts.mart_revenue_trends(gold_table(spark, data_dir, "daily_summary"), **kw)


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_location_performance(gold_table(spark, data_dir, "location_stats"))


def payment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_payment_insights(gold_table(spark, data_dir, "payment_stats"))
