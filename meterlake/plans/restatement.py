"""Layers kept by calendar month, so that one month can be replaced by a corrected trip file.

Bronze, silver and the trip totals have a folder for each month and year of pickup. A corrected
file replaces that month's folder in each of them, one after the other, and the gold tables are
then derived from the totals of all months, which are small. Trips of other months are neither
read nor written. Every step replaces its output from the one before, so a job that has stopped
anywhere is made good by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import gold as gold_ops
from meterlake.operators.silver import DEFAULT_BATCH_LABEL, add_ingestion_metadata, silver_from_bronze
from meterlake.plans.lake_jobs import LakePaths, write_gold
from meterlake.sources.lake import write_layer
from meterlake.sources.schema import BRONZE_SCHEMA, SILVER_SCHEMA

MONTH_COLUMN = "trip_month"


def trip_month() -> Column:
    """Month and year of pickup, such as 2024-02; null without a pickup time."""
    return F.date_format("tpep_pickup_datetime", "yyyy-MM")


def _totals(lake: LakePaths) -> str:
    return f"{lake.root}/trip_totals"


def _write_gold_tables(spark: SparkSession, lake: LakePaths) -> None:
    totals = spark.read.option("basePath", _totals(lake)).parquet(_totals(lake)).drop(MONTH_COLUMN)
    for table, rows in gold_ops.gold_from_totals(totals).items():
        write_gold(rows, lake.gold(table), table)


def load_by_month(spark: SparkSession, raw: DataFrame, lake: LakePaths, batch_label: str = DEFAULT_BATCH_LABEL) -> None:
    """Build all layers from raw trips, replacing what is there."""
    by_month = [MONTH_COLUMN]
    write_layer(add_ingestion_metadata(raw, batch_label).withColumn(MONTH_COLUMN, trip_month()), lake.bronze, by_month)
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(lake.bronze)
    write_layer(silver_from_bronze(bronze).withColumn(MONTH_COLUMN, trip_month()), lake.silver, by_month)
    silver = spark.read.schema(SILVER_SCHEMA).parquet(lake.silver).withColumn(MONTH_COLUMN, trip_month())
    write_layer(gold_ops.trip_totals(silver, (*gold_ops.ALL_KEYS, MONTH_COLUMN)), _totals(lake), by_month)
    _write_gold_tables(spark, lake)


def restate_month(
    spark: SparkSession, month: dt.date, corrected: DataFrame, lake: LakePaths, batch_label: str = DEFAULT_BATCH_LABEL
) -> None:
    """Replace the trips of one month and year by those of a corrected file, in every layer.

    The file may be empty, which leaves the month without trips. A file with trips of another
    month, or without a pickup time, raises an error before anything is changed.
    """
    name = f"{month:%Y-%m}"
    stray = corrected.filter(F.coalesce(trip_month() != name, F.lit(True))).select("tpep_pickup_datetime").first()
    if stray:
        raise ValueError(f"the corrected file for {name} holds a trip of {stray[0]}")
    bronze, silver, totals = (f"{layer}/{MONTH_COLUMN}={name}" for layer in (lake.bronze, lake.silver, _totals(lake)))
    write_layer(add_ingestion_metadata(corrected, batch_label), bronze)
    write_layer(silver_from_bronze(spark.read.schema(BRONZE_SCHEMA).parquet(bronze)), silver)
    write_layer(gold_ops.trip_totals(spark.read.schema(SILVER_SCHEMA).parquet(silver)), totals)
    _write_gold_tables(spark, lake)
