"""Jobs that write the lake layers: bronze, silver, gold, marts and check results.

Every write replaces the earlier output at a stable path, so a rerun (also one
after a stop part-way) gives the same tables and never appends twice. Fan-out
reads a written layer back instead of recomputing it: the layer is the lineage
cut, and each downstream scan reads only the columns it needs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.trip_rules import cleaning_filter, passes_cleaning
from meterlake.operators import gold as gold_ops
from meterlake.operators import marts as mart_ops
from meterlake.operators import quality
from meterlake.operators.silver import (
    DEFAULT_BATCH_LABEL,
    add_features,
    add_ingestion_metadata,
    plausible_trips,
)
from meterlake.plans import inputs
from meterlake.sources.lake import lake_root, write_layer
from meterlake.sources.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

log = logging.getLogger(__name__)

MART_TABLES = (
    "mart_peak_hours",
    "mart_revenue_trends",
    "mart_location_performance",
    "mart_payment_insights",
)


@dataclass(frozen=True)
class LakePaths:
    """Where each layer of one lake lives."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def mart(self, table: str) -> str:
        return f"{self.root}/marts/{table}"

    def quality(self, table: str) -> str:
        return f"{self.root}/quality/{table}"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def streams(self) -> str:
        return f"{self.root}/streams"


def lake_for(spark: SparkSession, data_dir: str) -> LakePaths:
    return LakePaths(lake_root(spark, data_dir))


# Bronze --------------------------------------------------------------------

def write_bronze(raw: DataFrame, path: str, batch_label: str = DEFAULT_BATCH_LABEL) -> int:
    """Raw rows plus audit columns, replacing the bronze layer, partitioned by vendor."""
    rows = write_layer(add_ingestion_metadata(raw, batch_label), path, ["VendorID"])
    log.info("bronze: %d rows written to %s", rows, path)
    return rows


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips into bronze and return the written layer."""
    lake = lake_for(spark, data_dir)
    write_bronze(inputs.raw_trips(spark, data_dir), lake.bronze)
    return read_bronze(spark, lake.bronze)


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per vendor partition of a freshly written bronze layer."""
    bronze = ingest_bronze(spark, data_dir)
    return bronze.groupBy("VendorID").agg(F.count(F.lit(1)).alias("bronze_rows"))


# Silver --------------------------------------------------------------------

@dataclass(frozen=True)
class SilverReport:
    rows_in: int
    rows_cleaned: int
    rows_written: int


def write_silver(bronze: DataFrame, path: str) -> SilverReport:
    """Clean, enrich and filter bronze rows into the silver layer (partitioned by month).

    The before/after counts are observed during the single write pass.
    """
    before, after = Observation(), Observation()
    counted = bronze.observe(
        before,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(passes_cleaning()).alias("cleaned"),
    )
    silver = plausible_trips(add_features(counted.filter(cleaning_filter()))).select(*SILVER_COLUMNS)
    silver = silver.observe(after, F.count(F.lit(1)).alias("rows"))
    silver.write.mode("overwrite").partitionBy("pickup_month").parquet(path)
    report = SilverReport(
        int(before.get["rows"]), int(before.get["cleaned"]), int(after.get["rows"])
    )
    log.info(
        "silver: %d rows in, %d after cleaning, %d written to %s",
        report.rows_in, report.rows_cleaned, report.rows_written, path,
    )
    return report


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bronze, build the silver layer from it and return the written silver."""
    lake = lake_for(spark, data_dir)
    write_bronze(inputs.raw_trips(spark, data_dir), lake.bronze)
    write_silver(read_bronze(spark, lake.bronze), lake.silver)
    return read_silver(spark, lake.silver)


# Gold ----------------------------------------------------------------------

def write_gold(df: DataFrame, path: str, table: str) -> int:
    rows = write_layer(df, path)
    log.info("gold %s: %d rows written to %s", table, rows, path)
    return rows


def _gold_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = lake_for(spark, data_dir)
    df = gold_ops.build_gold(inputs.silver(spark, data_dir))[table]
    write_gold(df, lake.gold(table), table)
    return spark.read.parquet(lake.gold(table)).select(*df.columns)


def gold_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold hourly_stats from the raw trips and return it."""
    return _gold_job(spark, data_dir, "hourly_stats")


def gold_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold location_stats from the raw trips and return it."""
    return _gold_job(spark, data_dir, "location_stats")


def gold_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold payment_stats from the raw trips and return it."""
    return _gold_job(spark, data_dir, "payment_stats")


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold daily_summary from the raw trips and return it."""
    return _gold_job(spark, data_dir, "daily_summary")


# Marts ---------------------------------------------------------------------

def build_marts(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "mart_peak_hours": mart_ops.mart_peak_hours(gold["hourly_stats"]),
        "mart_revenue_trends": mart_ops.mart_revenue_trends(gold["daily_summary"]),
        "mart_location_performance": mart_ops.mart_location_performance(gold["location_stats"]),
        "mart_payment_insights": mart_ops.mart_payment_insights(gold["payment_stats"]),
    }


def _mart_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = lake_for(spark, data_dir)
    df = build_marts(gold_ops.build_gold(inputs.silver(spark, data_dir)))[table]
    rows = write_layer(df, lake.mart(table))
    log.info("mart %s: %d rows", table, rows)
    return spark.read.parquet(lake.mart(table)).select(*df.columns)


def mart_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "mart_peak_hours")


def mart_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "mart_revenue_trends")


def mart_location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "mart_location_performance")


def mart_payment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_job(spark, data_dir, "mart_payment_insights")


# Quality -------------------------------------------------------------------

def store_checks(df: DataFrame, path: str) -> DataFrame:
    """Write check results (replacing earlier ones) and return the stored table."""
    write_layer(df, path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def dq_silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir)
    return store_checks(quality.silver_checks(inputs.silver(spark, data_dir)), lake.quality("silver_checks"))


def dq_gold_daily_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir)
    daily = gold_ops.daily_summary(inputs.silver(spark, data_dir))
    return store_checks(quality.gold_daily_checks(daily), lake.quality("gold_daily_checks"))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir)
    silver = inputs.silver(spark, data_dir)
    s = store_checks(quality.silver_checks(silver), lake.quality("silver_checks"))
    g = store_checks(quality.gold_daily_checks(gold_ops.daily_summary(silver)), lake.quality("gold_daily_checks"))
    return store_checks(quality.quality_summary(s, g), lake.quality("summary"))


def dq_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver rows failing any check aside for review and return them."""
    lake = lake_for(spark, data_dir)
    return store_checks(quality.failing_rows(inputs.silver(spark, data_dir)), lake.quality("failing_rows"))
