"""Feed queries over a data folder holding `trip_feed.parquet`.

Each runs the streams it depends on (processing whatever input is available,
then stopping) and returns the resulting table. Streams keep their checkpoints
in the lake folder of the data folder, so a rerun resumes where the last run
stopped and an unchanged input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import inputs
from meterlake.plans.lake_jobs import lake_for
from meterlake.streaming import feed_jobs as jobs
from meterlake.streaming import trip_files
from meterlake.streaming.runtime import table_files


def feed_paths(spark: SparkSession, data_dir: str) -> jobs.FeedPaths:
    return jobs.FeedPaths(f"{lake_for(spark, data_dir).streams}/feed")


def _ingested(spark: SparkSession, data_dir: str) -> jobs.FeedPaths:
    paths = feed_paths(spark, data_dir)
    jobs.run_ingest(spark, table_files(data_dir, "trip_feed"), paths)
    return paths


def _merged(spark: SparkSession, data_dir: str) -> jobs.FeedPaths:
    paths = _ingested(spark, data_dir)
    jobs.run_upsert(spark, paths)
    return paths


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated, de-duplicated feed messages."""
    return jobs.read_messages(spark, _ingested(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that failed parsing or validation, with the reason."""
    return jobs.read_quarantine(spark, _ingested(spark, data_dir))


def feed_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips after corrections and voids."""
    return jobs.read_current(spark, _merged(spark, data_dir))


def feed_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips passing the silver rules, with the silver features."""
    paths = _ingested(spark, data_dir)
    jobs.run_silver_feed(spark, paths)
    return jobs.read_silver_feed(spark, paths)


def feed_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and mean fare over current trips."""
    paths = _ingested(spark, data_dir)
    jobs.run_daily(spark, paths)
    return jobs.read_daily(spark, paths)


def feed_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every feed trip with its period of validity."""
    paths = _ingested(spark, data_dir)
    jobs.run_history(spark, paths)
    return jobs.read_history(spark, paths)


def feed_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly first-revision trips and revenue by pickup window, late messages apart."""
    paths = _ingested(spark, data_dir)
    jobs.run_hourly_demand(spark, paths)
    return jobs.read_hourly(spark, paths)


def feed_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition message counts, redeliveries, malformed messages, offsets and delay."""
    return jobs.lag_monitor(inputs.feed(spark, data_dir))


def feed_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips and revenue as first reported against the current state."""
    return jobs.correction_impact(inputs.feed(spark, data_dir))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing inside each feed partition."""
    return jobs.offset_gaps(inputs.feed(spark, data_dir))


# Arriving trip files -------------------------------------------------------------

def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze built by the restartable file stream over the raw trip files."""
    base = f"{lake_for(spark, data_dir).streams}/incremental_bronze"
    trip_files.run_incremental_ingest(
        spark, table_files(data_dir, "yellow_trips"), f"{base}/bronze", f"{base}/checkpoint"
    )
    return trip_files.read_incremental_bronze(spark, f"{base}/bronze")


def gold_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary kept current by merging the dates each arriving file touches."""
    paths = trip_files.DailyMergePaths(f"{lake_for(spark, data_dir).streams}/daily_merge")
    trip_files.run_daily_merge(spark, table_files(data_dir, "yellow_trips"), paths)
    return trip_files.read_daily(spark, paths)
