"""Gold aggregates over silver trips.

Every table adds up trip totals: exact sums and counts for each combination of
grouping keys. A single table takes totals by its own keys, which costs one hash
aggregation. All four tables come from one scan of the trips by taking totals once
by every key; their number depends on dates, zones and payment labels, not on trips.

Partial aggregation runs before the shuffle, so a hot key (one zone or one day
holding a third of all trips) shrinks to one partial row per map task and never
lands whole on one reducer. Means and sums are exact (see `meterlake.functions.exact`)
and so do not depend on how the trips are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import (
    SUM_TYPE,
    mean_from_micros,
    mean_of_sixtieths,
    micro_sum,
    sum_from_micros,
    value_count,
    whole_sixtieths,
)

GOLD_TABLES = ("hourly_stats", "location_stats", "payment_stats", "daily_summary")

# The trip-count column of each gold table.
TRIP_COUNT_COLUMN = {
    "hourly_stats": "total_trips",
    "location_stats": "total_pickups",
    "payment_stats": "total_trips",
    "daily_summary": "total_trips",
}


HOURLY_KEYS = ("pickup_month", "pickup_day_of_week", "pickup_hour", "time_of_day", "is_weekend")
LOCATION_KEYS = ("PULocationID",)
PAYMENT_KEYS = ("payment_type_desc", "pickup_month")
# Zones are counted per day, so they are a key of the daily totals.
DAILY_KEYS = ("trip_date", "pickup_month", "PULocationID")
ALL_KEYS = tuple(dict.fromkeys((*DAILY_KEYS, *HOURLY_KEYS, *PAYMENT_KEYS)))

MEASURES = ("trip_distance", "fare_amount", "total_amount", "tip_amount", "tip_percentage", "speed_mph")


def trip_totals(silver: DataFrame, keys: tuple[str, ...] = ALL_KEYS) -> DataFrame:
    """Trips, and the exact sum and number of values of each measure, per combination of keys."""
    measures = [c for m in MEASURES for c in (micro_sum(m).alias(f"{m}_sum"), value_count(m).alias(f"{m}_n"))]
    seconds = whole_sixtieths("trip_duration_minutes")
    return silver.withColumn("trip_date", F.to_date("tpep_pickup_datetime")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        *measures,
        F.sum(seconds.cast(SUM_TYPE)).alias("seconds_sum"),
        F.count(seconds).alias("seconds_n"),
    )


def _trips():
    return F.sum("trips")


def _mean(measure: str):
    return mean_from_micros(F.sum(f"{measure}_sum").cast(SUM_TYPE), F.sum(f"{measure}_n"))


def _sum(measure: str):
    return sum_from_micros(F.sum(f"{measure}_sum").cast(SUM_TYPE))


def _hourly(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*HOURLY_KEYS).agg(
        _trips().alias("total_trips"),
        _mean("trip_distance").alias("avg_distance_miles"),
        mean_of_sixtieths(F.sum("seconds_sum").cast(SUM_TYPE), F.sum("seconds_n")).alias("avg_duration_minutes"),
        _mean("fare_amount").alias("avg_fare"),
        _sum("total_amount").alias("total_revenue"),
        _mean("tip_percentage").alias("avg_tip_pct"),
        _mean("speed_mph").alias("avg_speed_mph"),
    )


def _location(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*LOCATION_KEYS).agg(
        _trips().alias("total_pickups"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("trip_distance").alias("avg_distance"),
        _mean("tip_percentage").alias("avg_tip_pct"),
        _sum("total_amount").alias("total_revenue"),
    )


def _payment(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*PAYMENT_KEYS).agg(
        _trips().alias("total_trips"),
        _mean("fare_amount").alias("avg_fare"),
        _mean("tip_amount").alias("avg_tip"),
        _sum("total_amount").alias("total_revenue"),
    )


def _daily(totals: DataFrame) -> DataFrame:
    return totals.groupBy("trip_date", "pickup_month").agg(
        _trips().alias("total_trips"),
        _sum("total_amount").alias("daily_revenue"),
        _mean("trip_distance").alias("avg_distance"),
        _mean("fare_amount").alias("avg_fare"),
        F.count_distinct("PULocationID").alias("active_pickup_zones"),
    )


def hourly_stats(silver: DataFrame) -> DataFrame:
    """Demand, revenue, speed and tips per pickup month, weekday and hour.

    time_of_day and is_weekend are functions of the hour and weekday and ride
    along as grouping keys. Months carry no year.
    """
    return _hourly(trip_totals(silver, HOURLY_KEYS))


def location_stats(silver: DataFrame) -> DataFrame:
    """Pickup volume, fares, tips and revenue per pickup zone id."""
    return _location(trip_totals(silver, LOCATION_KEYS))


def payment_stats(silver: DataFrame) -> DataFrame:
    """Trips, fares, tips and revenue per payment label and pickup month."""
    return _payment(trip_totals(silver, PAYMENT_KEYS))


def daily_summary(silver: DataFrame) -> DataFrame:
    """Daily trips, revenue, averages and the exact count of active pickup zones.

    The date is the clock date of the pickup; every date present appears and
    gaps are not filled.
    """
    return _daily(trip_totals(silver, DAILY_KEYS))


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """All four gold tables, each planned by itself; for callers that need one of them."""
    return {
        "hourly_stats": hourly_stats(silver),
        "location_stats": location_stats(silver),
        "payment_stats": payment_stats(silver),
        "daily_summary": daily_summary(silver),
    }


def gold_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """All four gold tables from stored trip totals by every key."""
    return {
        "hourly_stats": _hourly(totals),
        "location_stats": _location(totals),
        "payment_stats": _payment(totals),
        "daily_summary": _daily(totals),
    }


def gold_reconciliation(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Trip totals of each gold table against the silver row count.

    Each input reduces to one row; the five rows are unioned and the silver
    count is spread to the gold rows with a window over that tiny union.
    """
    parts = [
        silver.agg(F.lit("silver").alias("table_name"), F.count(F.lit(1)).alias("trips"))
    ] + [
        gold[name].agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(TRIP_COUNT_COLUMN[name]), F.lit(0)).cast("bigint").alias("trips"),
        )
        for name in GOLD_TABLES
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    everything = Window.partitionBy()
    silver_trips = F.max(F.when(F.col("table_name") == "silver", F.col("trips"))).over(everything)
    return (
        rows.withColumn("silver_trips", silver_trips)
        .filter(F.col("table_name") != "silver")
        .select(
            "table_name",
            F.col("trips").alias("gold_trips"),
            "silver_trips",
            (F.col("trips") == F.col("silver_trips")).alias("balanced"),
        )
    )
