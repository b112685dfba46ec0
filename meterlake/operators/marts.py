"""Staging projections and the four marts built on the gold tables.

Marts read gold tables, which are small (one row per hour slot, zone, payment
label and month, or day), so their windows are cheap. The two windows without
a partition key run on one partition by design: they rank at most one row per
zone or per day, a size fixed by the zone lookup and the calendar, not by the
number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import (
    half_up_div,
    mean_from_micros,
    micros,
    round_ratio,
    r2_mean,
    r2_sum,
    SUM_TYPE,
)

DEFAULT_CUTOFF = dt.date(2024, 1, 1)
DEFAULT_PEAK_THRESHOLD = 300_000
DEFAULT_MODERATE_THRESHOLD = 150_000

# Revenue quartile -> location tier.
LOCATION_TIERS = {4: "High Value", 3: "Medium Value", 2: "Low Value", 1: "Minimal Value"}


def stg_hourly_stats(hourly: DataFrame) -> DataFrame:
    return hourly.select(
        "pickup_month", "pickup_day_of_week", "pickup_hour", "time_of_day", "is_weekend",
        "total_trips", "avg_distance_miles", "avg_duration_minutes", "avg_fare",
        "total_revenue", "avg_tip_pct", "avg_speed_mph",
    )


def stg_location_stats(location: DataFrame) -> DataFrame:
    """Location stats with the zone key renamed as the warehouse names it."""
    if "PULocationID" in location.columns:
        location = location.withColumnRenamed("PULocationID", "pu_location_id")
    return location.select(
        "pu_location_id", "total_pickups", "avg_fare", "avg_distance", "avg_tip_pct", "total_revenue"
    )


def stg_payment_stats(payment: DataFrame) -> DataFrame:
    return payment.select(
        "payment_type_desc", "pickup_month", "total_trips", "avg_fare", "avg_tip", "total_revenue"
    )


def stg_daily_summary(daily: DataFrame) -> DataFrame:
    return daily.select(
        "trip_date", "pickup_month", "total_trips", "daily_revenue", "avg_distance", "avg_fare",
        "active_pickup_zones",
    )


def demand_level(trips, peak: int, moderate: int):
    return (
        F.when(trips > peak, "Peak").when(trips > moderate, "Moderate").otherwise("Off-Peak")
    )


def mart_peak_hours(
    hourly: DataFrame,
    peak_threshold: int = DEFAULT_PEAK_THRESHOLD,
    moderate_threshold: int = DEFAULT_MODERATE_THRESHOLD,
) -> DataFrame:
    """Hourly stats re-aggregated per hour and day type, with a demand level.

    The averages are plain means of the hourly averages (each month and weekday
    slot counts once, whatever its trips), rounded half up.
    """
    out = stg_hourly_stats(hourly).groupBy("pickup_hour", "time_of_day", "is_weekend").agg(
        F.sum("total_trips").alias("total_trips"),
        r2_mean("avg_fare").alias("avg_fare"),
        r2_mean("avg_speed_mph").alias("avg_speed_mph"),
        r2_mean("avg_tip_pct").alias("avg_tip_pct"),
        r2_sum("total_revenue").alias("total_revenue"),
        r2_mean("avg_duration_minutes").alias("avg_duration_minutes"),
    )
    return out.withColumn(
        "demand_level", demand_level(F.col("total_trips"), peak_threshold, moderate_threshold)
    )


def mart_revenue_trends(daily: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily rows from the cutoff on, with 7-row rolling means and day-over-day change.

    The cutoff applies first; the frames then count rows, not calendar days, so
    gaps are not filled and the first rows use shorter frames.
    """
    cutoff = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    kept = stg_daily_summary(daily).filter(F.col("trip_date") >= F.lit(cutoff))
    by_date = Window.orderBy("trip_date")
    last7 = by_date.rowsBetween(-6, Window.currentRow)
    rev_micros = micros("daily_revenue")
    prev = F.lag("daily_revenue", 1).over(by_date)
    return kept.select(
        "trip_date", "pickup_month", "total_trips", "daily_revenue", "avg_fare", "avg_distance",
        "active_pickup_zones",
        mean_from_micros(
            F.sum(rev_micros.cast(SUM_TYPE)).over(last7), F.count(rev_micros).over(last7)
        ).alias("revenue_7day_avg"),
        half_up_div(F.sum("total_trips").over(last7), F.count("total_trips").over(last7))
        .cast("double")
        .alias("trips_7day_avg"),
        F.when(
            prev != 0, F.bround((F.col("daily_revenue") - prev) / prev * 100.0, 0)
        ).alias("revenue_day_over_day_pct"),
    )


def mart_location_performance(location: DataFrame) -> DataFrame:
    """Zones with revenue per trip, volume and revenue quartiles and a revenue tier.

    Quartiles split the ascending order (ties broken by zone id) into four
    groups whose sizes differ by at most one, larger groups first; 4 is the top.
    """
    stg = stg_location_stats(location)
    by_pickups = Window.orderBy(F.asc_nulls_last("total_pickups"), "pu_location_id")
    by_revenue = Window.orderBy(F.asc_nulls_last("total_revenue"), "pu_location_id")
    revenue_quartile = F.ntile(4).over(by_revenue)
    tier = None
    for q, label in LOCATION_TIERS.items():
        cond = F.col("revenue_quartile") == q
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    return (
        stg.select(
            "*",
            mean_from_micros(micros("total_revenue"), F.col("total_pickups")).alias("revenue_per_trip"),
            F.ntile(4).over(by_pickups).alias("pickup_volume_quartile"),
            revenue_quartile.alias("revenue_quartile"),
        )
        .withColumn("location_tier", tier.otherwise("Minimal Value"))
    )


def mart_payment_insights(payment: DataFrame) -> DataFrame:
    """Tip rate (from the rounded gold means) and monthly trip share per payment label."""
    stg = stg_payment_stats(payment)
    month_trips = F.sum("total_trips").over(Window.partitionBy("pickup_month"))
    return stg.select(
        "*",
        round_ratio(micros("avg_tip") * 100, micros("avg_fare")).alias("tip_rate_pct"),
        round_ratio(F.col("total_trips") * 100, month_trips).alias("market_share_pct"),
    )


def register_views(gold: dict[str, DataFrame], marts: dict[str, DataFrame] | None = None) -> list[str]:
    """Expose staging projections (and marts, when given) as temporary views for SQL users.

    Staging is a view over each gold table (`stg_<table>`); marts keep their
    own names. Returns the view names created.
    """
    staging = {
        "stg_hourly_stats": stg_hourly_stats(gold["hourly_stats"]),
        "stg_location_stats": stg_location_stats(gold["location_stats"]),
        "stg_payment_stats": stg_payment_stats(gold["payment_stats"]),
        "stg_daily_summary": stg_daily_summary(gold["daily_summary"]),
    }
    views = dict(staging, **(marts or {}))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
