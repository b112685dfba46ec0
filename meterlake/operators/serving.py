"""Dashboard queries over the marts and gold tables.

Each returns a small DataFrame ready to chart. Inputs are marts (tens to
hundreds of rows), so the unpartitioned windows used for shares touch only
those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_mean, exact_total, r2_mean
from meterlake.operators.marts import DEFAULT_CUTOFF


def _since(trends: DataFrame, cutoff: dt.date | str | None) -> DataFrame:
    if cutoff is None:
        return trends
    cutoff = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    return trends.filter(F.col("trip_date") >= F.lit(cutoff))


def _share(col: str) -> F.Column:
    return F.col(col) * 100 / F.sum(col).over(Window.partitionBy())


def kpi_totals(trends: DataFrame, cutoff: dt.date | str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Total trips and revenue over the revenue-trend rows since the cutoff."""
    return _since(trends, cutoff).agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        exact_total("daily_revenue").alias("total_revenue"),
    )


def kpi_avg_fare(hourly: DataFrame) -> DataFrame:
    """Plain mean of the hourly average fares (not weighted by trips), rounded half up."""
    return hourly.agg(r2_mean("avg_fare").alias("avg_fare"))


def kpi_busiest_hour(peak_hours: DataFrame) -> DataFrame:
    """The hour and day type with the most trips; ties to the earlier hour, weekdays first."""
    return (
        peak_hours.orderBy(F.desc("total_trips"), "pickup_hour", "is_weekend")
        .limit(1)
        .select("pickup_hour", "is_weekend", "total_trips")
    )


def kpi_overview(trends: DataFrame, hourly: DataFrame, peak_hours: DataFrame,
                 cutoff: dt.date | str | None = DEFAULT_CUTOFF) -> DataFrame:
    """The headline row: totals since the cutoff, average fare and busiest hour.

    Each part is a one-row DataFrame; they are placed side by side through a
    single-key union and aggregation rather than a join.
    """
    parts = [
        kpi_totals(trends, cutoff).select(
            "total_trips", "total_revenue",
            F.lit(None).cast("double").alias("avg_fare"),
            F.lit(None).cast("int").alias("busiest_hour"),
            F.lit(None).cast("boolean").alias("busiest_is_weekend"),
            F.lit(None).cast("bigint").alias("busiest_hour_trips"),
        ),
        kpi_avg_fare(hourly).select(
            F.lit(None).cast("bigint").alias("total_trips"),
            F.lit(None).cast("double").alias("total_revenue"),
            "avg_fare",
            F.lit(None).cast("int").alias("busiest_hour"),
            F.lit(None).cast("boolean").alias("busiest_is_weekend"),
            F.lit(None).cast("bigint").alias("busiest_hour_trips"),
        ),
        kpi_busiest_hour(peak_hours).select(
            F.lit(None).cast("bigint").alias("total_trips"),
            F.lit(None).cast("double").alias("total_revenue"),
            F.lit(None).cast("double").alias("avg_fare"),
            F.col("pickup_hour").alias("busiest_hour"),
            F.col("is_weekend").alias("busiest_is_weekend"),
            F.col("total_trips").alias("busiest_hour_trips"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.agg(*[F.max(c).alias(c) for c in rows.columns])


def daily_trend(trends: DataFrame, cutoff: dt.date | str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Trips, revenue, rolling revenue and active zones per date since the cutoff."""
    return _since(trends, cutoff).select(
        "trip_date", "total_trips", "daily_revenue", "revenue_7day_avg", "active_pickup_zones"
    ).orderBy("trip_date")


def hourly_by_day_type(peak_hours: DataFrame) -> DataFrame:
    """Trips per hour with weekday and weekend side by side (NULL where absent)."""
    return (
        peak_hours.groupBy("pickup_hour")
        .agg(
            F.max(F.when(~F.col("is_weekend"), F.col("total_trips"))).alias("weekday_trips"),
            F.max(F.when(F.col("is_weekend"), F.col("total_trips"))).alias("weekend_trips"),
        )
        .orderBy("pickup_hour")
    )


def weekday_fare_by_hour(peak_hours: DataFrame) -> DataFrame:
    """Average fare per hour on weekdays."""
    return (
        peak_hours.filter(~F.col("is_weekend"))
        .select("pickup_hour", "avg_fare")
        .orderBy("pickup_hour")
    )


def trips_by_demand_level(peak_hours: DataFrame) -> DataFrame:
    """Trips and share of trips per demand level."""
    per_level = peak_hours.groupBy("demand_level").agg(F.sum("total_trips").alias("total_trips"))
    return per_level.select("demand_level", "total_trips", _share("total_trips").alias("share_pct"))


def revenue_changes(trends: DataFrame) -> DataFrame:
    """Day-over-day changes that exist, flagged when revenue fell."""
    return (
        trends.filter(F.col("revenue_day_over_day_pct").isNotNull())
        .select(
            "trip_date",
            "revenue_day_over_day_pct",
            (F.col("revenue_day_over_day_pct") < 0).alias("is_decline"),
        )
        .orderBy("trip_date")
    )


def top_zones(location_perf: DataFrame, n: int = 20) -> DataFrame:
    """The n zones with the most revenue, ranked 1..n (ties to the smaller zone id)."""
    top = location_perf.orderBy(F.desc("total_revenue"), "pu_location_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), "pu_location_id"))
    return top.select(
        rank.cast("int").alias("rank"), "pu_location_id", "total_revenue", "total_pickups", "location_tier"
    )


def tier_distribution(location_perf: DataFrame) -> DataFrame:
    """Zones per revenue tier and their share of all zones."""
    per_tier = location_perf.groupBy("location_tier").agg(F.count(F.lit(1)).alias("zone_count"))
    return per_tier.select(
        "location_tier", "zone_count", _share("zone_count").alias("share_pct")
    ).orderBy(F.desc("zone_count"), "location_tier")


def zone_revenue_vs_pickups(location_perf: DataFrame) -> DataFrame:
    """Per zone: pickups, revenue, tier, fare and revenue per trip."""
    return location_perf.select(
        "pu_location_id", "total_pickups", "total_revenue", "location_tier", "avg_fare", "revenue_per_trip"
    )


def trips_by_payment(payment_insights: DataFrame) -> DataFrame:
    """Trips and trip share per payment label over all months."""
    per_label = payment_insights.groupBy("payment_type_desc").agg(
        F.sum("total_trips").alias("total_trips")
    )
    return per_label.select("payment_type_desc", "total_trips", _share("total_trips").alias("share_pct"))


def tip_rate_by_payment(payment_insights: DataFrame) -> DataFrame:
    """Plain, unrounded mean of the monthly tip rates per label, lowest first."""
    return (
        payment_insights.groupBy("payment_type_desc")
        .agg(exact_mean("tip_rate_pct").alias("avg_tip_rate_pct"))
        .orderBy(F.asc_nulls_last("avg_tip_rate_pct"), "payment_type_desc")
    )


def payment_by_month(payment_insights: DataFrame) -> DataFrame:
    """Share, trips and revenue per month and payment label."""
    return payment_insights.select(
        "pickup_month", "payment_type_desc", "total_trips", "market_share_pct", "total_revenue"
    ).orderBy("pickup_month", F.desc("total_trips"), "payment_type_desc")
