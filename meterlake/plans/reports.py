"""Read-only queries over a data folder, each returning a DataFrame.

These take `(spark, data_dir)` and derive what they need from the raw tables
lazily; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import month_drift as drift, profiling, quality, serving, silver as silver_ops, trip_insights, vehicles
from meterlake.operators import gold as gold_ops
from meterlake.operators import marts
from meterlake.plans import inputs


# Cleaning ------------------------------------------------------------------

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing the twelve cleaning rules, raw columns only."""
    return silver_ops.clean_trips(inputs.raw_trips(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of the cleaning and plausibility stages."""
    return silver_ops.cleaning_audit(inputs.raw_trips(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking each cleaning and plausibility rule."""
    return silver_ops.rejection_reasons(inputs.raw_trips(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip totals of each gold table against the silver count."""
    silver = inputs.silver(spark, data_dir)
    return gold_ops.gold_reconciliation(silver, inputs.gold_in_one_scan(silver))


# Profiling -----------------------------------------------------------------

def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_overview(inputs.raw_trips(spark, data_dir))


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_preview(inputs.raw_trips(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_describe(inputs.raw_trips(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_null_counts(inputs.raw_trips(spark, data_dir))


# Quality -------------------------------------------------------------------

def dq_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of about 50,000 silver rows; a row is known by its file and its place there."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return quality.sample_rows(inputs.silver(spark, data_dir), row_id=place)


# Exploration ---------------------------------------------------------------

def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.duplicate_trips(inputs.raw_trips(spark, data_dir))


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.monthly_overview(inputs.silver(spark, data_dir))


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.zone_hourly_demand(inputs.silver(spark, data_dir))


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.borough_summary(inputs.silver(spark, data_dir), inputs.zones(spark, data_dir))


def zone_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.zone_coverage_check(
        inputs.raw_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def payment_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.payment_code_mix(inputs.raw_trips(spark, data_dir))


def stray_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_insights.stray_timestamps(inputs.raw_trips(spark, data_dir))


def zone_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination demand with zone and borough names."""
    return trip_insights.zone_pair_demand(inputs.silver(spark, data_dir), inputs.zones(spark, data_dir))


def tip_behaviour_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tipping per hour and day type."""
    return trip_insights.tip_behaviour_by_hour(inputs.silver(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds and zero fares per calendar month of the raw trips."""
    return trip_insights.refund_summary(inputs.raw_trips(spark, data_dir))


def borough_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed, duration and distance per pickup borough and hour."""
    return trip_insights.borough_hourly_speed(inputs.silver(spark, data_dir), inputs.zones(spark, data_dir))


# Dashboard -----------------------------------------------------------------

def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.kpi_totals(inputs.revenue_trends(spark, data_dir))


def kpi_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.kpi_avg_fare(inputs.gold_table(spark, data_dir, "hourly_stats"))


def kpi_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.kpi_busiest_hour(inputs.peak_hours(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row: totals since the cutoff, average fare and busiest hour.

    All three come from one scan of the trips.
    """
    gold = inputs.gold_in_one_scan(inputs.silver(spark, data_dir))
    return serving.kpi_overview(
        marts.mart_revenue_trends(gold["daily_summary"]),
        gold["hourly_stats"],
        marts.mart_peak_hours(gold["hourly_stats"]),
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.daily_trend(inputs.revenue_trends(spark, data_dir))


def hourly_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.hourly_by_day_type(inputs.peak_hours(spark, data_dir))


def weekday_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.weekday_fare_by_hour(inputs.peak_hours(spark, data_dir))


def trips_by_demand_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.trips_by_demand_level(inputs.peak_hours(spark, data_dir))


def revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.revenue_changes(inputs.revenue_trends(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_zones(inputs.location_performance(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.tier_distribution(inputs.location_performance(spark, data_dir))


def zone_revenue_vs_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.zone_revenue_vs_pickups(inputs.location_performance(spark, data_dir))


def trips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.trips_by_payment(inputs.payment_insights(spark, data_dir))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.tip_rate_by_payment(inputs.payment_insights(spark, data_dir))


def payment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.payment_by_month(inputs.payment_insights(spark, data_dir))


# Vehicles ------------------------------------------------------------------

def vehicle_trip_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that one vehicle can't have made, since they overlap in time."""
    return vehicles.trip_overlaps(vehicles.valid_trips(inputs.vehicle_log(spark, data_dir)))


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working time, occupied time and revenue of every vehicle's shifts."""
    return vehicles.shifts(vehicles.valid_trips(inputs.vehicle_log(spark, data_dir)))


def zone_dwell_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how soon vehicles pick up again where they dropped a passenger."""
    return vehicles.dwell_turnover(vehicles.valid_trips(inputs.vehicle_log(spark, data_dir)))


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, how many vehicles are on shift and how much of their time they carry passengers."""
    return vehicles.fleet_utilisation(vehicles.valid_trips(inputs.vehicle_log(spark, data_dir)))


def month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each raw column changed against the month before."""
    return drift.month_drift(inputs.raw_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged far outside what their route normally costs."""
    return trip_insights.fare_outliers(inputs.silver(spark, data_dir))
