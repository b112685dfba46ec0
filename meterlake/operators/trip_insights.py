"""Exploratory trip queries: duplicates, calendar months, zones, boroughs and codes.

Joins with the zone lookup happen after the trips are reduced to one row per
zone id, so the join sees at most a few hundred rows per side no matter how
many trips there are, and a hot zone never skews a join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import ntz_literal
from meterlake.functions.exact import (
    mean_of_sixtieths,
    round_ratio,
    whole_sixtieths,
    SUM_TYPE,
    mean_from_micros,
    micros,
    r2_mean,
    r2_sum,
    sum_from_micros,
)
from meterlake.functions.trip_rules import VALID_PAYMENT_CODES, payment_label
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.percentiles import exact_percentiles
from meterlake.operators.silver import is_silver
from meterlake.sources.schema import RAW_COLUMNS

QUARTER_START = dt.date(2024, 1, 1)
QUARTER_END = dt.date(2024, 4, 1)
# Borough names the lookup uses for its catch-all zones.
CATCH_ALL_BOROUGHS = ("Unknown", "Outside")


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows that occur more than once, with their copy count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Partial
    aggregation collapses copies before the shuffle.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def monthly_overview(silver: DataFrame) -> DataFrame:
    """Trips, revenue, fare and distance per calendar year and month of pickup."""
    pickup = F.col("tpep_pickup_datetime")
    return silver.groupBy(
        F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2_sum("total_amount").alias("total_revenue"),
        r2_mean("fare_amount").alias("avg_fare"),
        r2_mean("trip_distance").alias("avg_distance"),
    )


def zone_hourly_demand(silver: DataFrame) -> DataFrame:
    """Trips, revenue and average fare per pickup zone and hour of day."""
    return silver.groupBy("PULocationID", "pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2_sum("total_amount").alias("total_revenue"),
        r2_mean("fare_amount").alias("avg_fare"),
    )


def borough_summary(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, average fare and active zones per pickup borough.

    Trips are first reduced to one row per zone id carrying exact partial
    sums; that small result is joined to the lookup and re-aggregated. A zone
    id missing from the lookup counts under a NULL borough.
    """
    per_zone = silver.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(micros("total_amount").cast(SUM_TYPE)).alias("rev_micros"),
        F.sum(micros("fare_amount").cast(SUM_TYPE)).alias("fare_micros"),
        F.count(micros("fare_amount")).alias("fare_n"),
    )
    lookup = broadcast_if_small(
        zones.select(F.col("LocationID").alias("PULocationID"), "Borough")
    )
    joined = per_zone.join(lookup, "PULocationID", "left")
    return joined.groupBy("Borough").agg(
        F.sum("trips").alias("total_trips"),
        sum_from_micros(F.sum("rev_micros")).alias("total_revenue"),
        mean_from_micros(F.sum("fare_micros"), F.sum("fare_n")).alias("avg_fare"),
        F.count("PULocationID").alias("active_zones"),
    )


def zone_coverage_check(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw trips per zone role (pickup, dropoff) and lookup coverage.

    coverage: `null` (no id), `missing` (id not in the lookup), `catch_all`
    (lookup row without a zone name or service zone, or a catch-all borough)
    or `known`. One scan emits both roles and reduces them to one row per
    (role, id) before anything is joined.
    """
    per_id = (
        raw.select(
            F.inline(
                F.array(
                    F.struct(F.lit("pickup").alias("zone_role"), F.col("PULocationID").alias("zone_id")),
                    F.struct(F.lit("dropoff").alias("zone_role"), F.col("DOLocationID").alias("zone_id")),
                )
            )
        )
        .groupBy("zone_role", "zone_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    lookup = broadcast_if_small(
        zones.select(
            F.col("LocationID").alias("zone_id"),
            F.lit(True).alias("found"),
            (
                F.col("Zone").isNull()
                | F.col("service_zone").isNull()
                | F.col("Borough").isin(*CATCH_ALL_BOROUGHS)
            ).alias("catch_all"),
        )
    )
    coverage = (
        F.when(F.col("zone_id").isNull(), "null")
        .when(F.col("found").isNull(), "missing")
        .when(F.col("catch_all"), "catch_all")
        .otherwise("known")
    )
    return (
        per_id.join(lookup, "zone_id", "left")
        .groupBy("zone_role", coverage.alias("coverage"))
        .agg(F.sum("trips").alias("trips"))
    )


def payment_code_mix(raw: DataFrame) -> DataFrame:
    """Raw payment codes with their label, validity, row count and share of all rows."""
    per_code = raw.groupBy("payment_type").agg(F.count(F.lit(1)).alias("raw_rows"))
    code = F.col("payment_type")
    return per_code.select(
        "payment_type",
        payment_label(code).alias("payment_type_desc"),
        F.coalesce(code.isin(*VALID_PAYMENT_CODES), F.lit(False)).alias("valid_code"),
        "raw_rows",
        (F.col("raw_rows") * 100 / F.sum("raw_rows").over(Window.partitionBy())).alias("share_pct"),
    )


def stray_timestamps(
    raw: DataFrame, start: dt.date = QUARTER_START, end: dt.date = QUARTER_END
) -> DataFrame:
    """Raw and surviving silver rows per calendar month outside [start, end).

    The silver test is evaluated per row as a predicate, so no second pass or
    join against a silver table is needed.
    """
    pickup = F.col("tpep_pickup_datetime")
    lo, hi = ntz_literal(start), ntz_literal(end)
    outside = raw.filter(pickup.isNotNull() & ((pickup < lo) | (pickup >= hi)))
    return outside.groupBy(
        F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_silver()).alias("silver_rows"),
    )


def zone_pair_demand(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per (pickup zone, dropoff zone), with names.

    Trips are reduced to one row per zone pair first (at most the square of
    the zone count), then both ends are named from the lookup.
    """
    per_pair = silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips"),
        r2_sum("total_amount").alias("total_revenue"),
        r2_mean("fare_amount").alias("avg_fare"),
        r2_mean("trip_distance").alias("avg_distance"),
    )
    lookup = broadcast_if_small(zones.select("LocationID", "Borough", "Zone"))
    pu = lookup.select(
        F.col("LocationID").alias("PULocationID"),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone"),
    )
    do = lookup.select(
        F.col("LocationID").alias("DOLocationID"),
        F.col("Borough").alias("dropoff_borough"),
        F.col("Zone").alias("dropoff_zone"),
    )
    return (
        per_pair.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .select(
            "PULocationID", "pickup_borough", "pickup_zone",
            "DOLocationID", "dropoff_borough", "dropoff_zone",
            "total_trips", "total_revenue", "avg_fare", "avg_distance",
        )
    )


def tip_behaviour_by_hour(silver: DataFrame) -> DataFrame:
    """Card trips per hour and day type: how many, the share tipped, and the mean tip percentage.

    Cash tips are not recorded, so only card trips (payment code 1) count.
    """
    card = silver.filter(F.col("payment_type") == 1)
    return card.groupBy("pickup_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        r2_mean("tip_percentage").alias("avg_tip_pct"),
    ).withColumn(
        "tipped_share_pct", round_ratio(F.col("tipped_trips") * 100, F.col("card_trips"))
    ).select("pickup_hour", "is_weekend", "card_trips", "tipped_trips", "tipped_share_pct", "avg_tip_pct")


def refund_summary(raw: DataFrame) -> DataFrame:
    """Refund rows (negative total) and zero-fare rows per calendar year and month of pickup.

    Refunds are removed by cleaning; this keeps them visible. Amounts are
    exact sums of the refunded totals, reported as positive numbers. Rows
    without a pickup time form their own (NULL) month.
    """
    pickup = F.col("tpep_pickup_datetime")
    refund = F.col("total_amount") < 0
    return raw.groupBy(
        F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(refund).alias("refund_rows"),
        F.coalesce(r2_sum(F.when(refund, -F.col("total_amount"))), F.lit(0.0)).alias("refunded_amount"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_rows"),
    )


def borough_hourly_speed(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean speed, duration and distance per pickup borough and hour, for congestion views.

    Trips are reduced to one row per (zone, hour) with exact partial sums
    before the zone lookup is joined.
    """
    secs = whole_sixtieths("trip_duration_minutes")
    per_zone = silver.groupBy("PULocationID", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        *[
            expr
            for c in ("speed_mph", "trip_distance")
            for expr in (
                F.sum(micros(c).cast(SUM_TYPE)).alias(f"{c}_micros"),
                F.count(micros(c)).alias(f"{c}_n"),
            )
        ],
        F.sum(secs.cast(SUM_TYPE)).alias("duration_seconds"),
        F.count(secs).alias("duration_n"),
    )
    lookup = broadcast_if_small(zones.select(F.col("LocationID").alias("PULocationID"), "Borough"))
    joined = per_zone.join(lookup, "PULocationID", "left")
    return joined.groupBy("Borough", "pickup_hour").agg(
        F.sum("trips").alias("total_trips"),
        mean_from_micros(F.sum("speed_mph_micros"), F.sum("speed_mph_n")).alias("avg_speed_mph"),
        mean_of_sixtieths(F.sum("duration_seconds"), F.sum("duration_n")).alias("avg_duration_minutes"),
        mean_from_micros(F.sum("trip_distance_micros"), F.sum("trip_distance_n")).alias("avg_distance"),
    )


FARE_TOLERANCE = 0.001


def fare_outliers(silver: DataFrame, spread: float = 3.0) -> DataFrame:
    """Trips whose fare lies more than `spread` interquartile ranges outside the quartiles of their route.

    A route is a pair of pickup and dropoff zone. Quartiles are exact; fares within a tenth of a
    cent of the limit are no outliers. Trips meet one row per route.
    """
    route = ["PULocationID", "DOLocationID"]
    usual = exact_percentiles(silver, route, "fare_amount", {"q1": 0.25, "median_fare": 0.5, "q3": 0.75})
    reach = F.lit(spread) * (F.col("q3") - F.col("q1")) + FARE_TOLERANCE
    direction = F.when(F.col("fare_amount") > F.col("q3") + reach, "high").when(F.col("fare_amount") < F.col("q1") - reach, "low")
    return silver.join(usual, route).withColumn("direction", direction).filter("direction IS NOT NULL").select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", *route, "trip_distance", "fare_amount",
        F.col("n").alias("route_trips"), "median_fare", "direction",
    )
