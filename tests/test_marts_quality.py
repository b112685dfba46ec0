"""Marts, dashboard queries and quality checks on small made-up gold tables."""

from __future__ import annotations

import datetime as dt

from meterlake.operators import marts, serving

HOURLY = (
    "pickup_month int, pickup_day_of_week int, pickup_hour int, time_of_day string, is_weekend boolean, "
    "total_trips bigint, avg_distance_miles double, avg_duration_minutes double, avg_fare double, "
    "total_revenue double, avg_tip_pct double, avg_speed_mph double"
)
DAILY = (
    "trip_date date, pickup_month int, total_trips bigint, daily_revenue double, avg_distance double, "
    "avg_fare double, active_pickup_zones bigint"
)


def _hourly_row(month, dow, hour, trips, fare):
    return (month, dow, hour, "morning", dow in (1, 7), trips, 1.0, 10.0, fare, trips * fare, 10.0, 12.0)


def test_peak_hours_take_unweighted_means(spark):
    hourly = spark.createDataFrame([_hourly_row(1, 2, 8, 1, 10.0), _hourly_row(2, 3, 8, 99, 20.0)], HOURLY)
    row = marts.mart_peak_hours(hourly).collect()[0]
    assert (row.total_trips, row.avg_fare, row.total_revenue) == (100, 15.0, 1990.0)


def test_demand_levels_at_thresholds(spark):
    rows = [_hourly_row(1, 2, h, t, 10.0) for h, t in enumerate([150000, 150001, 300000, 300001])]
    got = {r.pickup_hour: r.demand_level for r in marts.mart_peak_hours(spark.createDataFrame(rows, HOURLY)).collect()}
    assert got == {0: "Off-Peak", 1: "Moderate", 2: "Moderate", 3: "Peak"}


def test_revenue_trends_cut_then_window_over_rows(spark):
    days = [(dt.date(2023, 12, 31), 999.0), (dt.date(2024, 1, 1), 200.0), (dt.date(2024, 1, 2), 205.0),
            (dt.date(2024, 1, 4), 0.0), (dt.date(2024, 1, 5), 100.0)]
    daily = spark.createDataFrame([(d, d.month, 10, r, 1.0, 1.0, 3) for d, r in days], DAILY)
    got = marts.mart_revenue_trends(daily).orderBy("trip_date").collect()
    assert [r.revenue_7day_avg for r in got] == [200.0, 202.5, 135.0, 126.25]
    assert [r.revenue_day_over_day_pct for r in got] == [None, 2.0, -100.0, None]
    assert [r.trips_7day_avg for r in got] == [10.0, 10.0, 10.0, 10.0]


def test_day_over_day_rounds_half_to_even(spark):
    days = [(dt.date(2024, 1, 1), 100.0), (dt.date(2024, 1, 2), 102.5), (dt.date(2024, 1, 3), 100.5)]
    daily = spark.createDataFrame([(d, 1, 1, r, 1.0, 1.0, 1) for d, r in days], DAILY)
    got = [r.revenue_day_over_day_pct for r in marts.mart_revenue_trends(daily).orderBy("trip_date").collect()]
    assert got[1] == 2.0  # 2.5 rounds to even


def test_quartiles_of_258_zones_with_ties(spark):
    loc = spark.createDataFrame(
        [(z, 10 if z % 3 else 20, 1.0, 1.0, 1.0, float(z % 7)) for z in range(1, 259)],
        "PULocationID int, total_pickups bigint, avg_fare double, avg_distance double, "
        "avg_tip_pct double, total_revenue double",
    )
    perf = marts.mart_location_performance(loc)
    sizes = sorted((r[0], r[1]) for r in perf.groupBy("pickup_volume_quartile").count().collect())
    assert [s for _, s in sizes] == [65, 65, 64, 64]
    tiers = {r.revenue_quartile: r.location_tier for r in perf.collect()}
    assert tiers == {4: "High Value", 3: "Medium Value", 2: "Low Value", 1: "Minimal Value"}
    # Ties on pickups are broken by zone id: the lowest ids of the smaller count come first.
    first = perf.filter("pickup_volume_quartile = 1").agg({"pu_location_id": "max"}).first()[0]
    assert first == 97


def test_payment_shares_add_to_100(spark):
    pay = spark.createDataFrame(
        [("Cash", 1, 1, 10.0, 0.0, 10.0), ("Credit Card", 1, 2, 10.0, 2.0, 24.0), ("Dispute", 1, 0, 0.0, 0.0, 0.0)],
        "payment_type_desc string, pickup_month int, total_trips bigint, avg_fare double, avg_tip double, "
        "total_revenue double",
    )
    got = {r.payment_type_desc: r for r in marts.mart_payment_insights(pay).collect()}
    assert (got["Cash"].market_share_pct, got["Credit Card"].market_share_pct) == (33.33, 66.67)
    assert got["Credit Card"].tip_rate_pct == 20.0 and got["Dispute"].tip_rate_pct is None


def test_busiest_hour_ties_prefer_earlier_hour_and_weekday(spark):
    peak = spark.createDataFrame(
        [(9, False, 5), (8, True, 5), (8, False, 5), (7, False, 1)],
        "pickup_hour int, is_weekend boolean, total_trips bigint",
    )
    assert tuple(serving.kpi_busiest_hour(peak).first()) == (8, False, 5)


def test_views_and_invariants_on_real_trips(spark, sf001):
    from meterlake.operators import gold as gold_ops
    from meterlake.plans import inputs
    from meterlake.plans.lake_jobs import build_marts

    silver = inputs.silver(spark, sf001)
    gold = gold_ops.build_gold(silver)
    names = marts.register_views(gold, build_marts(gold))
    assert "stg_location_stats" in names and "mart_payment_insights" in names
    shares = spark.sql(
        "SELECT pickup_month, sum(market_share_pct) AS s FROM mart_payment_insights GROUP BY pickup_month"
    ).collect()
    assert all(abs(r.s - 100) <= 0.05 for r in shares)
    assert spark.sql("SELECT count(*) FROM stg_location_stats WHERE pu_location_id IS NULL").first()[0] == 0
    n = silver.count()
    assert spark.sql("SELECT sum(total_trips) FROM stg_hourly_stats").first()[0] == n
    assert spark.sql("SELECT sum(total_trips) FROM mart_peak_hours").first()[0] == n
