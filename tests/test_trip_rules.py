"""Cleaning rules and trip features on small made-up trips, boundaries included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.functions.trip_rules import payment_label, time_of_day
from meterlake.operators.silver import (
    add_features,
    clean_trips,
    cleaning_audit,
    rejection_reasons,
    silver_from_raw,
)
from trip_rows import raw_df, trip

T0 = dt.datetime(2024, 1, 6, 8, 0, 0)


def _kept(spark, rows):
    return clean_trips(raw_df(spark, rows)).count()


def test_fares_above_zero_are_kept(spark):
    rows = [trip(fare_amount=v) for v in (-0.01, 0.0, 0.01, 52.0, None)]
    assert _kept(spark, rows) == 2


def test_distances_between_zero_and_the_limit_are_kept(spark):
    rows = [trip(trip_distance=v) for v in (0.0, 0.01, 499.99, 500.0, None)]
    assert _kept(spark, rows) == 2


def test_one_to_eight_passengers_are_kept(spark):
    assert [n for n in range(-1, 12) if _kept(spark, [trip(passenger_count=n)])] == [1, 2, 3, 4, 5, 6, 7, 8]


def test_every_hour_has_its_time_of_day(spark):
    df = spark.range(24).withColumn("part", time_of_day(F.col("id").cast("int")))
    got = {}
    for row in df.orderBy("id").collect():
        got.setdefault(row.part, []).append(row.id)
    assert got == {
        "night": [*range(6), 21, 22, 23], "morning": [*range(6, 12)],
        "afternoon": [*range(12, 17)], "evening": [*range(17, 21)],
    }


def test_duration_in_minutes_may_be_negative(spark):
    rows = [trip(tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(seconds=s)) for s in (90, 0, -45)]
    assert [r[0] for r in add_features(raw_df(spark, rows)).select("trip_duration_minutes").collect()] == [1.5, 0.0, -0.75]


def test_only_four_payment_codes_have_a_label(spark):
    df = spark.range(-1, 7).withColumn("label", payment_label(F.col("id")))
    labels = {r.id: r.label for r in df.collect()}
    assert [labels.pop(n) for n in (1, 2, 3, 4)] == ["Credit Card", "Cash", "No Charge", "Dispute"]
    assert set(labels.values()) == {"Unknown"}


def test_tip_share_of_the_fare(spark):
    cases = [(3.0, 12.0, 25.0), (0.0, 8.0, 0.0), (1.0, 0.0, 0.0), (None, 8.0, None), (1.0, None, 0.0)]
    rows = [trip(tip_amount=tip, fare_amount=fare) for tip, fare, _ in cases]
    got = [r[0] for r in add_features(raw_df(spark, rows)).select("tip_percentage").collect()]
    assert got == [share for *_, share in cases]


def test_weekend_flag(spark):
    # 2024-01-07 is a Sunday; day numbers run 1 (Sunday) to 7 (Saturday).
    days = [dt.datetime(2024, 1, 7 + i, 12) for i in range(7)]
    rows = [trip(tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(minutes=5)) for d in days]
    got = add_features(raw_df(spark, rows)).select("pickup_day_of_week", "is_weekend").collect()
    assert [r[0] for r in got] == [1, 2, 3, 4, 5, 6, 7]
    assert [r[1] for r in got] == [True, False, False, False, False, False, True]


def test_speed_and_zero_duration(spark):
    rows = [trip(trip_distance=10.0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=30)),
            trip(trip_distance=10.0, tpep_dropoff_datetime=T0)]
    got = [r[0] for r in add_features(raw_df(spark, rows)).select("speed_mph").collect()]
    assert got == [20.0, None]


def test_all_features_of_one_trip(spark):
    row = add_features(raw_df(spark, [trip()])).collect()[0]
    assert (row.trip_duration_minutes, row.speed_mph, row.pickup_hour, row.pickup_day_of_week,
            row.pickup_month, row.time_of_day, row.is_weekend, row.fare_per_mile,
            row.tip_percentage, row.payment_type_desc) == (
        30.0, 20.0, 8, 7, 1, "morning", True, 1.0, 20.0, "Credit Card")


def test_cleaning_boundaries_are_dropped(spark):
    rows = [
        trip(trip_distance=500.0),
        trip(total_amount=2000.0),
        trip(tpep_dropoff_datetime=T0),
        trip(passenger_count=None),
        trip(fare_amount=float("nan")),
        trip(fare_amount=float("inf")),
        trip(PULocationID=None),
        trip(tpep_pickup_datetime=None),
    ]
    assert _kept(spark, rows) == 0


def test_plausibility_boundaries_are_dropped(spark):
    rows = [
        trip(tpep_dropoff_datetime=T0 + dt.timedelta(minutes=180)),
        trip(trip_distance=75.0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=30)),  # exactly 150 mph
        trip(trip_distance=74.9, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=30)),
    ]
    assert silver_from_raw(raw_df(spark, rows)).count() == 1


def test_sub_second_times_truncate_before_subtracting(spark):
    a = dt.datetime(2024, 1, 6, 0, 0, 0, 900_000)
    b = dt.datetime(2024, 1, 6, 0, 0, 1, 100_000)
    got = add_features(raw_df(spark, [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b)]))
    assert got.select("trip_duration_minutes").first()[0] == 1 / 60


def test_audit_and_rejections_count_each_stage(spark):
    rows = [trip(), trip(), trip(fare_amount=0.0), trip(tpep_dropoff_datetime=T0 + dt.timedelta(hours=4))]
    df = raw_df(spark, rows)
    audit = {r.stage: r for r in cleaning_audit(df).collect()}
    assert (audit["cleaning"].rows_in, audit["cleaning"].rows_out, audit["cleaning"].pct_removed) == (4, 3, 25.0)
    assert (audit["plausibility"].rows_in, audit["plausibility"].rows_out) == (3, 2)
    reasons = {r.rule: r.failing_rows for r in rejection_reasons(df).collect()}
    assert reasons["fare_amount > 0"] == 1
    assert reasons["duration over 0 and under 180 minutes"] == 1
    assert sum(reasons.values()) == 2


def test_empty_input_gives_null_rates(spark):
    audit = cleaning_audit(raw_df(spark, [])).collect()
    assert all(r.rows_in == 0 and r.pct_removed is None for r in audit)
