"""Builders for small raw-trip DataFrames used by the tests.

All rows here are made up for the tests: one valid base trip, with fields
overridden per case.
"""

from __future__ import annotations

import datetime as dt

from meterlake.sources.schema import RAW_COLUMNS, RAW_SCHEMA

BASE_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 6, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 6, 8, 30, 0),
    "passenger_count": 1,
    "trip_distance": 10.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 138,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 15.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
}


def trip(**overrides) -> tuple:
    row = dict(BASE_TRIP, **overrides)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMA)
