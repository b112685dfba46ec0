"""Reading raw files under the fixed schema, and layer writes that replace."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.sources.lake import read_raw, write_layer
from meterlake.sources.schema import RAW_COLUMNS


def test_missing_columns_read_as_null_and_narrow_integers_widen(spark, scratch_dir):
    # A made-up older export: no Airport_fee column, 32-bit passenger counts and rate codes.
    table = pa.table({
        "VendorID": pa.array([1, 2], pa.int32()),
        "tpep_pickup_datetime": pa.array([dt.datetime(2024, 1, 1, 8), None], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([dt.datetime(2024, 1, 1, 8, 20), None], pa.timestamp("us")),
        "passenger_count": pa.array([1, None], pa.int32()),
        "trip_distance": pa.array([2.5, 0.0]),
        "RatecodeID": pa.array([1, 99], pa.int32()),
        "fare_amount": pa.array([12.0, float("nan")]),
    })
    path = os.path.join(scratch_dir, "old.parquet")
    pq.write_table(table, path)
    df = read_raw(spark, path)
    assert df.columns == RAW_COLUMNS
    rows = df.collect()
    assert rows[0].passenger_count == 1 and rows[0].Airport_fee is None and rows[0].RatecodeID == 1
    assert rows[1].fare_amount != rows[1].fare_amount  # NaN stays NaN
    assert dict(df.dtypes)["passenger_count"] == "bigint"


def test_write_layer_replaces_and_counts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "layer")
    assert write_layer(spark.range(10).withColumnRenamed("id", "x"), path) == 10
    assert write_layer(spark.range(3).withColumnRenamed("id", "x"), path) == 3
    assert spark.read.parquet(path).count() == 3
