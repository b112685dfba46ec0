"""Replacing one month in every layer, on small trips made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import rows_of_spark
from meterlake.operators import gold
from meterlake.operators.silver import silver_from_raw
from meterlake.plans import restatement
from meterlake.plans.lake_jobs import LakePaths
from trip_rows import raw_df, trip

FEBRUARY = dt.date(2024, 2, 1)


def _trip(year, month, day, hour=8, **more):
    start = dt.datetime(year, month, day, hour)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=20), **more)


OTHERS = [
    _trip(2024, 1, 31, 23), _trip(2024, 3, 1), _trip(2009, 2, 3), _trip(2009, 2, 3), _trip(2024, 3, 2, PULocationID=7),
    trip(tpep_pickup_datetime=None),
]
OLD = [_trip(2024, 2, 1, 0), _trip(2024, 2, 5, fare_amount=30.0), _trip(2024, 2, 5, fare_amount=30.0)]
NEW = [_trip(2024, 2, 1, 0, payment_type=2), _trip(2024, 2, 29, 23, fare_amount=12.5)]


def _gold_rows(spark, lake):
    return {table: sorted(map(repr, rows_of_spark(spark.read.parquet(lake.gold(table))))) for table in gold.GOLD_TABLES}


def _built_afresh(spark, rows):
    tables = gold.build_gold(silver_from_raw(raw_df(spark, rows)))
    return {table: sorted(map(repr, rows_of_spark(df))) for table, df in tables.items()}


@pytest.mark.parametrize("corrected", [NEW, []], ids=["corrected", "emptied"])
def test_layers_equal_those_built_afresh(spark, scratch_dir, corrected, monkeypatch):
    lake = LakePaths(os.path.join(scratch_dir, "lake"))
    restatement.load_by_month(spark, raw_df(spark, OTHERS + OLD), lake)
    assert _gold_rows(spark, lake) == _built_afresh(spark, OTHERS + OLD)
    others = {f: os.stat(f).st_mtime_ns for f in _files(lake.bronze) + _files(lake.silver) if "2024-02" not in f}

    # The job stops before each of its writes but the first, and is run again.
    write = restatement.write_layer

    def stop(*args):
        raise InterruptedError

    for writes in (1, 2, 3):
        left = iter([write] * writes)
        monkeypatch.setattr(restatement, "write_layer", lambda *args: next(left, stop)(*args))
        monkeypatch.setattr(restatement, "_write_gold_tables", stop)
        with pytest.raises(InterruptedError):
            restatement.restate_month(spark, FEBRUARY, raw_df(spark, corrected), lake)
        monkeypatch.undo()
    for _ in range(2):
        restatement.restate_month(spark, FEBRUARY, raw_df(spark, corrected), lake)
        assert _gold_rows(spark, lake) == _built_afresh(spark, OTHERS + corrected)
    assert others == {f: os.stat(f).st_mtime_ns for f in others}


def _files(folder):
    return [os.path.join(d, name) for d, _, names in os.walk(folder) for name in names if name.startswith("part-")]


def test_a_file_with_other_months_is_refused(spark, scratch_dir):
    lake = LakePaths(os.path.join(scratch_dir, "lake"))
    restatement.load_by_month(spark, raw_df(spark, OTHERS + OLD), lake)
    before = _gold_rows(spark, lake)
    for stray in (_trip(2009, 2, 3), trip(tpep_pickup_datetime=None)):
        with pytest.raises(ValueError, match="2024-02"):
            restatement.restate_month(spark, FEBRUARY, raw_df(spark, [*NEW, stray]), lake)
    assert _gold_rows(spark, lake) == before
