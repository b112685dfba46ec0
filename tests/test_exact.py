"""Exact rounding helpers against decimal arithmetic in Python."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions.exact import half_up_div, r2_mean, r2_sum

cents = st.integers(min_value=-10**9, max_value=10**9)


def _expected_mean(values):
    d = [Decimal(v) / 100 for v in values]
    return float((sum(d) / len(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=15, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40))
def test_mean_and_sum_of_cent_values(spark, values):
    df = spark.createDataFrame([(v / 100,) for v in values], "x double").repartition(3)
    got = df.agg(r2_mean("x").alias("m"), r2_sum("x").alias("s")).first()
    assert got.m == _expected_mean(values)
    assert got.s == float(sum(Decimal(v) / 100 for v in values))


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,)], "x double")
    got = [r[1] for r in df.groupBy("x").agg(r2_mean("x")).orderBy("x").collect()]
    assert got == [-2.68, 1.01]


def test_half_up_division(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0), (6, -4)], "a long, b long")
    got = [r[0] for r in df.select(half_up_div(F.col("a"), F.col("b"))).collect()]
    assert got == [3, -3, 2, None, -2]


def test_non_finite_values_are_left_out(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,), (2.0,)], "x double")
    got = df.agg(r2_mean("x"), r2_sum("x")).first()
    assert tuple(got) == (1.5, 3.0)


def test_order_and_partitioning_do_not_matter(spark):
    values = [(0.1 * i,) for i in range(1, 2001)]
    one = spark.createDataFrame(values, "x double").coalesce(1).agg(r2_sum("x")).first()[0]
    many = spark.createDataFrame(values[::-1], "x double").repartition(7).agg(r2_sum("x")).first()[0]
    assert one == many == 200100.0


def test_duration_means_are_exact_in_seconds(spark):
    from meterlake.functions.exact import r2_mean_sixtieths

    # Ten made-up durations (in seconds) whose exact mean is 1.005 minutes: a tie
    # that rounding each value to the millionth first would push below 1.005.
    seconds = [59, 59, 59, 60, 60, 60, 60, 60, 60, 66]
    df = spark.createDataFrame([(s / 60,) for s in seconds], "m double")
    assert df.agg(r2_mean_sixtieths("m")).first()[0] == 1.01
    assert df.agg(r2_mean("m")).first()[0] == 1.0


def test_sums_and_means_of_very_large_values_are_exact(spark):
    from meterlake.functions.exact import r2_mean, r2_sum

    df = spark.createDataFrame([(2e12,), (100.0,), (0.5,)], "v double")
    assert df.agg(r2_sum("v"), r2_mean("v")).first()[:] == (2000000000100.5, round(2000000000100.5 / 3, 2))
