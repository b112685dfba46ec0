"""Layer writes, reruns, publishing, the warehouse, profiling and sampling."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, duckdb_for, rows_of_duckdb, rows_of_spark
from meterlake.operators import duckdb_sql as sql
from meterlake.plans import inputs, lake_jobs, reports
from meterlake.sources.lake import read_raw
from meterlake.sources.schema import RAW_COLUMNS


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bronze_and_silver_layers(spark, sf0001):
    con = duckdb_for(sf0001)
    bronze = lake_jobs.ingest_bronze(spark, sf0001)
    assert bronze.select("source_file").distinct().collect()[0][0] == "yellow_taxi_2024_q1"
    assert bronze.select("ingestion_timestamp").distinct().count() == 1
    a, b = diff(rows_of_spark(bronze.select(*RAW_COLUMNS)), rows_of_duckdb(con, f"SELECT {sql.RAW_COLS} FROM yellow_trips"))
    assert not a and not b
    silver = lake_jobs.build_silver(spark, sf0001).drop("ingestion_timestamp")
    want = rows_of_duckdb(con, sql._with(sql.SILVER_CTES, "SELECT * FROM silver"))
    a, b = diff(rows_of_spark(silver), want)
    assert not a and not b
    # A rerun replaces the layers; nothing is appended.
    assert lake_jobs.build_silver(spark, sf0001).count() == len(want)
    assert lake_jobs.ingest_bronze(spark, sf0001).count() == con.sql("SELECT count(*) FROM yellow_trips").fetchall()[0][0]


def test_silver_month_partitions_are_pruned(spark, sf0001):
    lake = lake_jobs.lake_for(spark, sf0001)
    lake_jobs.build_silver(spark, sf0001)
    text = _plan(lake_jobs.read_silver(spark, lake.silver).filter(F.col("pickup_month") == 2))
    assert "PartitionFilters: [isnotnull(pickup_month" in text


def test_cleaning_filters_reach_the_scan_and_no_python_runs(spark, sf0001):
    plan = _plan(reports.clean_trips(spark, sf0001))
    assert "GreaterThan(fare_amount,0.0)" in plan and "LessThan(trip_distance,500.0)" in plan
    daily = _plan(lake_jobs.gold_ops.daily_summary(inputs.silver(spark, sf0001)))
    assert "ReadSchema: struct<tpep_pickup_datetime" in daily and "tip_amount" not in daily.split("ReadSchema")[1][:400]
    for q in (reports.kpi_overview, reports.borough_summary, reports.zone_coverage_check):
        text = _plan(q(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_profiles(spark, sf0001):
    raw = read_raw(spark, os.path.join(sf0001, "yellow_trips.parquet"))
    preview = reports.profile_preview(spark, sf0001)
    assert preview.count() == 5 and preview.exceptAll(raw).count() == 0
    con = duckdb_for(sf0001)
    got = {r.column_name: r for r in reports.profile_describe(spark, sf0001).collect()}
    for r in con.sql(sql.PROFILE_DESCRIBE_SQL).fetchall():
        g = got[r[0]]
        assert g.value_count == r[1] and g.min_value == r[4] and g.max_value == r[5]
        assert abs(g.mean - r[2]) <= 1e-9 * max(1, abs(r[2]))
        assert abs(g.stddev - r[3]) <= 1e-9 * max(1, abs(r[3]))


def test_registered_streams_rerun_without_duplicates(spark, sf0001):
    from meterlake.streaming import feed_queries

    first = feed_queries.incremental_ingest(spark, sf0001).count()
    again = feed_queries.incremental_ingest(spark, sf0001).count()
    raw = inputs.raw_trips(spark, sf0001).count()
    assert first == again == raw
    assert feed_queries.gold_daily_merge(spark, sf0001).count() == feed_queries.gold_daily_merge(spark, sf0001).count()


def test_reconciliation_flags_a_gold_table_that_lost_trips(spark, sf0001):
    from meterlake.operators import gold as gold_ops

    silver = inputs.silver(spark, sf0001)
    gold = gold_ops.build_gold(silver)
    gold["location_stats"] = gold["location_stats"].filter(F.col("PULocationID") != 138)
    got = {r.table_name: r.balanced for r in gold_ops.gold_reconciliation(silver, gold).collect()}
    assert got == {"hourly_stats": True, "location_stats": False, "payment_stats": True, "daily_summary": True}
