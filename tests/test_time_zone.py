"""Results do not depend on the session time zone or on repartitioning."""

from __future__ import annotations

import os
import tempfile

from compare import rows_of_spark
from meterlake.operators import gold, trip_insights
from meterlake.plans import inputs
from meterlake.streaming import feed_jobs as jobs


def _run(spark, data_dir, lake):
    silver = inputs.silver(spark, data_dir)
    out = {
        "daily": rows_of_spark(gold.daily_summary(silver)),
        "hourly": rows_of_spark(gold.hourly_stats(silver)),
        "stray": rows_of_spark(trip_insights.stray_timestamps(inputs.raw_trips(spark, data_dir))),
        "daily_repartitioned": rows_of_spark(gold.daily_summary(silver.repartition(5, "PULocationID"))),
    }
    paths = jobs.FeedPaths(lake)
    jobs.run_ingest(spark, data_dir, paths, file_glob="trip_feed.parquet")
    jobs.run_hourly_demand(spark, paths)
    out["feed_hourly"] = rows_of_spark(jobs.read_hourly(spark, paths))
    out["lag"] = rows_of_spark(jobs.lag_monitor(inputs.feed(spark, data_dir)))
    return {k: sorted(v, key=repr) for k, v in out.items()}


def test_session_time_zone_changes_nothing(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _run(spark, sf0001, tempfile.mkdtemp(prefix="tz-utc-"))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = _run(spark, sf0001, tempfile.mkdtemp(prefix="tz-ny-"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc["daily"] == utc["daily_repartitioned"]
    for key in utc:
        assert utc[key] == ny[key], key
    assert os.environ.get("TEST_DATA_DIR")
