"""Streams over split inputs: several batches, stops and restarts, and replays.

The inputs are the test tables cut into several files in arrival order; the
final tables must equal the DuckDB reference over the whole table.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import diff, duckdb_for, rows_of_duckdb, rows_of_spark
from meterlake.operators import duckdb_sql as sql
from meterlake.sources.schema import RAW_SCHEMA
from meterlake.streaming import duckdb_sql as feed_sql
from meterlake.streaming import feed_jobs as jobs
from meterlake.streaming import feed_queries, trip_files
from meterlake.streaming.slices import live_slices


def _split(table_path: str, out_dir: str, parts: int, prefix: str) -> list[str]:
    t = pq.read_table(table_path)
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = os.path.join(out_dir, f"{prefix}-{i:02d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _same(spark_df, con, reference):
    got, want = rows_of_spark(spark_df), rows_of_duckdb(con, reference)
    a, b = diff(got, want)
    assert not a and not b, (a, b)


def test_feed_streams_survive_restarts(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    src = os.path.join(scratch_dir, "feed")
    os.makedirs(staged)
    os.makedirs(src)
    files = _split(os.path.join(sf001, "trip_feed.parquet"), staged, 4, "feed")
    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    # First run sees two files, one per micro-batch; the second run resumes with the rest.
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, os.path.join(src, os.path.basename(f)))
        jobs.run_ingest(spark, src, paths, max_files_per_trigger=1)
        jobs.run_upsert(spark, paths)
        jobs.run_history(spark, paths)
        jobs.run_silver_feed(spark, paths)
        jobs.run_daily(spark, paths)
        jobs.run_hourly_demand(spark, paths)
    con = duckdb_for(sf001)
    _same(jobs.read_messages(spark, paths), con, feed_sql.FEED_INGEST_SQL)
    _same(jobs.read_quarantine(spark, paths), con, feed_sql.FEED_QUARANTINE_SQL)
    _same(jobs.read_current(spark, paths), con, feed_sql.FEED_TRIP_UPSERT_SQL)
    _same(jobs.read_silver_feed(spark, paths), con, feed_sql.FEED_SILVER_STREAM_SQL)
    _same(jobs.read_history(spark, paths), con, feed_sql.FEED_TRIP_HISTORY_SQL)
    _same(jobs.read_daily(spark, paths), con, feed_sql.FEED_DAILY_REVENUE_SQL)
    _same(jobs.read_hourly(spark, paths), con, feed_sql.FEED_HOURLY_DEMAND_SQL)

    # Replaying every landed message again (a fresh merge checkpoint) changes nothing.
    replay = jobs.FeedPaths(paths.root)
    before = rows_of_spark(jobs.read_current(spark, paths))
    jobs.merge_messages(spark, jobs.read_messages(spark, replay), 99, replay)
    after = rows_of_spark(jobs.read_current(spark, paths))
    assert sorted(before, key=repr) == sorted(after, key=repr)


def test_upsert_ignores_arrival_order(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    src = os.path.join(scratch_dir, "feed")
    os.makedirs(src)
    _split(os.path.join(sf001, "trip_feed.parquet"), src, 1, "feed")
    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    jobs.run_ingest(spark, src, paths)
    messages = jobs.read_messages(spark, paths)
    # Apply the messages newest first, in three batches: corrections and voids
    # arrive before the messages they replace.
    cuts = messages.approxQuantile("feed_offset", [1 / 3, 2 / 3], 0.0)
    offset = F.col("feed_offset")
    batches = [offset > cuts[1], (offset > cuts[0]) & (offset <= cuts[1]), offset <= cuts[0]]
    for batch_id, cond in enumerate(batches):
        jobs.merge_messages(spark, messages.filter(cond), batch_id, paths, fanout=2)
        jobs.add_history(spark, messages.filter(cond), batch_id, paths, fanout=2)
    con = duckdb_for(sf001)
    for root in (paths.current, paths.history):
        assert [os.path.relpath(p, root) for p in live_slices(spark, root, 2)] == ["tier=1/slice=0", "tier=0/slice=2"]
        # A merge that stopped half-way is not read, and a replay of its batch completes it.
        os.rename(f"{root}/tier=1/slice=0/_SUCCESS", f"{root}/tier=1/slice=0/_stopped")
        assert len(live_slices(spark, root, 2)) == 3
    _same(jobs.read_current(spark, paths, 2), con, feed_sql.FEED_TRIP_UPSERT_SQL)
    _same(jobs.read_history(spark, paths, 2), con, feed_sql.FEED_TRIP_HISTORY_SQL)
    jobs.merge_messages(spark, messages.filter(batches[1]), 1, paths, fanout=2)
    assert len(live_slices(spark, paths.current, 2)) == 2
    _same(jobs.read_current(spark, paths, 2), con, feed_sql.FEED_TRIP_UPSERT_SQL)

    # The rows valid at a moment are the current trips of the messages published by then.
    moment = F.lit("2024-02-10 12:00:00").cast("timestamp_ntz")
    valid = jobs.read_history(spark, paths, 2).filter(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)) & (F.col("status") != "voided")
    )
    then = jobs.winners(messages.filter(F.col("published_at") <= moment)).filter("status <> 'voided'")
    columns = ["trip_key", "revision", "status", "total_amount", "feed_partition", "feed_offset"]
    assert sorted(rows_of_spark(valid.select(columns))) == sorted(rows_of_spark(then.select(columns)))


def test_incremental_ingest_and_daily_merge_across_restarts(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    src = os.path.join(scratch_dir, "trips")
    os.makedirs(staged)
    os.makedirs(src)
    files = _split(os.path.join(sf001, "yellow_trips.parquet"), staged, 5, "trips")
    bronze = os.path.join(scratch_dir, "bronze")
    ckpt = os.path.join(scratch_dir, "bronze_ckpt")
    merge = trip_files.DailyMergePaths(os.path.join(scratch_dir, "daily"))
    for batch in (files[:2], files[2:4], files[4:]):
        for f in batch:
            os.link(f, os.path.join(src, os.path.basename(f)))
        trip_files.run_incremental_ingest(spark, src, bronze, ckpt, max_files_per_trigger=1)
        trip_files.run_daily_merge(spark, src, merge, max_files_per_trigger=2)
        # A second run with nothing new changes nothing.
        trip_files.run_incremental_ingest(spark, src, bronze, ckpt)
    con = duckdb_for(sf001)
    raw_cols = [c.strip() for c in sql.RAW_COLS.split(",")]
    landed = trip_files.read_incremental_bronze(spark, bronze).select(*raw_cols)
    _same(landed, con, f"SELECT {sql.RAW_COLS} FROM yellow_trips")
    _same(trip_files.read_daily(spark, merge), con, sql.GOLD_DAILY_SUMMARY_SQL)
    # A processed file that is rewritten under its name is an error, not silence.
    os.utime(os.path.join(src, os.path.basename(files[0])), (1_800_000_000, 1_800_000_000))
    with pytest.raises(ValueError, match="has changed"):
        trip_files.run_incremental_ingest(spark, src, bronze, ckpt)


def test_feed_streams_keep_running_with_a_processing_time_trigger(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    os.makedirs(src)
    _split(os.path.join(sf0001, "trip_feed.parquet"), src, 2, "feed")
    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    running = jobs.run_ingest(spark, src, paths, every="1 second")
    try:
        assert running and all(q.isActive for q in running)
        for q in running:
            q.processAllAvailable()
    finally:
        for q in running:
            q.stop()
    _same(jobs.read_messages(spark, paths), duckdb_for(sf0001), feed_sql.FEED_INGEST_SQL)


def test_files_with_old_time_stamps_are_read(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "trips")
    os.makedirs(src)
    files = _split(os.path.join(sf0001, "yellow_trips.parquet"), src, 2, "trips")
    os.utime(files[1], (1_600_000_000, 1_600_000_000))
    bronze, checkpoint = (os.path.join(scratch_dir, name) for name in ("bronze", "checkpoint"))
    trip_files.run_incremental_ingest(spark, src, bronze, checkpoint)
    rows = trip_files.read_incremental_bronze(spark, bronze).count()
    assert rows == pq.read_table(os.path.join(sf0001, "yellow_trips.parquet")).num_rows


def test_a_stop_between_the_two_feed_tables_counts_nothing_twice(spark, sf0001, scratch_dir):
    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    feed = spark.read.parquet(os.path.join(sf0001, "trip_feed.parquet"))
    jobs.land_batch(spark, feed, 0, paths)
    jobs.run_hourly_demand(spark, paths)
    # The batch is replayed as if it had stopped before the second table was complete.
    os.rename(f"{paths.quarantine}/batch=0/_SUCCESS", f"{paths.quarantine}/batch=0/_stopped")
    jobs.land_batch(spark, feed, 0, paths)
    jobs.run_hourly_demand(spark, paths)
    con = duckdb_for(sf0001)
    _same(jobs.read_hourly(spark, paths), con, feed_sql.FEED_HOURLY_DEMAND_SQL)
    _same(jobs.read_quarantine(spark, paths), con, feed_sql.FEED_QUARANTINE_SQL)


def test_hours_are_closed_once_and_late_messages_still_count(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    jobs.land_batch(spark, spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")), 0, paths)
    messages = jobs.read_messages(spark, paths)
    cuts = ["2024-01-20", "2024-02-01", "2024-02-20", "2024-03-10", "2025-01-01"]
    closed, still_open = [], []
    for batch_id, (first, end) in enumerate(zip(["2000-01-01", *cuts], cuts)):
        part = messages.filter(F.col("published_at").between(first, end) & (F.col("published_at") < end))
        jobs.add_hours(spark, part, batch_id, paths, fanout=2)
        # A replay, also one that had stopped before its last write, changes nothing.
        os.rename(f"{paths.open_hours}/batch={batch_id}/_SUCCESS", f"{paths.open_hours}/batch={batch_id}/_stopped")
        if batch_id:
            assert jobs.hour_sums(spark, paths, 2).agg(F.max("closed")).first()[0] == 1
        jobs.add_hours(spark, part, batch_id, paths, fanout=2)
        hours = jobs.hour_sums(spark, paths, 2).toPandas()
        assert hours.closed.isin([0, 1]).all()
        final = hours[hours.closed == 1].set_index("window_start").trips
        if closed:
            assert final[closed[-1].index].equals(closed[-1])
        closed.append(final)
        still_open.append((hours.closed == 0).sum())
    assert max(still_open) < 12 and len(closed[-1]) > 1500
    _same(jobs.read_hourly(spark, paths, 2), duckdb_for(sf001), feed_sql.FEED_HOURLY_DEMAND_SQL)


def test_daily_sums_follow_corrections_of_missing_values(spark, scratch_dir):
    """Messages made up for the test: dates and amounts that appear, move and vanish."""
    import datetime as dt

    def message(offset, key, revision, status, day, total, fare):
        trip = dict.fromkeys((f.name for f in RAW_SCHEMA.fields)) | {"total_amount": total, "fare_amount": fare}
        trip["tpep_pickup_datetime"] = day and dt.datetime(2024, 1, day, 8)
        return (0, offset, key, revision, status, *trip.values(), dt.datetime(2024, 2, 1) + dt.timedelta(minutes=offset))

    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    batches = [
        [message(1, "a", 0, "completed", None, 10.0, None), message(2, "b", 0, "completed", 5, None, 7.5), message(3, "c", 1, "voided", 5, 0.0, 0.0)],
        [message(4, "a", 1, "corrected", 5, 12.25, 8.0), message(5, "c", 0, "completed", 5, 99.0, 99.0), message(6, "d", 0, "completed", 6, 1.0, float("nan"))],
        [message(7, "a", 2, "corrected", None, None, 1.0), message(8, "d", 1, "voided", 6, 0.0, 0.0)],
    ]
    want = [
        {(None, 1, 10.0, None), (5, 1, None, 7.5)},
        {(5, 2, 12.25, 7.75), (6, 1, 1.0, None)},
        {(None, 1, None, 1.0), (5, 1, None, 7.5)},
    ]
    for number, (rows, expected) in enumerate(zip(batches, want)):
        spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).write.parquet(f"{paths.messages}/batch={number}")
        jobs.run_daily(spark, paths)
        got = {(r.trip_date and r.trip_date.day, r.trips, r.revenue, r.avg_fare) for r in jobs.read_daily(spark, paths).collect()}
        assert got == expected


def test_daily_sums_take_trips_back_across_merges_and_stops(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    src = os.path.join(scratch_dir, "feed")
    os.makedirs(src)
    _split(os.path.join(sf001, "trip_feed.parquet"), src, 1, "feed")
    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    jobs.run_ingest(spark, src, paths)
    messages = jobs.read_messages(spark, paths)
    parts = [messages.filter(F.pmod(F.xxhash64("feed_offset", "feed_partition"), F.lit(5)) == n) for n in range(5)]
    for number, part in enumerate(parts):
        jobs.add_days(spark, part, number, paths, fanout=2)
        # A stop between the sums and the trips: the replay counts nothing twice.
        os.rename(f"{paths.counted}/tier=0/slice={number}/_SUCCESS", f"{paths.counted}/tier=0/slice={number}/_stopped")
        jobs.add_days(spark, part, number, paths, fanout=2)
    _same(jobs.read_daily(spark, paths, 2), duckdb_for(sf001), feed_sql.FEED_DAILY_REVENUE_SQL)


def test_daily_sums_call_no_python_for_each_trip(spark, scratch_dir, monkeypatch):
    paths, plans = jobs.FeedPaths(os.path.join(scratch_dir, "lake")), []
    monkeypatch.setattr(jobs, "add_slice", lambda spark, root, batch_id, rows, *_: plans.append(rows._jdf.queryExecution().toString()))
    spark.createDataFrame([], jobs.MESSAGE_SCHEMA).write.parquet(f"{paths.messages}/batch=0")
    jobs.run_daily(spark, paths)
    jobs.add_days(spark, spark.read.schema(jobs.MESSAGE_SCHEMA).parquet(paths.messages), 1, paths)
    assert plans and not any("Pandas" in plan or "Python" in plan for plan in plans)


def test_feed_tables_of_odd_rows(spark, odd_dir):
    con = duckdb_for(odd_dir)
    _same(feed_queries.feed_silver_stream(spark, odd_dir), con, feed_sql.FEED_SILVER_STREAM_SQL)
    _same(feed_queries.feed_daily_revenue(spark, odd_dir), con, feed_sql.FEED_DAILY_REVENUE_SQL)
    _same(feed_queries.feed_trip_history(spark, odd_dir), con, feed_sql.FEED_TRIP_HISTORY_SQL)
    _same(feed_queries.feed_hourly_demand(spark, odd_dir), con, feed_sql.FEED_HOURLY_DEMAND_SQL)
