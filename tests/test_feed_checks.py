"""Feed validation, offset gaps and late counting on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json

from compare import diff, rows_of_duckdb, rows_of_spark
from meterlake.sources.schema import FEED_SCHEMA
from meterlake.streaming import duckdb_sql as feed_sql
from meterlake.streaming import feed_jobs as jobs
from meterlake.streaming.messages import classify
from meterlake.streaming.runtime import table_files

T = dt.datetime(2024, 1, 10, 12, 0, 0)


def _payload(key, **over):
    body = {
        "trip_key": key, "revision": 0, "status": "completed", "VendorID": 2,
        "tpep_pickup_datetime": "2024-01-10 11:00:00", "tpep_dropoff_datetime": "2024-01-10 11:20:00",
        "passenger_count": 1, "trip_distance": 3.1, "RatecodeID": 1, "store_and_fwd_flag": "N",
        "PULocationID": 138, "DOLocationID": 236, "payment_type": 1, "fare_amount": 12.5, "extra": 1,
        "mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0, "improvement_surcharge": 1.0,
        "total_amount": 17.0, "congestion_surcharge": 2.5, "Airport_fee": 0,
    }
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


# Every payload below is made up for the test, the broken ones on purpose.
CASES = [
    ("trp-1", _payload("trp-1"), None),
    ("trp-2", _payload("trp-2", fare_amount="12.5"), "fare_amount has the wrong type"),
    ("trp-3", _payload("trp-3", VendorID=2.0), "VendorID has the wrong type"),
    ("trp-4", _payload("trp-4", tpep_pickup_datetime="2024-02-30 10:00:00"), "tpep_pickup_datetime has the wrong type"),
    ("trp-5", _payload("trp-5", revision=-1), "revision missing or not a non-negative integer"),
    ("trp-6", _payload("trp-6", status="lost"), "status missing or unknown"),
    ("trp-7", _payload("other"), "trip_key differs from the message key"),
    (None, _payload("trp-8"), "trip_key column is NULL"),
    ("trp-9", "", "empty payload"),
    ("trp-10", '{"trip_key": "trp-10", "revision": 0', "payload is not JSON"),
    ("trp-11", "[1, 2]", "payload is not a JSON object"),
    ("trp-12", "relevé – état ok", "payload is not JSON"),
    ("trp-13", _payload("trp-13", tip_amount=None, Airport_fee=...), None),
    ("trp-14", _payload("trp-14", store_and_fwd_flag=1), "store_and_fwd_flag has the wrong type"),
    ("trp-15", _payload("trp-15", fare_amount="NaN"), "fare_amount has the wrong type"),
    ("trp-16", _payload("trp-16", tpep_dropoff_datetime="2024-01-10 11:20:00.123456"), None),
    ("trp-17", _payload("trp-17", trip_key=...), "trip_key missing or not text"),
    ("trp-18", _payload("trp-18") + " trailing", "payload is not JSON"),
    ("trp-19", _payload("trp-19") + " " + _payload("trp-19"), "payload is not JSON"),
    ("trp-20", _payload("trp-20") + ", " + _payload("trp-20"), "payload is not JSON"),
    ("trp-21", _payload("trp-21") + "}", "payload is not JSON"),
    ("trp-22", _payload("trp-22") + "]", "payload is not JSON"),
    ("trp-23", _payload("trp-23", tpep_pickup_datetime="2024-01-10 11:00:00\n"), "tpep_pickup_datetime has the wrong type"),
]


def test_classify_names_the_failed_rule(spark):
    rows = [(0, i, key, payload, T) for i, (key, payload, _) in enumerate(CASES)]
    got = {r.feed_offset: r for r in classify(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    for i, (_, _, reason) in enumerate(CASES):
        assert got[i].reason == reason, (i, got[i].reason)
    assert got[12].tip_amount is None and got[12].Airport_fee is None and got[12].fare_amount == 12.5
    assert got[15].tpep_dropoff_datetime == dt.datetime(2024, 1, 10, 11, 20, 0, 123456)
    assert got[0].extra == 1.0 and got[0].VendorID == 2


def test_offset_gaps_across_small_blocks(spark):
    import duckdb

    offsets = [(p, o) for p in (0, 1) for o in range(0, 40) if not (p == 0 and 7 <= o <= 12) and o not in (25, 26)]
    offsets += [(1, 5)]  # a redelivered copy
    rows = [(p, o, f"trp-{p}-{o}", "{}", T) for p, o in offsets]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = jobs.offset_gaps(feed, block=8)
    con = duckdb.connect()
    con.register("trip_feed", feed.toPandas())
    a, b = diff(rows_of_spark(got), rows_of_duckdb(con, feed_sql.FEED_OFFSET_GAPS_SQL))
    assert not a and not b
    assert sorted(tuple(r) for r in got.collect()) == [(0, 7, 12, 6), (0, 25, 26, 2), (1, 25, 26, 2)]


def test_late_messages_are_counted_apart(spark, scratch_dir):
    import os

    src = os.path.join(scratch_dir, "feed")
    pickup = "2024-01-10 11:10:00"
    # Window 11:00-12:00 closes at 12:00; with 2 hours of lateness, 14:00 is the limit.
    rows = [
        (0, 0, "trp-a", _payload("trp-a", tpep_pickup_datetime=pickup, total_amount=10.0), dt.datetime(2024, 1, 10, 11, 30)),
        (0, 1, "trp-b", _payload("trp-b", tpep_pickup_datetime=pickup, total_amount=5.25), dt.datetime(2024, 1, 10, 14, 0)),
        (0, 2, "trp-c", _payload("trp-c", tpep_pickup_datetime=pickup, total_amount=7.0), dt.datetime(2024, 1, 10, 14, 0, 1)),
        (0, 3, "trp-a", _payload("trp-a", tpep_pickup_datetime=pickup, revision=1, status="corrected"), dt.datetime(2024, 1, 10, 15)),
    ]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(src)
    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    jobs.run_ingest(spark, src, paths)
    jobs.run_hourly_demand(spark, paths)
    got = jobs.read_hourly(spark, paths).collect()
    assert [tuple(r) for r in got] == [
        (dt.datetime(2024, 1, 10, 11), dt.datetime(2024, 1, 10, 12), 2, 15.25, 1)
    ]


def _write_feed(spark, rows, path):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_every_message_is_landed_once_however_late_it_comes(spark, scratch_dir):
    import os

    src, paths = os.path.join(scratch_dir, "feed"), jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    day = dt.timedelta(days=1)
    good = [(0, n, f"trp-{n}", _payload(f"trp-{n}"), T + 9 * day * (2 - n)) for n in range(3)]
    broken = (1, 0, "trp-x", "made up, no JSON", T - 30 * day)
    # Newest messages first, the oldest in the last file, with copies of earlier ones.
    for rows in ([good[0]], [good[1], good[0]], [good[2], broken, good[0], good[1]], [broken]):
        _write_feed(spark, rows, src)
        jobs.run_ingest(spark, src, paths)
    assert sorted(r.feed_offset for r in jobs.read_messages(spark, paths).collect()) == [0, 1, 2]
    assert [r.trip_key for r in jobs.read_quarantine(spark, paths).collect()] == ["trp-x"]


def test_a_batch_stopped_between_its_two_tables_is_made_good(spark, scratch_dir):
    import os

    paths = jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    batch = spark.createDataFrame([(0, 0, "trp-0", _payload("trp-0"), T), (0, 1, "trp-1", "{", T)], FEED_SCHEMA)
    # As after a stop: the first table has its slice, the second one has not.
    jobs.well_formed(classify(batch)).write.parquet(f"{paths.messages}/batch=0")
    for _ in range(2):
        jobs.land_batch(spark, batch, 0, paths)
    assert jobs.read_messages(spark, paths).count() == jobs.read_quarantine(spark, paths).count() == 1


def test_no_window_is_lost_to_a_pickup_weeks_ahead(spark, scratch_dir):
    import os

    src, paths = os.path.join(scratch_dir, "feed"), jobs.FeedPaths(os.path.join(scratch_dir, "lake"))
    pickups = ["2024-03-30 10:00:00", "2024-01-10 11:00:00", "2024-01-10 11:30:00"]
    for n, pickup in enumerate(pickups):
        sent = dt.datetime(2024, 1, 19, 13) if n == 2 else dt.datetime(2024, 1, 10, 12)
        _write_feed(spark, [(0, n, f"trp-{n}", _payload(f"trp-{n}", tpep_pickup_datetime=pickup), sent)], src)
        jobs.run_ingest(spark, src, paths)
        jobs.run_hourly_demand(spark, paths)
    got = sorted((r.window_start.month, r.trips, r.late_trips) for r in jobs.read_hourly(spark, paths).collect())
    assert got == [(1, 1, 1), (3, 1, 0)]


def test_feed_may_be_a_file_or_a_folder(spark, sf0001, scratch_dir):
    import os
    import shutil

    found = []
    for name, parts in (("file", 1), ("folder", 3)):
        data = os.path.join(scratch_dir, name)
        os.makedirs(data)
        if parts == 1:
            shutil.copy(os.path.join(sf0001, "trip_feed.parquet"), data)
        else:
            spark.read.parquet(f"{sf0001}/trip_feed.parquet").repartition(parts).write.parquet(f"{data}/trip_feed.parquet")
        paths = jobs.FeedPaths(os.path.join(scratch_dir, f"lake-{name}"))
        jobs.run_ingest(spark, table_files(data, "trip_feed"), paths)
        found.append(jobs.read_messages(spark, paths).select("feed_partition", "feed_offset"))
    assert found[0].count() == found[1].count() > 0 and found[0].exceptAll(found[1]).isEmpty()
