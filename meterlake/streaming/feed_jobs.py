"""Structured Streaming jobs over the trip feed.

Flow::

    feed files --(ingest: parse, validate, drop redeliveries)--> messages, quarantine
    messages --(merge by trip_key)--> current trips (+ tombstones for voids), silver feed
    messages --(states by trip_key)--> trip history
    messages --(changes by trip_key)--> daily revenue
    messages --(sums by pickup hour)--> hourly demand

Every stream keeps its progress in a checkpoint under the shared lake folder,
so a stop and restart resumes without losing or repeating input. Batches write
slices of their own, so a replayed batch changes nothing.

All tables but the landed messages are kept as slices that are merged in tiers (see
`slices`): a batch writes no more than it brought, and what remains to be
settled between slices is settled when they are read or merged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from meterlake.functions.clock import as_clock, as_instant, ntz_literal
from meterlake.functions.exact import SUM_TYPE, mean_from_micros, micros, sum_from_micros
from meterlake.functions.trip_rules import passes_cleaning, passes_plausibility
from meterlake.operators.running import with_running
from meterlake.operators.silver import add_features
from meterlake.sources.schema import FEATURE_COLUMNS, FEED_SCHEMA, RAW_SCHEMA
from meterlake.streaming.messages import (
    MESSAGE_ID,
    QUARANTINE_COLUMNS,
    TRIP_MESSAGE_COLUMNS,
    VOIDED,
    classify,
    malformed,
    well_formed,
)
from meterlake.streaming.runtime import child_names, file_stream, path_exists, settle, start_stream
from meterlake.streaming.slices import FANOUT, add_slice, live_slices, read_slices

MESSAGE_SCHEMA = StructType(
    [
        FEED_SCHEMA["feed_partition"],
        FEED_SCHEMA["feed_offset"],
        StructField("trip_key", StringType()),
        StructField("revision", IntegerType()),
        StructField("status", StringType()),
        *RAW_SCHEMA.fields,
        FEED_SCHEMA["published_at"],
    ]
)
SLICE_SCHEMA = StructType([FEED_SCHEMA["feed_partition"], FEED_SCHEMA["feed_offset"], StructField("batch", LongType())])
CURRENT_COLUMNS = (
    ["trip_key", "revision", "status"]
    + [f.name for f in RAW_SCHEMA.fields]
    + ["published_at", "feed_partition", "feed_offset"]
)
SILVER_FEED_COLUMNS = ["trip_key"] + [f.name for f in RAW_SCHEMA.fields] + FEATURE_COLUMNS
DEFAULT_LATENESS = dt.timedelta(hours=2)
# How far messages may arrive out of the order in which they were published before hours are closed.
DEFAULT_DISORDER = dt.timedelta(hours=1)


@dataclass(frozen=True)
class FeedPaths:
    """Tables and checkpoints of the feed jobs, all under one shared folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def messages(self) -> str:
        return self.table("messages")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")

    @property
    def current(self) -> str:
        return self.table("current_trips")

    @property
    def silver(self) -> str:
        return self.table("silver_feed")

    @property
    def daily(self) -> str:
        return self.table("daily_revenue")

    @property
    def counted(self) -> str:
        """What each trip counts for in the daily revenue."""
        return self.table("daily_revenue_trips")

    @property
    def history(self) -> str:
        return self.table("trip_history")

    @property
    def hourly(self) -> str:
        return self.table("hourly_demand")

    @property
    def open_hours(self) -> str:
        return self.table("hourly_demand_open")


# Ingest ----------------------------------------------------------------------

def feed_source(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed files of a folder as a stream of delivered messages."""
    reader = file_stream(spark).schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: FeedPaths) -> None:
    """Write one batch's new messages, good and bad, as slices of their tables.

    A message is new if no earlier slice has it, however old it is. Only the offsets between
    the batch's smallest and largest are read back. A replayed batch leaves slices that are
    complete as they are, since other streams may have read them, and writes the others.
    """
    tables = {paths.messages: well_formed, paths.quarantine: malformed}
    slices = {f"{table}/batch={batch_id}": pick for table, pick in tables.items()}
    slices = {path: pick for path, pick in slices.items() if not path_exists(spark, f"{path}/_SUCCESS")}
    if not slices:
        return
    new = batch.dropDuplicates(MESSAGE_ID)
    first, last = batch.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    for table in tables:
        if first is not None and path_exists(spark, table):
            landed = spark.read.schema(SLICE_SCHEMA).parquet(table)
            landed = landed.filter((F.col("batch") < batch_id) & F.col("feed_offset").between(first, last))
            new = new.join(landed.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    classified = classify(new).persist()
    try:
        for path, pick in slices.items():
            pick(classified).write.mode("overwrite").parquet(path)
    finally:
        classified.unpersist()


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    paths: FeedPaths,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Parse and validate every available feed file; land good and bad messages.

    Processes everything available and then stops, or keeps running every `every` (the query
    is returned). `source_dir` is a folder of files or a single file.
    """
    writer = (
        feed_source(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: land_batch(spark, df, batch_id, paths))
        .option("checkpointLocation", paths.checkpoint("ingest"))
    )
    return settle([start_stream(writer, every)], every, timeout_s)


def read_messages(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(paths.messages).select(*TRIP_MESSAGE_COLUMNS)


def read_quarantine(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine).select(*QUARANTINE_COLUMNS)


# Current trips -----------------------------------------------------------------

def winners(messages: DataFrame) -> DataFrame:
    """The winning message per trip_key: highest revision, then latest publish, then offset.

    Written as a `max_by` aggregation so partial aggregation shrinks a key
    with many messages before the shuffle.
    """
    cols = [c for c in messages.columns if c != "trip_key"]
    order = F.struct("revision", "published_at", "feed_offset", "feed_partition")
    best = messages.groupBy("trip_key").agg(F.max_by(F.struct(*cols), order).alias("m"))
    return best.select("trip_key", *[F.col(f"m.{c}").alias(c) for c in cols])


def _trip_date():
    return F.to_date("tpep_pickup_datetime")


def merge_messages(
    spark: SparkSession, batch: DataFrame, batch_id: int, paths: FeedPaths, fanout: int = FANOUT
) -> None:
    """Store the winners of one batch of well-formed messages as a slice of the current trips.

    Voids are kept as tombstones so that an older revision arriving later cannot resurrect a
    voided trip. A replayed batch changes nothing.
    """
    add_slice(spark, paths.current, batch_id, winners(batch.select(*CURRENT_COLUMNS)), winners, fanout)


def latest_messages(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """The winning message per trip over all batches, voids included."""
    return winners(read_slices(spark, live_slices(spark, paths.current, fanout)).select(*CURRENT_COLUMNS))


def read_current(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """Current trips: the winning message per trip, voided trips left out."""
    return latest_messages(spark, paths, fanout).filter(F.col("status") != VOIDED).select(*CURRENT_COLUMNS)


def run_upsert(
    spark: SparkSession,
    paths: FeedPaths,
    timeout_s: float | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Merge every landed message not yet applied into the current-trips table."""
    stream = file_stream(spark).schema(MESSAGE_SCHEMA).parquet(paths.messages)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_messages(spark, df, batch_id, paths)
    ).option("checkpointLocation", paths.checkpoint("upsert"))
    return settle([start_stream(writer, every)], every, timeout_s)


# Silver feed ---------------------------------------------------------------------

def add_silver(spark: SparkSession, batch: DataFrame, batch_id: int, paths: FeedPaths, fanout: int = FANOUT) -> None:
    """Store the silver rows of one batch's trips; a replayed batch changes nothing.

    Trips that are voided or fail the rules are stored with `passes` false, so that they take the
    place of an earlier row of the trip.
    """
    trips = add_features(winners(batch.select(*CURRENT_COLUMNS)))
    passes = (F.col("status") != VOIDED) & passes_cleaning() & passes_plausibility()
    add_slice(spark, paths.silver, batch_id, trips.withColumn("passes", F.coalesce(passes, F.lit(False))), winners, fanout)


def run_silver_feed(
    spark: SparkSession, paths: FeedPaths, timeout_s: float | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Bring the silver feed table up to date with every landed message."""
    writer = file_stream(spark).schema(MESSAGE_SCHEMA).parquet(paths.messages).writeStream.foreachBatch(
        lambda df, batch_id: add_silver(spark, df, batch_id, paths)
    ).option("checkpointLocation", paths.checkpoint("silver"))
    return settle([start_stream(writer, every)], every, timeout_s)


def read_silver_feed(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """Current trips that pass the silver rules, with the ten silver features."""
    return winners(read_slices(spark, live_slices(spark, paths.silver, fanout))).filter("passes").select(*SILVER_FEED_COLUMNS)


# Daily revenue -------------------------------------------------------------------

DAY_SUMS = ["trips", "revenue", "revenue_n", "fares", "fares_n"]


def _add_up_days(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(SUM_TYPE if c in ("revenue", "fares") else "long").alias(c) for c in DAY_SUMS]
    return parts.groupBy("trip_date").agg(*sums)


def changed_trips(counted: DataFrame, before: DataFrame | None) -> DataFrame:
    """What new states of trips change: each that outranks its trip's state before, and that one with `times` -1."""
    fresh = counted.withColumn("times", F.lit(1))
    if before is None:
        return fresh.filter("live")
    columns = [c for c in counted.columns if c != "trip_key"]
    rank = ("revision", "published_at", "feed_offset", "feed_partition")
    old = winners(before.join(counted.select("trip_key"), "trip_key", "left_semi")).select("trip_key", F.struct(*columns).alias("old"))
    both = fresh.join(old, "trip_key", "left")
    newer = both.filter(F.col("old").isNull() | (F.struct(*rank) > F.struct(*(F.col(f"old.{c}").alias(c) for c in rank))))
    sides = F.array(F.struct(*columns, "times"), F.struct(*(F.col(f"old.{c}").alias(c) for c in columns), F.lit(-1).alias("times")))
    return newer.select("trip_key", F.inline(sides)).filter("live")


def add_days(spark: SparkSession, batch: DataFrame, batch_id: int, paths: FeedPaths, fanout: int = FANOUT) -> None:
    """Store what a batch of well-formed messages changes in the daily sums; a replayed batch changes nothing.

    What each trip counts for is kept beside the sums. A correction or void takes that back and
    adds the new amounts, so that only the days of the batch's own trips change.
    """
    counted = winners(batch.select(
        "trip_key", "revision", "published_at", "feed_offset", "feed_partition",
        (F.col("status") != VOIDED).alias("live"), _trip_date().alias("trip_date"), "total_amount", "fare_amount",
    )).persist()
    try:
        earlier = live_slices(spark, paths.counted, fanout, range(batch_id))
        changes = changed_trips(counted, read_slices(spark, earlier) if earlier else None)
        times, amounts = F.col("times"), {"revenue": micros("total_amount"), "fares": micros("fare_amount")}
        signed = changes.select(
            "trip_date", times.alias("trips"), *((amount * times).alias(name) for name, amount in amounts.items()),
            *(F.when(amount.isNotNull(), times).alias(f"{name}_n") for name, amount in amounts.items()),
        )
        add_slice(spark, paths.daily, batch_id, _add_up_days(signed), _add_up_days, fanout)
        # Written last: until then, a replay finds the trips as they were before the batch.
        add_slice(spark, paths.counted, batch_id, counted, winners, fanout)
    finally:
        counted.unpersist()


def run_daily(
    spark: SparkSession, paths: FeedPaths, timeout_s: float | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Bring the daily sums up to date with every landed message."""
    writer = file_stream(spark).schema(MESSAGE_SCHEMA).parquet(paths.messages).writeStream.foreachBatch(
        lambda df, batch_id: add_days(spark, df, batch_id, paths)
    ).option("checkpointLocation", paths.checkpoint("daily"))
    return settle([start_stream(writer, every)], every, timeout_s)


def read_daily(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """Trips, exact revenue and mean fare per pickup date over the current trips."""
    days = _add_up_days(read_slices(spark, live_slices(spark, paths.daily, fanout))).filter("trips > 0")
    return days.select(
        "trip_date", "trips", F.when(F.col("revenue_n") > 0, sum_from_micros(F.col("revenue"))).alias("revenue"),
        mean_from_micros(F.col("fares"), F.col("fares_n")).alias("avg_fare")
    )


# Trip history --------------------------------------------------------------------

HISTORY_COLUMNS = (
    ["trip_key", "valid_from", "valid_to", "revision", "status"] + [f.name for f in RAW_SCHEMA.fields] + ["feed_partition", "feed_offset"]
)


def trip_states(messages: DataFrame) -> DataFrame:
    """The messages that were ever their trip's state: no message published until then outranks them.

    What isn't a state never becomes one, so the states of earlier messages are all that is
    needed to find the states once more messages have come, in whatever order.
    """
    rank = F.struct("revision", "published_at", "feed_offset", "feed_partition")
    rows = messages.withColumns({"rank": rank, "day": F.to_date("published_at")})
    # Of messages published at once the highest comes first.
    rows = with_running(rows, "best", F.max, F.col("rank"), ("trip_key", "day"), [F.col("published_at"), F.desc("rank")])
    return rows.filter(F.col("best").isNull() | (F.col("rank") > F.col("best"))).select(*messages.columns)


def with_validity(states: DataFrame) -> DataFrame:
    """Adds when each state began and when the trip's next one ended it (null: still valid)."""
    rows = states.withColumn("day", F.to_date("published_at"))
    rows = with_running(rows, "valid_to", F.min, F.col("published_at"), ("trip_key", "day"), [F.desc("published_at")], backwards=True)
    return rows.withColumn("valid_from", F.col("published_at"))


def add_history(spark: SparkSession, batch: DataFrame, batch_id: int, paths: FeedPaths, fanout: int = FANOUT) -> None:
    """Store the states that a batch of well-formed messages brings; a replayed batch changes nothing."""
    def closed(messages: DataFrame) -> DataFrame:
        return with_validity(trip_states(messages)).select(*CURRENT_COLUMNS, "valid_from", "valid_to")

    add_slice(spark, paths.history, batch_id, closed(batch.select(*CURRENT_COLUMNS)), lambda rows: closed(rows.select(*CURRENT_COLUMNS)), fanout)


def run_history(
    spark: SparkSession, paths: FeedPaths, timeout_s: float | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Bring the trip history up to date with every landed message."""
    writer = file_stream(spark).schema(MESSAGE_SCHEMA).parquet(paths.messages).writeStream.foreachBatch(
        lambda df, batch_id: add_history(spark, df, batch_id, paths)
    ).option("checkpointLocation", paths.checkpoint("history"))
    return settle([start_stream(writer, every)], every, timeout_s)


def read_history(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """Every state that a trip has had, with its period of validity; voids are states, too.

    The rows valid at a moment (`valid_from` <= moment < `valid_to` or no `valid_to`) are the trips as
    known then.
    """
    states = trip_states(read_slices(spark, live_slices(spark, paths.history, fanout)).select(*CURRENT_COLUMNS))
    return with_validity(states).select(*HISTORY_COLUMNS)


# Hourly demand -------------------------------------------------------------------

def hourly_parts(messages: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Sums of first-revision trips by hour of pickup, late messages counted apart.

    A message is late when it was published more than `lateness` after its window closed.
    Parts of the same window add up, so no message is ever too late to be counted.
    """
    firsts = messages.filter((F.col("revision") == 0) & F.col("tpep_pickup_datetime").isNotNull())
    w = F.window(as_instant(F.col("tpep_pickup_datetime")), "1 hour")
    late = F.col("published_at") > (as_clock(F.col("window.end")) + F.lit(lateness))
    return firsts.withColumn("window", w).groupBy("window").agg(
        F.count_if(~late).alias("trips"),
        F.sum(F.when(~late, micros("total_amount")).cast(SUM_TYPE)).alias("rev_micros"),
        F.count_if(late).alias("late_trips"),
    ).select(
        as_clock(F.col("window.start")).alias("window_start"),
        as_clock(F.col("window.end")).alias("window_end"),
        "trips", "rev_micros", "late_trips",
    )


HOUR_SUMS = ["trips", "rev_micros", "late_trips", "closed"]


def _add_up(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(SUM_TYPE if c == "rev_micros" else "long").alias(c) for c in HOUR_SUMS]
    return parts.groupBy("window_start", "window_end").agg(*sums)


def _clock(time: dt.datetime | None) -> Column:
    return ntz_literal(time) if time else F.lit(None).cast("timestamp_ntz")


def _open_hours(spark: SparkSession, paths: FeedPaths, before: int | None = None) -> tuple[int, DataFrame] | None:
    """The hours still open after the latest complete batch (with a number under `before`), and that batch."""
    numbers = sorted((int(name.removeprefix("batch=")) for name in child_names(spark, paths.open_hours)), reverse=True)
    for number in numbers:
        path = f"{paths.open_hours}/batch={number}"
        if (before is None or number < before) and path_exists(spark, f"{path}/_SUCCESS"):
            return number, spark.read.parquet(path)
    return None


def add_hours(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    paths: FeedPaths,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    disorder: dt.timedelta = DEFAULT_DISORDER,
    fanout: int = FANOUT,
) -> None:
    """Add a batch to the open hours, and close those that the watermark has passed.

    The watermark is the latest time of publication less `disorder`. An hour whose lateness has
    run out by then leaves the open hours with its final counts, marked `closed` this once, so
    the open hours stay few however long the stream runs. Whatever comes for it afterwards is
    stored beside it. The batch counts once its open hours are written; a replay changes nothing.
    """
    earlier = _open_hours(spark, paths, before=batch_id)
    parts = hourly_parts(batch, lateness).withColumn("closed", F.lit(0).cast("long"))
    seen, passed = batch.agg(F.max("published_at")).first()[0], None
    if earlier:
        # The row without an hour keeps the time up to which messages had been seen.
        until = earlier[1].filter("window_start IS NULL").first()["seen"]
        passed, seen = until and until - disorder, max(filter(None, (seen, until)), default=None)
        parts = parts.unionByName(earlier[1].filter("window_start IS NOT NULL").drop("seen"))
    due = F.col("window_end") + F.lit(lateness)
    watermark = _clock(seen and seen - disorder)
    hours = _add_up(parts).withColumn("over", F.coalesce(due < watermark, F.lit(False)))
    closes = F.coalesce(due >= _clock(passed), F.lit(True))
    over = hours.filter("over").withColumn("closed", closes.cast("long")).drop("over")
    add_slice(spark, paths.hourly, batch_id, over, _add_up, fanout)
    still_open = hours.filter("NOT over").drop("over").withColumn("seen", _clock(None))
    clock = spark.range(1).select(_clock(seen).alias("seen"))
    still_open.unionByName(clock, allowMissingColumns=True).coalesce(1).write.mode("overwrite").parquet(f"{paths.open_hours}/batch={batch_id}")


def run_hourly_demand(
    spark: SparkSession,
    paths: FeedPaths,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    timeout_s: float | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Bring the hourly sums up to date with every landed message."""
    stream = file_stream(spark).schema(MESSAGE_SCHEMA).parquet(paths.messages)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: add_hours(spark, df, batch_id, paths, lateness)
    ).option("checkpointLocation", paths.checkpoint("hourly"))
    return settle([start_stream(writer, every)], every, timeout_s)


def hour_sums(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """Sums of every hour, closed or open; `closed` is 1 for hours whose on-time counts are final."""
    last, still_open = _open_hours(spark, paths)
    closed = read_slices(spark, live_slices(spark, paths.hourly, fanout, range(last + 1)))
    return _add_up(closed.unionByName(still_open.filter("window_start IS NOT NULL").drop("seen")))


def read_hourly(spark: SparkSession, paths: FeedPaths, fanout: int = FANOUT) -> DataFrame:
    """One row per hour with at least one message."""
    return hour_sums(spark, paths, fanout).select(
        "window_start", "window_end", "trips", F.coalesce(sum_from_micros(F.col("rev_micros")), F.lit(0.0)).alias("revenue"), "late_trips"
    )


# Monitoring ------------------------------------------------------------------------

def lag_monitor(feed: DataFrame) -> DataFrame:
    """Per feed partition: messages, redeliveries, malformed, offsets and worst delay.

    Every delivered row is classified where it is read (copies are identical,
    so they classify alike); then only fixed-width facts per message id
    (copies, malformed, delay) are aggregated, so payload text never enters a
    shuffle or a sort.
    """
    c = classify(feed)
    ok = F.col("reason").isNull() & F.col("tpep_dropoff_datetime").isNotNull()
    delay_us = F.timestamp_diff("MICROSECOND", F.col("tpep_dropoff_datetime"), F.col("published_at"))
    delay_s = F.call_function("div", delay_us, F.lit(1_000_000))
    per_message = c.groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("reason").isNotNull()).alias("bad"),
        F.max(F.when(ok, delay_s)).alias("delay"),
    )
    return per_message.groupBy("feed_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redeliveries"),
        F.count_if("bad").alias("malformed"),
        F.min("feed_offset").alias("min_offset"),
        F.max("feed_offset").alias("max_offset"),
        F.max("delay").alias("max_delay_seconds"),
    )


def correction_impact(feed: DataFrame) -> DataFrame:
    """Per pickup date of the first message: trips and revenue as first reported and as now.

    For each trip the first message (lowest revision, then earliest publish)
    and the winning message are found in one aggregation by trip_key;
    corrected and voided winners are counted, and revenue is summed exactly
    for both views. A trip's date is the pickup date of its first message.
    """
    # Copies of a message are identical and the aggregation below picks one
    # message per trip, so redeliveries need no separate pass.
    good = well_formed(classify(feed))
    first_cols = F.struct("tpep_pickup_datetime", "total_amount")
    now_cols = F.struct("status", "total_amount")
    first_order = F.struct(
        F.col("revision"), F.col("published_at"), F.col("feed_offset"), F.col("feed_partition")
    )
    last_order = F.struct("revision", "published_at", "feed_offset", "feed_partition")
    per_trip = good.groupBy("trip_key").agg(
        F.min_by(first_cols, first_order).alias("first"),
        F.max_by(now_cols, last_order).alias("now"),
    )
    live = F.col("now.status") != VOIDED
    first_total = micros(F.col("first.total_amount")).cast(SUM_TYPE)
    now_total = F.when(live, micros(F.col("now.total_amount"))).cast(SUM_TYPE)
    per_day = per_trip.groupBy(F.to_date("first.tpep_pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("first_trips"),
        F.count_if(live).alias("current_trips"),
        F.count_if(F.col("now.status") == "corrected").alias("corrected_trips"),
        F.count_if(F.col("now.status") == VOIDED).alias("voided_trips"),
        F.sum(first_total).alias("first_micros"),
        F.sum(now_total).alias("now_micros"),
    )
    return per_day.select(
        "trip_date", "first_trips", "current_trips", "corrected_trips", "voided_trips",
        F.coalesce(sum_from_micros(F.col("first_micros")), F.lit(0.0)).alias("first_revenue"),
        F.coalesce(sum_from_micros(F.col("now_micros")), F.lit(0.0)).alias("current_revenue"),
        sum_from_micros(
            F.coalesce(F.col("now_micros"), F.lit(0)) - F.coalesce(F.col("first_micros"), F.lit(0))
        ).alias("revenue_change"),
    )


OFFSET_BLOCK = 1_000_000


def offset_gaps(feed: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Ranges of offsets missing inside each feed partition, between its lowest and highest offset.

    Offsets are cut into fixed blocks so that no task ever orders more than
    `block` offsets, however large one feed partition grows: gaps inside a
    block come from a window over that block, and gaps that straddle blocks
    from a window over the per-block minimum and maximum.
    """
    ids = feed.select("feed_partition", "feed_offset").distinct().withColumn(
        "block", F.call_function("div", F.col("feed_offset"), F.lit(block))
    )
    prev = F.lag("feed_offset").over(Window.partitionBy("feed_partition", "block").orderBy("feed_offset"))
    inner = (
        ids.withColumn("prev", prev)
        .filter(F.col("feed_offset") - F.col("prev") > 1)
        .select(
            "feed_partition",
            (F.col("prev") + 1).alias("gap_start"),
            (F.col("feed_offset") - 1).alias("gap_end"),
        )
    )
    bounds = ids.groupBy("feed_partition", "block").agg(
        F.min("feed_offset").alias("lo"), F.max("feed_offset").alias("hi")
    )
    prev_hi = F.lag("hi").over(Window.partitionBy("feed_partition").orderBy("block"))
    across = (
        bounds.withColumn("prev_hi", prev_hi)
        .filter(F.col("lo") - F.col("prev_hi") > 1)
        .select("feed_partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )
