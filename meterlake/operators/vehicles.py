"""Trips of single vehicles in the order of time: overlaps, shifts, and where the next passenger gets in.

A vehicle's trips are looked at day by day, and what earlier or later days add is carried over
from one row for each day. So a vehicle id that is shared by many units, and holds a large part
of the log, is spread over as many tasks as it has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import micro_sum, sum_from_micros
from meterlake.operators.percentiles import exact_percentiles
from meterlake.operators.running import with_running

LONGEST_TRIP = dt.timedelta(minutes=180)
SHIFT_BREAK = dt.timedelta(hours=4)
MICROS_PER_MINUTE = 60_000_000


def valid_trips(log: DataFrame) -> DataFrame:
    """Each logged trip once, if it has a vehicle and times and lasts more than 0 and less than 180 minutes."""
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return log.filter(F.col("vehicle_id").isNotNull() & (end > start) & (end < start + F.lit(LONGEST_TRIP))).dropDuplicates(["log_id"])


def _micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start if isinstance(start, Column) else F.col(start), end if isinstance(end, Column) else F.col(end))


def trip_overlaps(trips: DataFrame) -> DataFrame:
    """Valid trips that overlap others of their vehicle, and how many.

    A trip overlaps those that start before its end, less those that have ended by its start,
    less itself; one sorted list of starts and ends has both numbers. Trips over midnight are
    counted on both days. Any two of them on the same night overlap on both, which is taken
    off once. Touching trips don't overlap.
    """
    facts = ["log_id", "vehicle_id", "pickup_datetime", "dropoff_datetime"]
    first, last = F.to_date("pickup_datetime"), F.to_date(F.col("dropoff_datetime") - F.lit(dt.timedelta(microseconds=1)))
    daily = trips.select(*facts, F.explode(F.array_distinct(F.array(first, last))).alias("day")).withColumn("carried", F.col("day") > first)
    # At the same moment ends come before starts.
    moments = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("starts")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("starts"))
    )
    events = daily.select("*", F.inline(moments))
    day = Window.partitionBy("vehicle_id", "day")
    upto = day.orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, 0)
    started, ended = F.sum("starts").over(upto), F.sum(1 - F.col("starts")).over(upto)
    overnight = F.count_if(F.col("carried") & (F.col("starts") == 1)).over(day)
    again = F.when(F.col("carried"), overnight - 1).otherwise(0)
    part = F.when(F.col("starts") == 1, -ended).otherwise(started - 1 - again)
    counted = events.withColumn("part", part).groupBy(*facts).agg(F.sum("part").alias("overlapping_trips"))
    return counted.filter("overlapping_trips > 0")


def shifts(trips: DataFrame, pause: dt.timedelta = SHIFT_BREAK) -> DataFrame:
    """Working time, occupied time and revenue of every shift.

    A trip opens a shift if it starts `pause` or more after all dropoffs of trips that began
    earlier. Time counts as occupied once, however many trips cover it.
    """
    starts = trips.groupBy("vehicle_id", F.col("pickup_datetime").alias("start")).agg(
        F.max("dropoff_datetime").alias("end"), F.count("*").alias("trips"), micro_sum("total_amount").alias("revenue")
    ).withColumn("day", F.to_date("start"))
    order, by_day = [F.col("start")], ("vehicle_id", "day")
    rows = with_running(starts, "busy_until", F.max, F.col("end"), by_day, order)
    opens = F.col("busy_until").isNull() | (F.col("start") >= F.col("busy_until") + F.lit(pause))
    rows = with_running(rows, "shift_start", F.max, F.when(opens, F.col("start")), by_day, order, own_row=True)
    new_time = F.greatest(F.lit(0), _micros_between(F.greatest("start", "busy_until"), "end"))
    return rows.groupBy("vehicle_id", "shift_start").agg(
        F.max("end").alias("shift_end"),
        F.sum("trips").alias("trips"),
        (F.sum(new_time) / MICROS_PER_MINUTE).alias("occupied_minutes"),
        F.coalesce(sum_from_micros(F.sum("revenue").cast("decimal(38,0)")), F.lit(0.0)).alias("revenue"),
    )


def _clock_hour(moment: Column) -> Column:
    """The clock hour that holds a moment; no session time zone has a part in it."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(moment))


def fleet_utilisation(trips: DataFrame, pause: dt.timedelta = SHIFT_BREAK) -> DataFrame:
    """Per clock hour, the vehicles on shift, the time they are on shift and the time they carry passengers.

    Each trip adds to its shift the time from the last dropoff before it, or from its pickup if it
    opens the shift, to its own dropoff. These pieces don't overlap, so they are cut at whole hours
    and summed without looking at a shift as a whole.
    """
    ends = trips.groupBy("vehicle_id", F.col("pickup_datetime").alias("start")).agg(F.max("dropoff_datetime").alias("end"))
    rows = with_running(ends.withColumn("day", F.to_date("start")), "busy_until", F.max, F.col("end"), ("vehicle_id", "day"), [F.col("start")])
    opens = F.col("busy_until").isNull() | (F.col("start") >= F.col("busy_until") + F.lit(pause))
    pieces = rows.withColumn("since", F.when(opens, F.col("start")).otherwise(F.col("busy_until"))).filter("end > since")
    last = _clock_hour(F.col("end") - F.lit(dt.timedelta(microseconds=1)))
    hours = F.sequence(_clock_hour(F.col("since")), last, F.lit(dt.timedelta(hours=1)))
    cut = pieces.select("*", F.explode(hours).alias("hour_start"))
    until = F.least(F.col("end"), F.col("hour_start") + F.lit(dt.timedelta(hours=1)))
    on_shift = _micros_between(F.greatest("since", "hour_start"), until)
    occupied = F.greatest(F.lit(0), _micros_between(F.greatest("start", "since", "hour_start"), until))
    by_vehicle = cut.groupBy("hour_start", "vehicle_id").agg(F.sum(on_shift).alias("on_shift"), F.sum(occupied).alias("occupied"))
    return by_vehicle.groupBy("hour_start").agg(
        F.count("*").alias("vehicles"),
        (F.sum("on_shift") / MICROS_PER_MINUTE).alias("shift_minutes"),
        (F.sum("occupied") / MICROS_PER_MINUTE).alias("occupied_minutes"),
    ).withColumn("utilisation_pct", F.col("occupied_minutes") / F.col("shift_minutes") * 100)


def dwell_turnover(trips: DataFrame) -> DataFrame:
    """Per dropoff zone and hour: dropoffs, how many of the vehicles pick up next in the same zone, and the median wait.

    The next trip is the vehicle's first that starts at the dropoff or later; of several, the one
    logged first.
    """
    starts = F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("starts"), F.lit(None).cast("int").alias("zone"))
    ends = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("starts"), F.col("DOLocationID").alias("zone"))
    events = trips.select("vehicle_id", "log_id", "PULocationID", F.inline(F.array(starts, ends))).withColumn("day", F.to_date("at"))
    # Backwards in time, the smallest pickup so far is the next one.
    pickup = F.when(F.col("starts") == 1, F.struct("at", "log_id", "PULocationID"))
    rows = with_running(events, "next", F.min, pickup, ("vehicle_id", "day"), [F.desc("at"), F.desc("starts")], backwards=True)
    rows = rows.filter("starts = 0 AND zone IS NOT NULL")
    stays = F.col("next.PULocationID") == F.col("zone")
    rows = rows.select(
        F.col("zone").alias("DOLocationID"), F.hour("at").alias("dropoff_hour"), F.when(stays, _micros_between("at", "next.at")).alias("wait")
    )
    keys = ["DOLocationID", "dropoff_hour"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("dropoffs"), F.count("wait").alias("turnovers"))
    medians = exact_percentiles(rows, keys, "wait", {"wait": 0.5}).select(*keys, (F.col("wait") / MICROS_PER_MINUTE).alias("median_wait_minutes"))
    return counts.join(medians, keys, "left")
