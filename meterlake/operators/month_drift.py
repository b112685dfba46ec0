"""How much each raw column's values changed from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns whose values have an order; the others are codes and labels.
MEASURES = [
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]
CODES = ["VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type"]


def month_drift(trips: DataFrame) -> DataFrame:
    """Each month against the month before, for every raw column but the times.

    `drift` runs from 0 (same distribution) to 1. For measures it is the largest difference
    between the months' shares of values up to any limit, for codes half the sum of differences
    between their shares. Trips are reduced to counts of distinct values before they are shuffled;
    only these counts are sorted.
    """
    value = [(name, F.col(name).cast("double") + F.lit(0.0), F.lit(None).cast("string")) for name in MEASURES]
    value += [(name, F.lit(None).cast("double"), F.col(name).cast("string")) for name in CODES]
    cells = F.array(*(F.struct(F.lit(n).alias("column_name"), m.alias("measure"), c.alias("code")) for n, m, c in value))
    month = F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month_start")
    cell = ["month_start", "column_name", "measure", "code"]
    counts = trips.filter("tpep_pickup_datetime IS NOT NULL").select(month, F.inline(cells)).groupBy(*cell).agg(F.count("*").alias("n"))

    # A month's counts serve it, and the month after it as those of the month before.
    now = F.struct("month_start", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    later = F.struct(F.add_months("month_start", 1).alias("month_start"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    both = counts.select("column_name", "measure", "code", F.inline(F.array(now, later)))
    both = both.groupBy(*cell).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    known = F.coalesce(F.col("measure").isNotNull() | F.col("code").isNotNull(), F.lit(False))
    column = Window.partitionBy("month_start", "column_name")
    upto = column.orderBy(F.asc_nulls_first("measure")).rangeBetween(Window.unboundedPreceding, 0)
    found = {name: F.when(known, F.col(name)).otherwise(0) for name in ("now", "before")}
    totals = {f"all_{name}": F.nullif(F.sum(n).over(column), F.lit(0)) for name, n in found.items()}
    running = {f"{name}_upto": F.sum(n).over(upto) for name, n in found.items()}

    # Whole numbers over the common denominator of both months, so that sums don't depend on their order.
    is_code = F.col("column_name").isin(CODES)
    all_now, all_before = F.col("all_now"), F.col("all_before")
    wide = "decimal(19,0)"
    code_gap = F.abs(found["now"].cast(wide) * all_before.cast(wide) - found["before"].cast(wide) * all_now.cast(wide)).cast("decimal(38,0)")
    rows = both.withColumns(totals | running).withColumns({
        "limit_gap": F.abs(F.col("now_upto") / all_now - F.col("before_upto") / all_before),
        "code_gap": F.when(is_code, code_gap),
    })
    code_drift = F.sum("code_gap").cast("double") / (F.lit(2.0) * F.max("all_now") * F.max("all_before"))
    nulls = {name: F.sum(F.when(known, 0).otherwise(F.col(name))) / F.nullif(F.sum(name), F.lit(0)) for name in ("now", "before")}
    return (
        rows.groupBy("month_start", "column_name")
        .agg(
            nulls["now"].alias("null_share"),
            nulls["before"].alias("previous_null_share"),
            F.when(is_code, code_drift).otherwise(F.max("limit_gap")).alias("drift"),
        )
        .filter("null_share IS NOT NULL AND previous_null_share IS NOT NULL")
    )
