"""Trip cleaning rules and the ten silver trip features, as column expressions.

Thresholds and labels are parameters with the defaults used by the pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.exact import r2

POS_INF = float("inf")

# Payment codes and the labels the pipeline gives them; every other code,
# NULL included, is labelled Unknown.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
UNKNOWN_PAYMENT = "Unknown"
# Codes the quality check accepts as valid (5 and 6 are valid but unlabelled).
VALID_PAYMENT_CODES = (1, 2, 3, 4, 5, 6)

# Time-of-day buckets by pickup hour: [start, end) -> label; other hours are night.
TIME_OF_DAY_BUCKETS = ((6, 12, "morning"), (12, 17, "afternoon"), (17, 21, "evening"))
NIGHT = "night"


@dataclass(frozen=True)
class TripRules:
    """Limits of the cleaning and plausibility filters."""

    max_distance: float = 500.0
    max_total: float = 2000.0
    min_passengers: int = 1
    max_passengers: int = 8
    max_duration_minutes: float = 180.0
    max_speed_mph: float = 150.0


DEFAULT_RULES = TripRules()


def cleaning_rules(rules: TripRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The twelve cleaning rules as (name, predicate). A NULL operand fails its rule."""
    fare = F.col("fare_amount")
    dist = F.col("trip_distance")
    total = F.col("total_amount")
    pax = F.col("passenger_count")
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return [
        # NaN compares above every number in Spark, so the upper bound also rejects it.
        ("fare_amount > 0", (fare > 0) & (fare < POS_INF)),
        ("trip_distance > 0", dist > 0),
        ("trip_distance < 500", dist < rules.max_distance),
        ("total_amount > 0", total > 0),
        ("total_amount < 2000", total < rules.max_total),
        ("passenger_count >= 1", pax >= rules.min_passengers),
        ("passenger_count <= 8", pax <= rules.max_passengers),
        ("pickup not null", pickup.isNotNull()),
        ("dropoff not null", dropoff.isNotNull()),
        ("dropoff after pickup", dropoff > pickup),
        ("PULocationID not null", F.col("PULocationID").isNotNull()),
        ("DOLocationID not null", F.col("DOLocationID").isNotNull()),
    ]


def _conjunction(preds: list[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def cleaning_filter(rules: TripRules = DEFAULT_RULES) -> Column:
    """The twelve rules as one plain conjunction, for `filter`.

    Kept free of wrappers so Catalyst splits it into conjuncts and pushes the
    comparisons into the Parquet scan; a NULL result drops the row.
    """
    return _conjunction([p for _, p in cleaning_rules(rules)])


def passes_cleaning(rules: TripRules = DEFAULT_RULES) -> Column:
    """True when a raw row passes all twelve cleaning rules (never NULL), for flags and counts."""
    return F.coalesce(cleaning_filter(rules), F.lit(False))


def duration_minutes() -> Column:
    """Dropoff minus pickup in whole seconds (each truncated to the second), over 60."""
    secs = F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")
    return secs / 60.0


def speed_mph(minutes: Column) -> Column:
    """Distance over hours; NULL when the duration is not positive."""
    return F.when(minutes > 0, F.col("trip_distance") / (minutes / 60.0))


def plausibility_rules(
    minutes: Column, speed: Column, rules: TripRules = DEFAULT_RULES
) -> list[tuple[str, Column]]:
    """The two rules applied after the features are derived."""
    return [
        ("duration over 0 and under 180 minutes", (minutes > 0) & (minutes < rules.max_duration_minutes)),
        ("speed under 150 mph", speed < rules.max_speed_mph),
    ]


def plausibility_filter(rules: TripRules = DEFAULT_RULES) -> Column:
    """Duration and speed rules over the derived feature columns, for `filter`."""
    preds = plausibility_rules(F.col("trip_duration_minutes"), F.col("speed_mph"), rules)
    return _conjunction([p for _, p in preds])


def passes_plausibility(rules: TripRules = DEFAULT_RULES) -> Column:
    """True when a row with derived features has a plausible duration and speed (never NULL)."""
    return F.coalesce(plausibility_filter(rules), F.lit(False))


def time_of_day(hour: Column) -> Column:
    expr = None
    for lo, hi, label in TIME_OF_DAY_BUCKETS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def payment_label(code: Column) -> Column:
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(code == k, label) if expr is None else expr.when(code == k, label)
    return expr.otherwise(UNKNOWN_PAYMENT)


def trip_features() -> dict[str, Column]:
    """The ten silver features, in order, as expressions over raw columns.

    Later features refer to earlier ones by name, so they are applied with two
    `withColumns` calls (see `add_features`); Catalyst collapses them into one
    projection.
    """
    minutes = duration_minutes()
    pickup = F.col("tpep_pickup_datetime")
    return {
        "trip_duration_minutes": minutes,
        "speed_mph": speed_mph(minutes),
        "pickup_hour": F.hour(pickup),
        "pickup_day_of_week": F.dayofweek(pickup),
        "pickup_month": F.month(pickup),
        "time_of_day": time_of_day(F.hour(pickup)),
        "is_weekend": F.coalesce(F.dayofweek(pickup).isin(1, 7), F.lit(False)),
        "fare_per_mile": F.when(
            F.col("trip_distance") > 0, r2(F.col("fare_amount") / F.col("trip_distance"))
        ),
        "tip_percentage": F.when(
            F.col("fare_amount") > 0, r2(F.col("tip_amount") / F.col("fare_amount") * 100.0)
        ).otherwise(F.lit(0.0)),
        "payment_type_desc": payment_label(F.col("payment_type")),
    }
