"""Bronze and silver: audit columns, cleaning, trip features and plausibility.

Everything here is a narrow transformation (projections and filters), so the
whole silver build is one scan with one whole-stage-codegen span and no
shuffle. The cleaning predicates are plain comparisons and reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import round_ratio
from meterlake.functions.trip_rules import (
    DEFAULT_RULES,
    TripRules,
    cleaning_filter,
    cleaning_rules,
    duration_minutes,
    passes_cleaning,
    plausibility_filter,
    plausibility_rules,
    speed_mph,
    trip_features,
)
from meterlake.sources.schema import RAW_COLUMNS, SILVER_COLUMNS

DEFAULT_BATCH_LABEL = "yellow_taxi_2024_q1"


def add_ingestion_metadata(
    raw: DataFrame, batch_label: str = DEFAULT_BATCH_LABEL, loaded_at: Column | None = None
) -> DataFrame:
    """Raw rows plus the load time and a constant batch label (not a file path)."""
    ts = loaded_at if loaded_at is not None else F.current_timestamp()
    return raw.select(
        *RAW_COLUMNS,
        ts.cast("timestamp").alias("ingestion_timestamp"),
        F.lit(batch_label).alias("source_file"),
    )


def clean_trips(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing all twelve cleaning rules; values and repeats unchanged."""
    return df.filter(cleaning_filter(rules))


def add_features(df: DataFrame) -> DataFrame:
    """Append the ten trip features."""
    return df.withColumns(trip_features())


def plausible_trips(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows with 0 < duration < 180 minutes and speed under 150 mph."""
    return df.filter(plausibility_filter(rules))


def silver_from_bronze(bronze: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned, enriched and plausible trips in silver column order."""
    return plausible_trips(add_features(clean_trips(bronze, rules)), rules).select(*SILVER_COLUMNS)


def silver_from_raw(
    raw: DataFrame, batch_label: str = DEFAULT_BATCH_LABEL, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Silver rows computed straight from raw rows (bronze is not materialized)."""
    return silver_from_bronze(add_ingestion_metadata(raw, batch_label), rules)


def is_silver(rules: TripRules = DEFAULT_RULES) -> Column:
    """True for a raw row that becomes a silver row (cleaning and plausibility)."""
    minutes = duration_minutes()
    plaus = [p for _, p in plausibility_rules(minutes, speed_mph(minutes), rules)]
    out = passes_cleaning(rules)
    for p in plaus:
        out = out & F.coalesce(p, F.lit(False))
    return out


def cleaning_audit(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows entering and leaving the cleaning and plausibility stages.

    One pass over the raw rows computes all three counts.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(passes_cleaning(rules)).alias("cleaned"),
        F.count_if(is_silver(rules)).alias("silver"),
    )

    def stage(name: str, rows_in: Column, rows_out: Column) -> Column:
        removed = rows_in - rows_out
        return F.struct(
            F.lit(name).alias("stage"),
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
            removed.alias("rows_removed"),
            round_ratio(removed * 100, rows_in).alias("pct_removed"),
        )

    return counts.select(
        F.inline(
            F.array(
                stage("cleaning", F.col("raw"), F.col("cleaned")),
                stage("plausibility", F.col("cleaned"), F.col("silver")),
            )
        )
    )


def rejection_reasons(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows breaking each cleaning and plausibility rule, judged one rule at a time.

    The two plausibility rules are judged only on rows passing all twelve
    cleaning rules. One aggregate pass computes every count.
    """
    clean = passes_cleaning(rules)
    minutes = duration_minutes()
    named: list[tuple[str, Column]] = [
        (name, ~F.coalesce(pred, F.lit(False))) for name, pred in cleaning_rules(rules)
    ]
    named += [
        (name, clean & ~F.coalesce(pred, F.lit(False)))
        for name, pred in plausibility_rules(minutes, speed_mph(minutes), rules)
    ]
    aggs = [F.count(F.lit(1)).alias("raw_rows")]
    aggs += [F.count_if(broken).alias(f"r{i}") for i, (_, broken) in enumerate(named)]
    counts = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"r{i}").alias("failing_rows"),
            round_ratio(F.col(f"r{i}") * 100, F.col("raw_rows")).alias("failing_pct"),
        )
        for i, (name, _) in enumerate(named)
    ]
    return counts.select(F.inline(F.array(*rows)))

