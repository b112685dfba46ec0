"""Reference SQL (DuckDB dialect) stating what each batch query returns.

The tests run these over the same Parquet tables, registered as views named
`yellow_trips`, `taxi_zones` and `trip_feed`, and compare them with the Spark
queries. Exact sums and means use the same millionth arithmetic as
`meterlake.functions.exact`; row-level rounding uses the decimal text of the
double, as Spark's `round` does.
"""

from __future__ import annotations

from meterlake.operators.month_drift import CODES, MEASURES

RAW_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, "
    "Airport_fee"
)
FEATURE_COLS = (
    "trip_duration_minutes, speed_mph, pickup_hour, pickup_day_of_week, pickup_month, time_of_day, "
    "is_weekend, fare_per_mile, tip_percentage, payment_type_desc"
)
DBL = "CAST({} AS DOUBLE)"


def is_nan(x: str) -> str:
    """NaN test that DuckDB cannot fold away from Parquet statistics (which omit NaN)."""
    return f"coalesce(lower(CAST({x} AS VARCHAR)) LIKE '%nan%', false)"


def is_non_finite(x: str) -> str:
    return f"coalesce(regexp_matches(lower(CAST({x} AS VARCHAR)), 'nan|inf'), false)"


def micros(x: str) -> str:
    return (
        f"(CASE WHEN abs({x}) < 1e12 THEN "
        f"CAST(floor(({x}) * CAST(1000000 AS DOUBLE) + CAST(0.5 AS DOUBLE)) AS HUGEINT) "
        f"WHEN abs({x}) < 1e31 THEN TRY_CAST(round(({x}) * CAST(1000000 AS DOUBLE)) AS HUGEINT) END)"
    )


def half_up_div(num: str, den: str) -> str:
    return (
        f"(CASE WHEN ({den}) <> 0 THEN "
        f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) "
        f"* ((abs({num}) * 2 + abs({den})) // (abs({den}) * 2)) END)"
    )


def mean_from_micros(s: str, n: str) -> str:
    return f"(CASE WHEN ({n}) > 0 THEN {half_up_div(s, f'({n}) * 10000')} / CAST(100 AS DOUBLE) END)"


def sum_from_micros(s: str) -> str:
    return f"({half_up_div(s, '10000')} / CAST(100 AS DOUBLE))"


def r2_mean(x: str) -> str:
    m = micros(x)
    return mean_from_micros(f"sum({m})", f"count({m})")


def r2_mean_sixtieths(x: str) -> str:
    s = f"(CASE WHEN abs({x}) < 1e17 THEN TRY_CAST(round(({x}) * CAST(60 AS DOUBLE)) AS BIGINT) END)"
    return (
        f"(CASE WHEN count({s}) > 0 THEN "
        f"{half_up_div(f'sum({s}) * 100', f'count({s}) * 60')} / CAST(100 AS DOUBLE) END)"
    )


def r2_sum(x: str) -> str:
    return sum_from_micros(f"sum({micros(x)})")


def exact_total(x: str) -> str:
    return f"(CAST(sum({micros(x)}) AS DOUBLE) / CAST(1000000 AS DOUBLE))"


def exact_mean(x: str) -> str:
    m = micros(x)
    return f"(CAST(sum({m}) AS DOUBLE) / (CAST(count({m}) AS DOUBLE) * CAST(1000000 AS DOUBLE)))"


def round_ratio(num: str, den: str) -> str:
    return f"({half_up_div(f'({num}) * 100', den)} / CAST(100 AS DOUBLE))"


def r2_row(x: str) -> str:
    """Half-up rounding on the decimal text; NaN and infinities pass through unchanged."""
    return (
        f"(CASE WHEN {is_non_finite(x)} THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END)"
    )


CLEAN_RULES = [
    ("fare_amount > 0", f"fare_amount > 0 AND NOT {is_non_finite('fare_amount')}"),
    ("trip_distance > 0", "trip_distance > 0"),
    ("trip_distance < 500", "trip_distance < 500"),
    ("total_amount > 0", "total_amount > 0"),
    ("total_amount < 2000", "total_amount < 2000"),
    ("passenger_count >= 1", "passenger_count >= 1"),
    ("passenger_count <= 8", "passenger_count <= 8"),
    ("pickup not null", "tpep_pickup_datetime IS NOT NULL"),
    ("dropoff not null", "tpep_dropoff_datetime IS NOT NULL"),
    ("dropoff after pickup", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("PULocationID not null", "PULocationID IS NOT NULL"),
    ("DOLocationID not null", "DOLocationID IS NOT NULL"),
]
CLEAN_PRED = " AND ".join(f"coalesce(({p}), false)" for _, p in CLEAN_RULES)
MINUTES = (
    "((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000)"
    " / CAST(60 AS DOUBLE))"
)
SPEED = f"(CASE WHEN {MINUTES} > 0 THEN trip_distance / ({MINUTES} / CAST(60 AS DOUBLE)) END)"
PLAUSIBLE_PRED = (
    f"coalesce({MINUTES} > 0 AND {MINUTES} < 180, false) AND coalesce({SPEED} < 150, false)"
)

def silver_ctes(source: str = "yellow_trips", keep: str = "", label: bool = True) -> str:
    """`clean` and `silver` CTEs over `source`; `keep` lists extra leading columns."""
    lead = f"{keep}, " if keep else ""
    audit = "'yellow_taxi_2024_q1' AS source_file," if label else ""
    return f"""
clean AS (SELECT {lead}{RAW_COLS} FROM {source} WHERE {CLEAN_PRED}),
silver AS (
  SELECT {lead}{RAW_COLS},
    {audit}
    {MINUTES} AS trip_duration_minutes,
    {SPEED} AS speed_mph,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    CASE WHEN hour(tpep_pickup_datetime) >= 6 AND hour(tpep_pickup_datetime) < 12 THEN 'morning'
         WHEN hour(tpep_pickup_datetime) >= 12 AND hour(tpep_pickup_datetime) < 17 THEN 'afternoon'
         WHEN hour(tpep_pickup_datetime) >= 17 AND hour(tpep_pickup_datetime) < 21 THEN 'evening'
         ELSE 'night' END AS time_of_day,
    coalesce(dayofweek(tpep_pickup_datetime) IN (0, 6), false) AS is_weekend,
    CASE WHEN trip_distance > 0 THEN {r2_row('fare_amount / trip_distance')} END AS fare_per_mile,
    CASE WHEN fare_amount > 0 THEN {r2_row('tip_amount / fare_amount * CAST(100 AS DOUBLE)')}
         ELSE CAST(0 AS DOUBLE) END AS tip_percentage,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
         WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type_desc
  FROM clean WHERE {PLAUSIBLE_PRED}
)"""


SILVER_CTES = silver_ctes()

HOURLY_SELECT = f"""
SELECT pickup_month, pickup_day_of_week, pickup_hour, time_of_day, is_weekend,
  CAST(count(*) AS BIGINT) AS total_trips,
  {r2_mean('trip_distance')} AS avg_distance_miles,
  {r2_mean_sixtieths('trip_duration_minutes')} AS avg_duration_minutes,
  {r2_mean('fare_amount')} AS avg_fare,
  {r2_sum('total_amount')} AS total_revenue,
  {r2_mean('tip_percentage')} AS avg_tip_pct,
  {r2_mean('speed_mph')} AS avg_speed_mph
FROM silver GROUP BY ALL"""

LOCATION_SELECT = f"""
SELECT PULocationID, CAST(count(*) AS BIGINT) AS total_pickups,
  {r2_mean('fare_amount')} AS avg_fare,
  {r2_mean('trip_distance')} AS avg_distance,
  {r2_mean('tip_percentage')} AS avg_tip_pct,
  {r2_sum('total_amount')} AS total_revenue
FROM silver GROUP BY PULocationID"""

PAYMENT_SELECT = f"""
SELECT payment_type_desc, pickup_month, CAST(count(*) AS BIGINT) AS total_trips,
  {r2_mean('fare_amount')} AS avg_fare,
  {r2_mean('tip_amount')} AS avg_tip,
  {r2_sum('total_amount')} AS total_revenue
FROM silver GROUP BY payment_type_desc, pickup_month"""

DAILY_SELECT = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, pickup_month,
  CAST(count(*) AS BIGINT) AS total_trips,
  {r2_sum('total_amount')} AS daily_revenue,
  {r2_mean('trip_distance')} AS avg_distance,
  {r2_mean('fare_amount')} AS avg_fare,
  CAST(count(DISTINCT PULocationID) AS BIGINT) AS active_pickup_zones
FROM silver GROUP BY 1, 2"""

GOLD_CTES = f"""{SILVER_CTES},
hourly_stats AS ({HOURLY_SELECT}),
location_stats AS ({LOCATION_SELECT}),
payment_stats AS ({PAYMENT_SELECT}),
daily_summary AS ({DAILY_SELECT})"""

PEAK_SELECT = f"""
SELECT pickup_hour, time_of_day, is_weekend, CAST(sum(total_trips) AS BIGINT) AS total_trips,
  {r2_mean('avg_fare')} AS avg_fare,
  {r2_mean('avg_speed_mph')} AS avg_speed_mph,
  {r2_mean('avg_tip_pct')} AS avg_tip_pct,
  {r2_sum('total_revenue')} AS total_revenue,
  {r2_mean('avg_duration_minutes')} AS avg_duration_minutes,
  CASE WHEN sum(total_trips) > 300000 THEN 'Peak' WHEN sum(total_trips) > 150000 THEN 'Moderate'
       ELSE 'Off-Peak' END AS demand_level
FROM hourly_stats GROUP BY pickup_hour, time_of_day, is_weekend"""

_W7 = "OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
_PREV = "lag(daily_revenue) OVER (ORDER BY trip_date)"
TRENDS_SELECT = f"""
SELECT trip_date, pickup_month, total_trips, daily_revenue, avg_fare, avg_distance,
  active_pickup_zones,
  {mean_from_micros(f"sum({micros('daily_revenue')}) {_W7}", f"count({micros('daily_revenue')}) {_W7}")}
    AS revenue_7day_avg,
  CAST({half_up_div(f'sum(total_trips) {_W7}', f'count(total_trips) {_W7}')} AS DOUBLE) AS trips_7day_avg,
  CASE WHEN {_PREV} <> 0 THEN round_even((daily_revenue - {_PREV}) / {_PREV} * CAST(100 AS DOUBLE), 0)
       END AS revenue_day_over_day_pct
FROM daily_summary WHERE trip_date >= DATE '2024-01-01'"""

LOCPERF_SELECT = f"""
SELECT PULocationID AS pu_location_id, total_pickups, avg_fare, avg_distance, avg_tip_pct,
  total_revenue,
  {mean_from_micros(micros('total_revenue'), 'total_pickups')} AS revenue_per_trip,
  CAST(ntile(4) OVER (ORDER BY total_pickups ASC NULLS LAST, PULocationID) AS INTEGER)
    AS pickup_volume_quartile,
  CAST(ntile(4) OVER (ORDER BY total_revenue ASC NULLS LAST, PULocationID) AS INTEGER)
    AS revenue_quartile,
  CASE ntile(4) OVER (ORDER BY total_revenue ASC NULLS LAST, PULocationID)
    WHEN 4 THEN 'High Value' WHEN 3 THEN 'Medium Value' WHEN 2 THEN 'Low Value'
    ELSE 'Minimal Value' END AS location_tier
FROM location_stats"""

PAYINS_SELECT = f"""
SELECT payment_type_desc, pickup_month, total_trips, avg_fare, avg_tip, total_revenue,
  {round_ratio(f"{micros('avg_tip')} * 100", micros('avg_fare'))} AS tip_rate_pct,
  {round_ratio('total_trips * 100', 'sum(total_trips) OVER (PARTITION BY pickup_month)')}
    AS market_share_pct
FROM payment_stats"""

MART_CTES = f"""{GOLD_CTES},
mart_peak_hours AS ({PEAK_SELECT}),
mart_revenue_trends AS ({TRENDS_SELECT}),
mart_location_performance AS ({LOCPERF_SELECT}),
mart_payment_insights AS ({PAYINS_SELECT})"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}"


# Cleaning and audits ---------------------------------------------------------

CLEAN_TRIPS_SQL = f"SELECT {RAW_COLS} FROM yellow_trips WHERE {CLEAN_PRED}"

CLEANING_AUDIT_SQL = _with(
    SILVER_CTES,
    f"""
, counts AS (SELECT (SELECT count(*) FROM yellow_trips) AS raw,
                    (SELECT count(*) FROM clean) AS cleaned,
                    (SELECT count(*) FROM silver) AS silver)
SELECT 'cleaning' AS stage, CAST(raw AS BIGINT) AS rows_in, CAST(cleaned AS BIGINT) AS rows_out,
  CAST(raw - cleaned AS BIGINT) AS rows_removed, {round_ratio('(raw - cleaned) * 100', 'raw')} AS pct_removed
FROM counts
UNION ALL
SELECT 'plausibility', CAST(cleaned AS BIGINT), CAST(silver AS BIGINT), CAST(cleaned - silver AS BIGINT),
  {round_ratio('(cleaned - silver) * 100', 'cleaned')}
FROM counts""",
).replace("\n, counts", ",\ncounts")

_REJECT_UNION = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, CAST(count_if(NOT coalesce(({pred}), false)) AS BIGINT) AS failing_rows, "
    f"count(*) AS n FROM yellow_trips"
    for name, pred in CLEAN_RULES
) + (
    f"\nUNION ALL\nSELECT 'duration over 0 and under 180 minutes', "
    f"CAST(count_if(NOT coalesce({MINUTES} > 0 AND {MINUTES} < 180, false) AND {CLEAN_PRED}) AS BIGINT), "
    f"count(*) FROM yellow_trips"
    f"\nUNION ALL\nSELECT 'speed under 150 mph', "
    f"CAST(count_if(NOT coalesce({SPEED} < 150, false) AND {CLEAN_PRED}) AS BIGINT), count(*) "
    f"FROM yellow_trips"
)
REJECTION_REASONS_SQL = f"""
SELECT rule, failing_rows, {round_ratio('failing_rows * 100', 'n')} AS failing_pct
FROM ({_REJECT_UNION}) t"""

GOLD_RECONCILIATION_SQL = _with(
    GOLD_CTES,
    """
, totals AS (
  SELECT 'hourly_stats' AS table_name, sum(total_trips) AS g FROM hourly_stats
  UNION ALL SELECT 'location_stats', sum(total_pickups) FROM location_stats
  UNION ALL SELECT 'payment_stats', sum(total_trips) FROM payment_stats
  UNION ALL SELECT 'daily_summary', sum(total_trips) FROM daily_summary)
SELECT table_name, CAST(coalesce(g, 0) AS BIGINT) AS gold_trips,
  CAST((SELECT count(*) FROM silver) AS BIGINT) AS silver_trips,
  coalesce(g, 0) = (SELECT count(*) FROM silver) AS balanced
FROM totals""",
).replace("\n, totals", ",\ntotals")

# Profiling --------------------------------------------------------------------

_RAW_TYPES = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
]
PROFILE_OVERVIEW_SQL = (
    "SELECT CAST(p AS INTEGER) AS position, c AS column_name, t AS data_type, "
    "CAST((SELECT count(*) FROM yellow_trips) AS BIGINT) AS total_rows FROM (VALUES "
    + ", ".join(f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(_RAW_TYPES))
    + ") v(p, c, t)"
)

PROFILE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS value_count, avg(v) AS mean,
  stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM (SELECT CASE WHEN NOT {is_nan(f'CAST({c} AS DOUBLE)')} THEN CAST({c} AS DOUBLE) END AS v FROM yellow_trips)"""
    for c in ("fare_amount", "trip_distance", "passenger_count", "tip_amount", "total_amount")
)

PROFILE_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c, _ in _RAW_TYPES
) + " FROM yellow_trips"

# Exploration -------------------------------------------------------------------

DUPLICATE_TRIPS_SQL = f"""
SELECT {RAW_COLS}, CAST(count(*) AS BIGINT) AS copies
FROM yellow_trips GROUP BY ALL HAVING count(*) > 1"""

MONTHLY_OVERVIEW_SQL = _with(
    SILVER_CTES,
    f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(count(*) AS BIGINT) AS total_trips, {r2_sum('total_amount')} AS total_revenue,
  {r2_mean('fare_amount')} AS avg_fare, {r2_mean('trip_distance')} AS avg_distance
FROM silver GROUP BY 1, 2""",
)

ZONE_HOURLY_DEMAND_SQL = _with(
    SILVER_CTES,
    f"""
SELECT PULocationID, pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
  {r2_sum('total_amount')} AS total_revenue, {r2_mean('fare_amount')} AS avg_fare
FROM silver GROUP BY 1, 2""",
)

BOROUGH_SUMMARY_SQL = _with(
    SILVER_CTES,
    f"""
SELECT z.Borough, CAST(count(*) AS BIGINT) AS total_trips,
  {r2_sum('s.total_amount')} AS total_revenue, {r2_mean('s.fare_amount')} AS avg_fare,
  CAST(count(DISTINCT s.PULocationID) AS BIGINT) AS active_zones
FROM silver s LEFT JOIN taxi_zones z ON z.LocationID = s.PULocationID
GROUP BY z.Borough""",
)

ZONE_COVERAGE_CHECK_SQL = """
WITH roles AS (
  SELECT 'pickup' AS zone_role, PULocationID AS zone_id FROM yellow_trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM yellow_trips)
SELECT zone_role,
  CASE WHEN r.zone_id IS NULL THEN 'null'
       WHEN z.LocationID IS NULL THEN 'missing'
       WHEN z.Zone IS NULL OR z.service_zone IS NULL OR z.Borough IN ('Unknown', 'Outside')
         THEN 'catch_all'
       ELSE 'known' END AS coverage,
  CAST(count(*) AS BIGINT) AS trips
FROM roles r LEFT JOIN taxi_zones z ON z.LocationID = r.zone_id
GROUP BY 1, 2"""

PAYMENT_CODE_MIX_SQL = """
SELECT payment_type,
  CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
       WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type_desc,
  coalesce(payment_type IN (1, 2, 3, 4, 5, 6), false) AS valid_code,
  CAST(count(*) AS BIGINT) AS raw_rows,
  count(*) * 100 / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_pct
FROM yellow_trips GROUP BY payment_type"""

STRAY_TIMESTAMPS_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count_if({CLEAN_PRED} AND {PLAUSIBLE_PRED}) AS BIGINT) AS silver_rows
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND (tpep_pickup_datetime < TIMESTAMP '2024-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01')
GROUP BY 1, 2"""

# Gold, marts and checks -------------------------------------------------------

GOLD_HOURLY_STATS_SQL = _with(SILVER_CTES, HOURLY_SELECT)
GOLD_LOCATION_STATS_SQL = _with(SILVER_CTES, LOCATION_SELECT)
GOLD_PAYMENT_STATS_SQL = _with(SILVER_CTES, PAYMENT_SELECT)
GOLD_DAILY_SUMMARY_SQL = _with(SILVER_CTES, DAILY_SELECT)

MART_PEAK_HOURS_SQL = _with(MART_CTES, "SELECT * FROM mart_peak_hours")
MART_REVENUE_TRENDS_SQL = _with(MART_CTES, "SELECT * FROM mart_revenue_trends")
MART_LOCATION_PERFORMANCE_SQL = _with(MART_CTES, "SELECT * FROM mart_location_performance")
MART_PAYMENT_INSIGHTS_SQL = _with(MART_CTES, "SELECT * FROM mart_payment_insights")

BRONZE_PARTITION_COUNTS_SQL = (
    "SELECT VendorID, CAST(count(*) AS BIGINT) AS bronze_rows FROM yellow_trips GROUP BY VendorID"
)

_SILVER_CHECKS = [
    ("fare_amount is positive", f"NOT {is_nan('fare_amount')} AND fare_amount > 0", 100),
    ("trip_distance is positive", f"NOT {is_nan('trip_distance')} AND trip_distance > 0", 100),
    ("trip_distance under 500 miles", f"NOT {is_nan('trip_distance')} AND trip_distance < 500", 100),
    ("passenger_count between 1 and 8", "passenger_count BETWEEN 1 AND 8", 100),
    ("total_amount is positive", f"NOT {is_nan('total_amount')} AND total_amount > 0", 100),
    ("tpep_pickup_datetime not null", "tpep_pickup_datetime IS NOT NULL", 100),
    ("tpep_dropoff_datetime not null", "tpep_dropoff_datetime IS NOT NULL", 100),
    ("trip_duration_minutes is positive", f"NOT {is_nan('trip_duration_minutes')} AND trip_duration_minutes > 0", 100),
    ("trip_duration under 180 minutes", f"NOT {is_nan('trip_duration_minutes')} AND trip_duration_minutes < 180", 100),
    ("speed_mph under 150", f"NOT {is_nan('speed_mph')} AND speed_mph < 150", 100),
    ("PULocationID not null", "PULocationID IS NOT NULL", 100),
    ("payment_type is valid code", "payment_type IN (1, 2, 3, 4, 5, 6)", 99),
    ("tip_percentage between 0 and 200", f"NOT {is_nan('tip_percentage')} AND tip_percentage BETWEEN 0 AND 200", 100),
]
_CHECK_ROWS = "\nUNION ALL\n".join(
    f"SELECT {i} AS ord, '{name}' AS check_name, count_if(coalesce(({pred}), false)) AS passing, "
    f"count(*) AS total, {pct} AS need FROM silver"
    for i, (name, pred, pct) in enumerate(_SILVER_CHECKS)
)
SILVER_CHECKS_SELECT = f"""
SELECT check_name AS "check", CASE WHEN passing * 100 >= total * need THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(passing AS BIGINT) AS passing_rows, CAST(total AS BIGINT) AS total_rows,
  {round_ratio('passing * 100', 'total')} AS pass_rate_pct
FROM ({_CHECK_ROWS}) c"""
DQ_SILVER_CHECKS_SQL = _with(SILVER_CTES, SILVER_CHECKS_SELECT)

GOLD_CHECKS_SELECT = f"""
SELECT 'No null trip_date' AS "check", CASE WHEN count_if(trip_date IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, '' AS detail FROM daily_summary
UNION ALL SELECT 'total_trips always positive', CASE WHEN count_if(NOT coalesce(total_trips > 0, false)) = 0 THEN 'PASS' ELSE 'FAIL' END, '' FROM daily_summary
UNION ALL SELECT 'daily_revenue always positive', CASE WHEN count_if(NOT coalesce(NOT {is_nan('daily_revenue')} AND daily_revenue > 0, false)) = 0 THEN 'PASS' ELSE 'FAIL' END, '' FROM daily_summary
UNION ALL SELECT 'avg_fare is reasonable', CASE WHEN count_if(NOT coalesce(NOT {is_nan('avg_fare')} AND avg_fare > 0 AND avg_fare < 500, false)) = 0 THEN 'PASS' ELSE 'FAIL' END, '' FROM daily_summary
UNION ALL SELECT 'No duplicate dates',
  CASE WHEN count(DISTINCT trip_date) + (CASE WHEN count_if(trip_date IS NULL) > 0 THEN 1 ELSE 0 END) = count(*) THEN 'PASS' ELSE 'FAIL' END,
  '(' || CAST(count(DISTINCT trip_date) AS VARCHAR) || ' unique dates)' FROM daily_summary"""
DQ_GOLD_DAILY_CHECKS_SQL = _with(f"{SILVER_CTES},\ndaily_summary AS ({DAILY_SELECT})", GOLD_CHECKS_SELECT)

DQ_SUMMARY_SQL = _with(
    f"{SILVER_CTES},\ndaily_summary AS ({DAILY_SELECT}),\n"
    f"sc AS ({SILVER_CHECKS_SELECT}),\ngc AS ({GOLD_CHECKS_SELECT}),\n"
    "allc AS (SELECT 'silver' AS layer, status FROM sc UNION ALL SELECT 'gold', status FROM gc)",
    f"""
SELECT coalesce(layer, 'overall') AS layer, CAST(count_if(status = 'PASS') AS BIGINT) AS checks_passed,
  CAST(count(*) AS BIGINT) AS checks_run,
  {round_ratio("count_if(status = 'PASS') * 100", 'count(*)')} AS pass_rate_pct
FROM allc GROUP BY ROLLUP (layer)""",
)

_FAILED_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN NOT coalesce(({pred}), false) THEN '{name}' END" for name, pred, _ in _SILVER_CHECKS
) + "], lambda x: x IS NOT NULL)"
DQ_FAILING_ROWS_SQL = _with(
    SILVER_CTES,
    f"""
SELECT * FROM (SELECT {RAW_COLS}, source_file, {FEATURE_COLS}, {_FAILED_LIST} AS failed_checks FROM silver)
WHERE len(failed_checks) > 0""",
)

# Dashboard ----------------------------------------------------------------------

KPI_TOTALS_SQL = _with(
    MART_CTES,
    f"SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, {exact_total('daily_revenue')} AS total_revenue "
    "FROM mart_revenue_trends WHERE trip_date >= DATE '2024-01-01'",
)
KPI_AVG_FARE_SQL = _with(GOLD_CTES, f"SELECT {r2_mean('avg_fare')} AS avg_fare FROM hourly_stats")
_BUSIEST = (
    "SELECT pickup_hour, is_weekend, total_trips FROM mart_peak_hours "
    "ORDER BY total_trips DESC, pickup_hour, is_weekend LIMIT 1"
)
KPI_BUSIEST_HOUR_SQL = _with(MART_CTES, _BUSIEST)
KPI_OVERVIEW_SQL = _with(
    MART_CTES,
    f"""
, b AS ({_BUSIEST})
SELECT CAST((SELECT sum(total_trips) FROM mart_revenue_trends) AS BIGINT) AS total_trips,
  (SELECT {exact_total('daily_revenue')} FROM mart_revenue_trends) AS total_revenue,
  (SELECT {r2_mean('avg_fare')} FROM hourly_stats) AS avg_fare,
  b.pickup_hour AS busiest_hour, b.is_weekend AS busiest_is_weekend, b.total_trips AS busiest_hour_trips
FROM b""",
).replace("\n, b AS", ",\nb AS")
DAILY_TREND_SQL = _with(
    MART_CTES,
    "SELECT trip_date, total_trips, daily_revenue, revenue_7day_avg, active_pickup_zones "
    "FROM mart_revenue_trends WHERE trip_date >= DATE '2024-01-01' ORDER BY trip_date",
)
HOURLY_BY_DAY_TYPE_SQL = _with(
    MART_CTES,
    "SELECT pickup_hour, max(CASE WHEN NOT is_weekend THEN total_trips END) AS weekday_trips, "
    "max(CASE WHEN is_weekend THEN total_trips END) AS weekend_trips FROM mart_peak_hours "
    "GROUP BY pickup_hour ORDER BY pickup_hour",
)
WEEKDAY_FARE_BY_HOUR_SQL = _with(
    MART_CTES,
    "SELECT pickup_hour, avg_fare FROM mart_peak_hours WHERE NOT is_weekend ORDER BY pickup_hour",
)
TRIPS_BY_DEMAND_LEVEL_SQL = _with(
    MART_CTES,
    "SELECT demand_level, CAST(sum(total_trips) AS BIGINT) AS total_trips, "
    "sum(total_trips) * 100 / CAST(sum(sum(total_trips)) OVER () AS DOUBLE) AS share_pct "
    "FROM mart_peak_hours GROUP BY demand_level",
)
REVENUE_CHANGES_SQL = _with(
    MART_CTES,
    "SELECT trip_date, revenue_day_over_day_pct, revenue_day_over_day_pct < 0 AS is_decline "
    "FROM mart_revenue_trends WHERE revenue_day_over_day_pct IS NOT NULL ORDER BY trip_date",
)
TOP_ZONES_SQL = _with(
    MART_CTES,
    "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pu_location_id) AS INTEGER) AS rank, "
    "pu_location_id, total_revenue, total_pickups, location_tier FROM mart_location_performance "
    "ORDER BY total_revenue DESC, pu_location_id LIMIT 20",
)
TIER_DISTRIBUTION_SQL = _with(
    MART_CTES,
    "SELECT location_tier, CAST(count(*) AS BIGINT) AS zone_count, "
    "count(*) * 100 / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_pct "
    "FROM mart_location_performance GROUP BY location_tier ORDER BY zone_count DESC, location_tier",
)
ZONE_REVENUE_VS_PICKUPS_SQL = _with(
    MART_CTES,
    "SELECT pu_location_id, total_pickups, total_revenue, location_tier, avg_fare, revenue_per_trip "
    "FROM mart_location_performance",
)
TRIPS_BY_PAYMENT_SQL = _with(
    MART_CTES,
    "SELECT payment_type_desc, CAST(sum(total_trips) AS BIGINT) AS total_trips, "
    "sum(total_trips) * 100 / CAST(sum(sum(total_trips)) OVER () AS DOUBLE) AS share_pct "
    "FROM mart_payment_insights GROUP BY payment_type_desc",
)
TIP_RATE_BY_PAYMENT_SQL = _with(
    MART_CTES,
    f"SELECT payment_type_desc, {exact_mean('tip_rate_pct')} AS avg_tip_rate_pct FROM mart_payment_insights "
    "GROUP BY payment_type_desc ORDER BY avg_tip_rate_pct NULLS LAST, payment_type_desc",
)
PAYMENT_BY_MONTH_SQL = _with(
    MART_CTES,
    "SELECT pickup_month, payment_type_desc, total_trips, market_share_pct, total_revenue "
    "FROM mart_payment_insights ORDER BY pickup_month, total_trips DESC, payment_type_desc",
)

# Row counts of written tables -----------------------------------------------------

_GOLD_COUNTS = """
SELECT 'hourly_stats' AS t, count(*) AS n FROM hourly_stats
UNION ALL SELECT 'location_stats', count(*) FROM location_stats
UNION ALL SELECT 'payment_stats', count(*) FROM payment_stats
UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary"""
_MART_COUNTS = """
SELECT 'mart_peak_hours' AS t, count(*) AS n FROM mart_peak_hours
UNION ALL SELECT 'mart_revenue_trends', count(*) FROM mart_revenue_trends
UNION ALL SELECT 'mart_location_performance', count(*) FROM mart_location_performance
UNION ALL SELECT 'mart_payment_insights', count(*) FROM mart_payment_insights"""

WAREHOUSE_LOAD_COUNTS_SQL = _with(
    GOLD_CTES, f"SELECT t AS table_name, CAST(n AS BIGINT) AS rows_loaded FROM ({_GOLD_COUNTS})"
)
REPLICATED_TABLE_COUNTS_SQL = _with(
    MART_CTES,
    f"SELECT 'public' AS table_schema, t AS table_name, CAST(n AS BIGINT) AS rows_copied FROM ({_GOLD_COUNTS}) "
    f"UNION ALL SELECT 'analytics', t, CAST(n AS BIGINT) FROM ({_MART_COUNTS})",
)
PUBLISHED_LAYER_COUNTS_SQL = _with(
    GOLD_CTES,
    "SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows_published FROM yellow_trips "
    "UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver "
    f"UNION ALL SELECT 'gold', CAST(sum(n) AS BIGINT) FROM ({_GOLD_COUNTS})",
)
FULL_REFRESH_COUNTS_SQL = _with(
    MART_CTES,
    "SELECT 'bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips "
    "UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver "
    f"UNION ALL SELECT t, CAST(n AS BIGINT) FROM ({_GOLD_COUNTS}) "
    f"UNION ALL SELECT t, CAST(n AS BIGINT) FROM ({_MART_COUNTS})",
)

# Further trip queries --------------------------------------------------------------

ZONE_PAIR_DEMAND_SQL = _with(
    SILVER_CTES,
    f"""
SELECT s.PULocationID, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
  s.DOLocationID, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
  CAST(count(*) AS BIGINT) AS total_trips, {r2_sum('s.total_amount')} AS total_revenue,
  {r2_mean('s.fare_amount')} AS avg_fare, {r2_mean('s.trip_distance')} AS avg_distance
FROM silver s
LEFT JOIN taxi_zones pz ON pz.LocationID = s.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = s.DOLocationID
GROUP BY s.PULocationID, pz.Borough, pz.Zone, s.DOLocationID, dz.Borough, dz.Zone""",
)

TIP_BEHAVIOUR_BY_HOUR_SQL = _with(
    SILVER_CTES,
    f"""
SELECT pickup_hour, is_weekend, CAST(count(*) AS BIGINT) AS card_trips,
  CAST(count_if(tip_amount > 0) AS BIGINT) AS tipped_trips,
  {round_ratio('count_if(tip_amount > 0) * 100', 'count(*)')} AS tipped_share_pct,
  {r2_mean('tip_percentage')} AS avg_tip_pct
FROM silver WHERE payment_type = 1 GROUP BY pickup_hour, is_weekend""",
)

REFUND_SUMMARY_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count_if(total_amount < 0) AS BIGINT) AS refund_rows,
  coalesce({r2_sum('CASE WHEN total_amount < 0 THEN -total_amount END')}, CAST(0 AS DOUBLE)) AS refunded_amount,
  CAST(count_if(fare_amount = 0) AS BIGINT) AS zero_fare_rows
FROM yellow_trips GROUP BY 1, 2"""

BOROUGH_HOURLY_SPEED_SQL = _with(
    SILVER_CTES,
    f"""
SELECT z.Borough, s.pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
  {r2_mean('s.speed_mph')} AS avg_speed_mph,
  {r2_mean_sixtieths('s.trip_duration_minutes')} AS avg_duration_minutes,
  {r2_mean('s.trip_distance')} AS avg_distance
FROM silver s LEFT JOIN taxi_zones z ON z.LocationID = s.PULocationID
GROUP BY z.Borough, s.pickup_hour""",
)


# Vehicles: every trip is compared with every other one of its vehicle.
_VEHICLE_TRIPS = """valid AS (
  SELECT DISTINCT ON (log_id) *, pickup_datetime AS s, dropoff_datetime AS e FROM vehicle_trips
  WHERE vehicle_id IS NOT NULL AND dropoff_datetime > pickup_datetime
    AND dropoff_datetime < pickup_datetime + INTERVAL 180 MINUTE)"""

VEHICLE_TRIP_OVERLAPS_SQL = f"""WITH {_VEHICLE_TRIPS}
SELECT a.log_id, a.vehicle_id, a.s AS pickup_datetime, a.e AS dropoff_datetime, count(*) AS overlapping_trips
FROM valid a JOIN valid b ON a.vehicle_id = b.vehicle_id AND a.log_id <> b.log_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL"""

VEHICLE_SHIFTS_SQL = f"""WITH {_VEHICLE_TRIPS},
reach AS (
  SELECT *, (SELECT max(b.e) FROM valid b WHERE b.vehicle_id = a.vehicle_id AND b.s < a.s) AS busy FROM valid a),
opened AS (
  SELECT *, (SELECT max(b.s) FROM reach b WHERE b.vehicle_id = a.vehicle_id AND b.s <= a.s
             AND (b.busy IS NULL OR b.s >= b.busy + INTERVAL 4 HOUR)) AS shift_start FROM reach a),
starts AS (SELECT vehicle_id, shift_start, s, max(e) AS e, any_value(busy) AS busy FROM opened GROUP BY ALL),
occupied AS (
  SELECT vehicle_id, shift_start, sum(greatest(0, date_diff('microsecond', greatest(s, coalesce(busy, s)), e))) AS us
  FROM starts GROUP BY ALL)
SELECT vehicle_id, shift_start, max(e) AS shift_end, count(*) AS trips,
  any_value(us) / CAST(60000000 AS DOUBLE) AS occupied_minutes, coalesce({r2_sum('total_amount')}, 0) AS revenue
FROM opened JOIN occupied USING (vehicle_id, shift_start) GROUP BY ALL"""

ZONE_DWELL_TURNOVER_SQL = f"""WITH {_VEHICLE_TRIPS},
following AS (
  SELECT a.log_id, a.DOLocationID, hour(a.e) AS dropoff_hour, a.e,
    (SELECT min((b.s, b.log_id)) FROM valid b WHERE b.vehicle_id = a.vehicle_id AND b.s >= a.e) AS next
  FROM valid a WHERE a.DOLocationID IS NOT NULL),
waits AS (
  SELECT f.*, CASE WHEN n.PULocationID = f.DOLocationID THEN date_diff('microsecond', f.e, n.s) END AS wait
  FROM following f LEFT JOIN valid n ON n.log_id = f.next[2])
SELECT DOLocationID, CAST(dropoff_hour AS INTEGER) AS dropoff_hour, count(*) AS dropoffs, count(wait) AS turnovers,
  quantile_cont(CAST(wait AS DOUBLE), 0.5) / 60000000 AS median_wait_minutes
FROM waits GROUP BY ALL"""

FARE_OUTLIERS_SQL = _with(SILVER_CTES, """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  trip_distance, fare_amount, route_trips, median_fare,
  CASE WHEN fare_amount > q3 THEN 'high' ELSE 'low' END AS direction
FROM silver JOIN (
  SELECT PULocationID, DOLocationID, count(*) AS route_trips, quantile_cont(fare_amount, 0.25) AS q1,
    quantile_cont(fare_amount, 0.5) AS median_fare, quantile_cont(fare_amount, 0.75) AS q3
  FROM silver GROUP BY ALL) USING (PULocationID, DOLocationID)
WHERE fare_amount > q3 + 3 * (q3 - q1) + 0.001 OR fare_amount < q1 - 3 * (q3 - q1) - 0.001""")

FLEET_UTILISATION_SQL = f"""WITH shift AS ({VEHICLE_SHIFTS_SQL}),
{_VEHICLE_TRIPS},
cuts AS (SELECT vehicle_id, s AS since FROM valid UNION SELECT vehicle_id, e FROM valid
  UNION SELECT vehicle_id, unnest(generate_series(date_trunc('hour', shift_start), shift_end, INTERVAL 1 HOUR)) FROM shift),
spans AS (SELECT vehicle_id, since, lead(since) OVER (PARTITION BY vehicle_id ORDER BY since) AS until FROM cuts),
told AS (
  SELECT *, date_diff('microsecond', since, until) AS us,
    EXISTS (SELECT 1 FROM valid v WHERE v.vehicle_id = p.vehicle_id AND v.s <= p.since AND v.e >= p.until) AS busy
  FROM spans p WHERE EXISTS (
    SELECT 1 FROM shift t WHERE t.vehicle_id = p.vehicle_id AND t.shift_start <= p.since AND t.shift_end >= p.until))
SELECT date_trunc('hour', since) AS hour_start, count(DISTINCT vehicle_id) AS vehicles,
  sum(us) / CAST(60000000 AS DOUBLE) AS shift_minutes,
  coalesce(sum(us) FILTER (busy), 0) / CAST(60000000 AS DOUBLE) AS occupied_minutes,
  (coalesce(sum(us) FILTER (busy), 0) / CAST(60000000 AS DOUBLE)) / (sum(us) / CAST(60000000 AS DOUBLE)) * 100 AS utilisation_pct
FROM told GROUP BY 1"""


def _column_drift(name: str, ordered: bool) -> str:
    """One column's drift: every month's counts of values next to those of the month before."""
    value = f"CAST({name} AS DOUBLE) + 0.0" if ordered else name
    gap = "max(abs(up_now / all_now - up_before / all_before))" if ordered else "CAST(sum(abs(CAST(now AS HUGEINT) * all_before - CAST(before AS HUGEINT) * all_now)) AS DOUBLE) / (2.0::DOUBLE * max(all_now) * max(all_before))"
    return f"""SELECT m AS month_start, '{name}' AS column_name, any_value(null_now) AS null_share,
  any_value(null_before) AS previous_null_share, {gap} AS drift
FROM (
  SELECT m, v, now, before, null_now, null_before,
    sum(now) OVER (PARTITION BY m ORDER BY v) AS up_now, sum(before) OVER (PARTITION BY m ORDER BY v) AS up_before,
    nullif(sum(now) OVER (PARTITION BY m), 0) AS all_now, nullif(sum(before) OVER (PARTITION BY m), 0) AS all_before
  FROM (
    SELECT a.m, {value} AS v, count({name}) FILTER (t.m = a.m) AS now,
      count({name}) FILTER (t.m < a.m) AS before
    FROM months a JOIN trips t ON t.m = a.m OR t.m = a.m - INTERVAL 1 MONTH GROUP BY ALL)
  JOIN (SELECT m, (count(*) - count({name})) / count(*) AS null_now FROM trips GROUP BY m) USING (m)
  JOIN (SELECT m + INTERVAL 1 MONTH AS m, (count(*) - count({name})) / count(*) AS null_before FROM trips GROUP BY m) USING (m))
GROUP BY m"""


MONTH_DRIFT_SQL = """WITH trips AS (
  SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL),
months AS (SELECT DISTINCT m FROM trips)
""" + "\nUNION ALL\n".join([_column_drift(name, True) for name in MEASURES] + [_column_drift(name, False) for name in CODES])
