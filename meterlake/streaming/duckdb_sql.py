"""Reference SQL (DuckDB dialect) stating what the feed queries return.

Run over the `trip_feed` table as a batch: the streams must end with the same
tables whatever the batching, stops and restarts.
"""

from __future__ import annotations

from meterlake.operators.duckdb_sql import (
    FEATURE_COLS,
    RAW_COLS,
    mean_from_micros,
    micros,
    silver_ctes,
    sum_from_micros,
)

_INT_FIELDS = {
    "VendorID": "INTEGER", "passenger_count": "BIGINT", "RatecodeID": "BIGINT",
    "PULocationID": "INTEGER", "DOLocationID": "INTEGER", "payment_type": "BIGINT",
}
_TIME_FIELDS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
_STRING_FIELDS = ("store_and_fwd_flag",)
_FIELD_ORDER = [c.strip() for c in RAW_COLS.split(",")]
_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _t(name: str) -> str:
    return f"json_type(payload, '$.{name}')"


def _field_ok(name: str) -> str:
    t = _t(name)
    absent = f"{t} IS NULL OR {t} = 'NULL'"
    if name in _INT_FIELDS:
        ok = (f"{t} IN ('BIGINT', 'UBIGINT') AND "
              f"TRY_CAST(json_extract(payload, '$.{name}') AS {_INT_FIELDS[name]}) IS NOT NULL")
    elif name in _TIME_FIELDS:
        s = f"json_extract_string(payload, '$.{name}')"
        ok = (f"{t} = 'VARCHAR' AND regexp_full_match({s}, '{_TIME_RE}') "
              f"AND TRY_CAST({s} AS TIMESTAMP) IS NOT NULL")
    elif name in _STRING_FIELDS:
        ok = f"{t} = 'VARCHAR'"
    else:
        ok = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    return f"coalesce(({absent}) OR ({ok}), false)"


def _field_value(name: str) -> str:
    t = _t(name)
    if name in _INT_FIELDS:
        v = f"TRY_CAST(json_extract(payload, '$.{name}') AS {_INT_FIELDS[name]})"
    elif name in _TIME_FIELDS:
        v = f"TRY_CAST(json_extract_string(payload, '$.{name}') AS TIMESTAMP)"
    elif name in _STRING_FIELDS:
        v = f"json_extract_string(payload, '$.{name}')"
    else:
        v = f"CAST(json_extract(payload, '$.{name}') AS DOUBLE)"
    return f"(CASE WHEN {t} IS NOT NULL AND {t} <> 'NULL' THEN {v} END) AS {name}"


_REASON = "CASE WHEN payload IS NULL OR payload = '' THEN 'empty payload'\n" + "\n".join(
    f"  WHEN {cond} THEN '{text}'"
    for cond, text in [
        ("NOT json_valid(payload)", "payload is not JSON"),
        ("json_type(payload) <> 'OBJECT'", "payload is not a JSON object"),
        ("trip_key IS NULL", "trip_key column is NULL"),
        (f"coalesce({_t('trip_key')} <> 'VARCHAR', true)", "trip_key missing or not text"),
        ("json_extract_string(payload, '$.trip_key') <> trip_key", "trip_key differs from the message key"),
        (f"NOT coalesce({_t('revision')} IN ('BIGINT', 'UBIGINT') AND "
         "TRY_CAST(json_extract(payload, '$.revision') AS INTEGER) >= 0, false)",
         "revision missing or not a non-negative integer"),
        (f"NOT coalesce({_t('status')} = 'VARCHAR' AND json_extract_string(payload, '$.status') "
         "IN ('completed', 'corrected', 'voided'), false)", "status missing or unknown"),
    ]
    + [(f"NOT {_field_ok(n)}", f"{n} has the wrong type") for n in _FIELD_ORDER]
) + "\nEND"

_CLASSIFIED = f"""
msg AS (SELECT DISTINCT * FROM trip_feed),
classified AS (SELECT *, {_REASON} AS reason FROM msg),
ok AS (
  SELECT feed_partition, feed_offset, trip_key,
    TRY_CAST(json_extract(payload, '$.revision') AS INTEGER) AS revision,
    json_extract_string(payload, '$.status') AS status,
    {", ".join(_field_value(n) for n in _FIELD_ORDER)},
    published_at
  FROM classified WHERE reason IS NULL),
current_all AS (
  SELECT * FROM ok QUALIFY row_number() OVER (
    PARTITION BY trip_key ORDER BY revision DESC, published_at DESC, feed_offset DESC, feed_partition DESC) = 1),
current_trips AS (SELECT * FROM current_all WHERE status <> 'voided')"""

FEED_INGEST_SQL = f"WITH {_CLASSIFIED.strip()}\nSELECT * FROM ok"

FEED_QUARANTINE_SQL = (
    f"WITH {_CLASSIFIED.strip()}\n"
    "SELECT feed_partition, feed_offset, trip_key, payload, published_at, reason "
    "FROM classified WHERE reason IS NOT NULL"
)

FEED_TRIP_UPSERT_SQL = (
    f"WITH {_CLASSIFIED.strip()}\n"
    f"SELECT trip_key, revision, status, {RAW_COLS}, published_at, feed_partition, feed_offset "
    "FROM current_trips"
)

# A message is a state unless one published by then outranks it; every pair is compared.
FEED_TRIP_HISTORY_SQL = f"""WITH {_CLASSIFIED.strip()},
ranked AS (SELECT *, (revision, published_at, feed_offset, feed_partition) AS rank FROM ok),
states AS (SELECT * FROM ranked a WHERE NOT EXISTS (
  SELECT 1 FROM ranked b WHERE b.trip_key = a.trip_key AND b.published_at <= a.published_at AND b.rank > a.rank))
SELECT trip_key, published_at AS valid_from, lead(published_at) OVER (PARTITION BY trip_key ORDER BY published_at) AS valid_to,
  revision, status, {RAW_COLS}, feed_partition, feed_offset FROM states"""

FEED_SILVER_STREAM_SQL = (
    f"WITH {_CLASSIFIED.strip()},\n{silver_ctes('current_trips', keep='trip_key', label=False).strip()}\n"
    f"SELECT trip_key, {RAW_COLS}, {FEATURE_COLS} FROM silver"
)

_TOTAL_MICROS = micros("total_amount")
_FARE_MICROS = micros("fare_amount")
_REVENUE = sum_from_micros(f"sum({_TOTAL_MICROS})")
_AVG_FARE = mean_from_micros(f"sum({_FARE_MICROS})", f"count({_FARE_MICROS})")
_ON_TIME_REVENUE = sum_from_micros(f"sum(CASE WHEN NOT late THEN {_TOTAL_MICROS} END)")

FEED_DAILY_REVENUE_SQL = (
    f"WITH {_CLASSIFIED.strip()}\n"
    "SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trips, "
    f"{_REVENUE} AS revenue, {_AVG_FARE} AS avg_fare "
    "FROM current_trips GROUP BY 1"
)

FEED_HOURLY_DEMAND_SQL = (
    f"WITH {_CLASSIFIED.strip()},\n"
    "w AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, total_amount, published_at "
    "FROM ok WHERE revision = 0 AND tpep_pickup_datetime IS NOT NULL),\n"
    "l AS (SELECT *, window_start + INTERVAL 1 HOUR AS window_end, "
    "published_at > window_start + INTERVAL 1 HOUR + INTERVAL 2 HOUR AS late FROM w)\n"
    "SELECT window_start, window_end, CAST(count_if(NOT late) AS BIGINT) AS trips, "
    f"coalesce({_ON_TIME_REVENUE}, "
    "CAST(0 AS DOUBLE)) AS revenue, CAST(count_if(late) AS BIGINT) AS late_trips "
    "FROM l GROUP BY window_start, window_end"
)

FEED_LAG_MONITOR_SQL = (
    f"WITH {_CLASSIFIED.strip()},\n"
    "copies AS (SELECT feed_partition, count(*) AS n_rows FROM trip_feed GROUP BY feed_partition),\n"
    "delays AS (SELECT feed_partition, max((epoch_us(published_at) - epoch_us(tpep_dropoff_datetime)) "
    "// 1000000) AS d FROM ok WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY feed_partition)\n"
    "SELECT c.feed_partition, CAST(count(*) AS BIGINT) AS messages, "
    "CAST(max(p.n_rows) - count(*) AS BIGINT) AS redeliveries, "
    "CAST(count_if(c.reason IS NOT NULL) AS BIGINT) AS malformed, "
    "min(c.feed_offset) AS min_offset, max(c.feed_offset) AS max_offset, "
    "CAST(max(d.d) AS BIGINT) AS max_delay_seconds "
    "FROM classified c JOIN copies p USING (feed_partition) LEFT JOIN delays d USING (feed_partition) "
    "GROUP BY c.feed_partition"
)

_FIRST_MICROS = micros("f.total_amount")
_NOW_MICROS = f"CASE WHEN c.status <> 'voided' THEN {micros('c.total_amount')} END"
FEED_CORRECTION_IMPACT_SQL = (
    f"WITH {_CLASSIFIED.strip()},\n"
    "first_msg AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY trip_key "
    "ORDER BY revision, published_at, feed_offset, feed_partition) = 1)\n"
    "SELECT CAST(f.tpep_pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS first_trips, "
    "CAST(count_if(c.status <> 'voided') AS BIGINT) AS current_trips, "
    "CAST(count_if(c.status = 'corrected') AS BIGINT) AS corrected_trips, "
    "CAST(count_if(c.status = 'voided') AS BIGINT) AS voided_trips, "
    f"coalesce({sum_from_micros(f'sum({_FIRST_MICROS})')}, CAST(0 AS DOUBLE)) AS first_revenue, "
    f"coalesce({sum_from_micros(f'sum({_NOW_MICROS})')}, CAST(0 AS DOUBLE)) AS current_revenue, "
    f"{sum_from_micros(f'coalesce(sum({_NOW_MICROS}), 0) - coalesce(sum({_FIRST_MICROS}), 0)')} "
    "AS revenue_change "
    "FROM first_msg f JOIN current_all c USING (trip_key) GROUP BY 1"
)

FEED_OFFSET_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT feed_partition, feed_offset FROM trip_feed),
l AS (SELECT feed_partition, feed_offset,
        lag(feed_offset) OVER (PARTITION BY feed_partition ORDER BY feed_offset) AS prev FROM ids)
SELECT feed_partition, prev + 1 AS gap_start, feed_offset - 1 AS gap_end,
  feed_offset - prev - 1 AS missing
FROM l WHERE feed_offset - prev > 1"""
