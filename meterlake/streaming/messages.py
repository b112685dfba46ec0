"""Parsing and validation of trip-feed messages.

Validation is a single projection of built-in JSON expressions (no Python),
so it runs inside whole-stage codegen for batch and streaming alike.
`classify` adds the typed trip fields and a `reason` column that is NULL
exactly for well-formed messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from meterlake.sources.schema import RAW_SCHEMA

STATUSES = ("completed", "corrected", "voided")
VOIDED = "voided"
# Times in payloads: `YYYY-MM-DD HH:MM:SS` with up to six fraction digits.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Payload fields checked for being JSON text rather than for their typed parse.
TEXT_FIELDS = ("trip_key", "status", "store_and_fwd_flag", "tpep_pickup_datetime", "tpep_dropoff_datetime")
_TIME_FIELDS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
# Strict JSON numbers: the text "NaN" is not a number.
_STRICT = {"allowNonNumericNumbers": "false"}

MESSAGE_ID = ["feed_partition", "feed_offset"]


def _typed_schema() -> StructType:
    fields = [StructField("revision", IntegerType())]
    for f in RAW_SCHEMA.fields:
        t = StringType() if f.name in _TIME_FIELDS else f.dataType
        fields.append(StructField(f.name, t))
    return StructType(fields)


def _text_schema() -> StructType:
    names = ["trip_key", "status"] + [f.name for f in _typed_schema().fields]
    return StructType([StructField(n, StringType()) for n in names])


def _is_json_text(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")) == "STRING"


def _only_value(text: Column) -> Column:
    """The JSON value of a text that holds nothing else; NULL otherwise.

    The parser stops after the first value. Put in an array and in an object, the value must be
    followed by both kinds of closing bracket, so whatever comes after it breaks one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = named.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def classify(messages: DataFrame) -> DataFrame:
    """The messages' own columns plus `revision`, `status`, the 19 raw fields and `reason`.

    The payload is parsed three ways in one projection: strictly typed (a
    field whose JSON type does not fit its column comes back NULL), as text
    (NULL only when the field is absent or JSON null), and as a VARIANT for
    the few fields that must be JSON strings. A field present as text but
    NULL when typed has the wrong type. `reason` names the first failed rule
    and is NULL for a well-formed message.
    """
    payload = F.col("payload")
    parsed = messages.withColumns(
        {
            "_v": _only_value(payload),
            "_t": F.from_json(payload, _typed_schema(), _STRICT),
            "_s": F.from_json(payload, _text_schema()),
        }
    )
    v, t, s = F.col("_v"), F.col("_t"), F.col("_s")
    status = F.when(_is_json_text(v, "status"), s["status"])
    typed: dict[str, Column] = {}
    checks: list[tuple[Column, str]] = [
        (payload.isNull() | (payload == ""), "empty payload"),
        (v.isNull(), "payload is not JSON"),
        (~payload.rlike(r"^\s*\{"), "payload is not a JSON object"),
        (F.col("trip_key").isNull(), "trip_key column is NULL"),
        (~F.coalesce(_is_json_text(v, "trip_key"), F.lit(False)), "trip_key missing or not text"),
        (s["trip_key"] != F.col("trip_key"), "trip_key differs from the message key"),
        (~F.coalesce(t["revision"] >= 0, F.lit(False)), "revision missing or not a non-negative integer"),
        (~F.coalesce(status.isin(*STATUSES), F.lit(False)), "status missing or unknown"),
    ]
    for f in RAW_SCHEMA.fields:
        present = s[f.name].isNotNull()
        if f.name in _TIME_FIELDS:
            value = s[f.name].try_cast("timestamp_ntz")
            ok = _is_json_text(v, f.name) & s[f.name].rlike(TIME_PATTERN) & value.isNotNull()
        elif f.name in TEXT_FIELDS:
            value = s[f.name]
            ok = _is_json_text(v, f.name)
        else:
            value = t[f.name]
            ok = value.isNotNull()
        typed[f.name] = F.when(present & ok, value).cast(f.dataType)
        checks.append((present & ~F.coalesce(ok, F.lit(False)), f"{f.name} has the wrong type"))

    reason = None
    for failed, text in checks:
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)

    return parsed.select(
        *messages.columns,
        t["revision"].alias("revision"),
        status.alias("status"),
        *[c.alias(n) for n, c in typed.items()],
        reason.alias("reason"),
    )


TRIP_MESSAGE_COLUMNS = (
    ["feed_partition", "feed_offset", "trip_key", "revision", "status"]
    + [f.name for f in RAW_SCHEMA.fields]
    + ["published_at"]
)
QUARANTINE_COLUMNS = ["feed_partition", "feed_offset", "trip_key", "payload", "published_at", "reason"]


def well_formed(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*TRIP_MESSAGE_COLUMNS)


def malformed(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
