"""Secrets in documents, told from widely used examples by where they stand.

Four kinds of text are found by pattern. Assignments, access keys and long hex strings are
always reported. Opaque tokens (long runs that mix cases and digits) are too common to be
reported by their looks alone: the whole corpus decides. Each candidate is hashed and counted
by distinct owners, repositories and texts. What stands in many of each is an example from a
manual; copies of one text or repository make none. All else looks like a live credential,
and only then is an opaque token reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import slices
from meterlake.sources.lake import shared_root

# Keywords match in either case, for ASCII letters only.
ASSIGN = re.compile(
    r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")

# In the order in which kinds of equal start are listed.
KINDS = ("assign", "access", "hex", "opaque")

# A secret in different texts and repositories of this many owners is an example.
EXAMPLE_OWNERS = 3


def _looks_random(token: str) -> bool:
    """Letters of both cases and at least four digits, as keys have and words or paths don't."""
    return (
        sum(c.isdigit() for c in token) >= 4
        and any(c.islower() for c in token)
        and any(c.isupper() for c in token)
        and len(set(token)) >= 12
    )


def candidates_in(text: str) -> list[tuple[int, int, int, str]]:
    """(start, place of the kind in KINDS, end, secret) of every candidate, sorted; positions in code points."""
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text) if _looks_random(m[0])]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        spans = [
            [
                {"start": a, "kind": KINDS[k], "end": b, "secret": hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()}
                for a, k, b, value in candidates_in(text)
            ]
            for text in texts.to_pylist()
        ]
        kind = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("secret", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("doc_id", "owner", "repository", "text_key")), pa.array(spans, pa.list_(kind))],
            ["doc_id", "owner", "repository", "text_key", "spans"],
        )


def find_secrets(docs: DataFrame, **settings) -> DataFrame:
    """One row per document with its secrets, in the order in which they begin.

    Returns doc_id and `secrets`, an array of start, end (code points, end exclusive), kind,
    secret (SHA-256 of the value), owners, repositories and texts (how many different ones have
    the value), and `live`: whether any of the three is below `example_owners`. Opaque tokens
    are left out unless they are live. Null texts count as empty and have no secrets; rows
    without an owner count as one owner, rows without a repository as one for each text.
    A document without secrets has an empty array. Every row comes back with its own secrets,
    also if its id is missing or repeated. `settings` are those of `secrets_by_text`.
    """
    return secrets_by_text(docs, **settings).select("doc_id", "secrets")


def secrets_by_text(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """As `find_secrets`, with `text_key`, the SHA-256 of the text, which tells rows without an id apart."""
    shared_root(docs.sparkSession)
    # Texts are scanned once; what is counted and judged afterwards is small.
    text_key = F.sha2(F.col(text_column), 256)
    scanned = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_column).cast("string"), text_key).alias("repository"),
        text_key.alias("text_key"),
        F.col(text_column).alias("text"),
    ).mapInArrow(
        _scan,
        f"doc_id {docs.schema[id_column].dataType.simpleString()}, owner string, repository string, text_key string, "
        "spans array<struct<start: long, kind: string, end: long, secret: string>>",
    ).checkpoint()
    places = ["doc_id", "owner", "repository", "text_key"]
    found = scanned.select(*places, F.explode("spans").alias("span")).select(*places, "span.*")
    spread = found.groupBy("secret").agg(
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("text_key").alias("texts"),
    )
    judged = found.join(spread, "secret").withColumn("live", F.least("owners", "repositories", "texts") < example_owners)
    reported = judged.filter("kind != 'opaque' OR live")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(
        "start", order.alias("place"), "end", "kind", "secret", "owners", "repositories", "texts", "live"
    )
    secrets = reported.groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).agg(
        F.sort_array(F.collect_set(span)).alias("secrets")
    )
    # Documents without secrets pass by the counting and the grouping.
    every = scanned.select("doc_id", "text_key").join(secrets, F.expr("doc_id <=> own_id AND text_key = own_key"), "left")
    return every.select("doc_id", "text_key", F.coalesce("secrets", F.array()).alias("secrets"))


def spans_text(secrets: str, kinds: tuple[str, ...] = KINDS) -> F.Column:
    """The spans of the given kinds as kind:start:end, comma-joined in their order."""
    chosen = F.filter(secrets, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_live_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """The documents with each live secret replaced by its kind in brackets; all columns stay.

    Widely copied examples stay as they are. Spans that overlap are replaced as one.
    """
    live = secrets_by_text(docs, id_column=id_column, text_column=text_column, **settings).select(
        "doc_id", "text_key", F.filter("secrets", lambda s: s["live"]).alias("spans")
    ).filter("size(spans) > 0").dropDuplicates(["doc_id", "text_key"])
    text = f"texts.`{text_column}`"
    redacted = F.expr(f"""aggregate(secrets.spans, named_struct('done', 0L, 'out', ''), (so_far, span) -> CASE
            WHEN span.end <= so_far.done THEN so_far
            WHEN span.start < so_far.done THEN named_struct('done', span.end, 'out', so_far.out)
            ELSE named_struct('done', span.end, 'out', concat(so_far.out,
                substring({text}, int(so_far.done + 1), int(span.start - so_far.done)), '[', span.kind, ']')) END,
        so_far -> concat(so_far.out, substring({text}, int(so_far.done + 1))))""")
    same = F.expr(f"texts.`{id_column}` <=> secrets.doc_id AND sha2({text}, 256) = secrets.text_key")
    joined = docs.alias("texts").join(live.alias("secrets"), same, "left")
    return joined.select(*(
        F.when(F.col("secrets.spans").isNull(), F.col(text)).otherwise(redacted).alias(c) if c == text_column else F.col(f"texts.`{c}`")
        for c in docs.columns
    ))
