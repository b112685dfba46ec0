"""Packing tokenized documents into sequences of fixed length with minimum bin slack.

A document's token ids are cut into pieces of the sequence length and a shorter
rest. Only the number of pieces of each length matters for filling sequences, so
the search works on that histogram, whose size the sequence length bounds: a
bitset of reachable sums finds the multiset of remaining lengths that comes
closest to the capacity, going back through the sums tells how often each length
is used, and the filling is repeated as long as pieces last. Pieces are then
numbered within their length in parallel and looked up in the fillings.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from meterlake.llm.batches import starts_of, text_slices
from meterlake.sources.lake import shared_root

# How the byte-level tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Parts over which the pieces of frequent lengths are numbered.
NUMBERING_PARTS = 4096


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a `tokenizers` JSON file, merged by the faster library.

    The file writes each byte as a printable character: printable Latin-1 bytes as
    themselves, the others as characters from 256 on.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): n for word, n in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


def encode(text: str, tokenizer_path: str) -> np.ndarray:
    """The text's token ids, whatever its length."""
    try:
        return byte_level_encoding(tokenizer_path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The faster library gives up on a million white-space characters in a row.
        return np.array(_patient_tokenizer(tokenizer_path).encode(text, add_special_tokens=False).ids, np.uint32)


def id_type(tokenizer_path: str) -> str:
    """The numpy type that token ids are stored as between steps: two bytes each if the vocabulary allows."""
    return "<u2" if byte_level_encoding(tokenizer_path).max_token_value < 1 << 16 else "<u4"


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's token ids and `end_id`, cut into pieces of at most `capacity` ids.

    Returns the id column, `start`, `length`, `ids_crc32` (over the ids as unsigned
    little-endian 32-bit numbers), `doc_tokens` and `token_ids`, packed as numbers of `id_type`.
    A null or empty text gives one piece with `end_id` alone. Other columns are not read.
    """
    fields = [
        T.StructField(id_column, docs.schema[id_column].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32", "doc_tokens")),
        T.StructField("token_ids", T.BinaryType()),
    ]
    packed = id_type(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_column):
            rows: list[int] = []
            found: list[tuple[int, int, int, int]] = []
            pieces: list[bytes] = []
            for row, text in enumerate(texts):
                ids = np.append(encode(text, tokenizer_path), np.uint32(end_id)).astype("<u4", copy=False)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(row)
                    found.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    pieces.append(piece.astype(packed).tobytes())
            columns = [part.column(id_column).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in zip(*found))]
            columns.append(pa.array(pieces, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(id_column, text_column).mapInArrow(cut, T.StructType(fields))


def closest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to `room` from below."""
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            left, times = left - times, times * 2
        if reached >> room & 1:
            break
    total, uses = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            uses[length] += times
            total -= length * times
    return uses


def fillings(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Sequences for all pieces: how many are filled alike, and how often each uses each length.

    Each filling holds the longest remaining piece, so that no long piece is left over
    when the short ones that would have gone with it are used up.
    """
    left = Counter({length: count for length, count in counts.items() if count})
    while left:
        longest = max(left)
        left[longest] -= 1
        uses = closest_filling(+left, capacity - longest)
        left[longest] += 1
        uses[longest] += 1
        alike = min(left[length] // times for length, times in uses.items())
        for length, times in uses.items():
            left[length] -= times * alike
        left = +left
        yield alike, uses


def unpacked_ids(ids: pa.Array, lengths: np.ndarray, packed: str) -> pa.ListArray:
    """Lists of token ids from their packed form."""
    values = np.frombuffer(b"".join(ids.to_pylist()), packed).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts_of(lengths), pa.int32()), pa.array(values))


def pack(
    spark: SparkSession, pieces: DataFrame, capacity: int = 2048, order_by: tuple[str, ...] = ("doc_id", "start"), packed: str | None = None
) -> DataFrame:
    """Place pieces in sequences; adds `sequence_id` and `offset` (gapless from 0).

    With `packed`, the type of packed `token_ids`, these become lists in the result.

    `pieces` needs a `length` of 1 to `capacity`. No piece is dropped or cut; repeated rows
    are placed apart. The driver holds one count for each length and numbering part, so
    no more than `capacity` + 4096 numbers whatever the number of pieces.
    """
    shared_root(spark)
    pieces = pieces.checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    total = sum(counts.values())
    parts = {length: -(-count * NUMBERING_PARTS // total) for length, count in counts.items()}
    widths = spark.createDataFrame(list(parts.items()), "length long, _parts long")
    # Pieces of one length may be a third of all: they are numbered in parts of equal size.
    dealt = pieces.join(F.broadcast(widths), "length").withColumn(
        "_part", F.expr(f"pmod(xxhash64({', '.join(order_by)}), _parts)")
    )
    before: dict[int, list[int]] = {length: [0] * n for length, n in parts.items()}
    for row in dealt.groupBy("length", "_part").count().collect():
        before[row["length"]][row["_part"]] = row["count"]
    first_number = {length: np.concatenate([[0], np.cumsum(sizes)]) for length, sizes in before.items()}

    slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: Counter = Counter()
    sequence = 0
    for alike, uses in fillings(counts, capacity):
        offset = 0
        for length, times in uses.items():
            slots[length].append((used[length], times, sequence, offset))
            used[length] += times * alike
            offset += length * times
        sequence += alike
    table = {length: np.array(rows, np.int64) for length, rows in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, part, number = (batch.column(c).to_numpy() for c in ("length", "_part", "_number"))
            sequence_id, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                rank = first_number[length][part[rows]] + number[rows] - 1
                first, times, sequence, at = table[length][np.searchsorted(table[length][:, 0], rank, side="right") - 1].T
                sequence_id[rows] = sequence + (rank - first) // times
                offset[rows] = at + (rank - first) % times * length
            kept = [c for c in batch.schema.names if c not in ("_parts", "_part", "_number")]
            columns = {c: batch.column(c) for c in kept}
            if packed:
                columns["token_ids"] = unpacked_ids(columns["token_ids"], lengths, packed)
            columns |= {"sequence_id": pa.array(sequence_id), "offset": pa.array(offset)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    tie = [c for c in ("ids_crc32",) if c in pieces.columns]
    numbered = dealt.withColumn(
        "_number", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order_by, *tie)).cast("long")
    )
    kept = [f for f in numbered.schema if f.name not in ("_parts", "_part", "_number")]
    if packed:
        kept = [T.StructField(f.name, T.ArrayType(T.IntegerType())) if f.name == "token_ids" else f for f in kept]
    return numbered.mapInArrow(
        place, T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack documents; `tokenizer_path` is the 50k byte-level BPE in $TOKENIZER_DIR unless given.

    One row for each piece: doc_id, start, length, ids_crc32, doc_tokens, token_ids, sequence_id,
    offset. A sequence is the token_ids of its pieces in the order of their offsets. An empty
    table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark, tokenized_pieces(docs, path, capacity), capacity, packed=id_type(path))
