"""Unigram tokenization with the pieces of a SentencePiece model, for many texts at once.

Texts are cut before each run of spaces that follows another character. No piece reaches
across such a cut, so each distinct part needs one search, and parts are searched together:
numpy walks a double-array trie of the pieces for all of them in step.

Encoding finds the best path through each part (Viterbi). Counting tokens needs no path: the
parts form a trie, and each shared prefix is scored once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import gather_lists, list_slices, starts_of
from meterlake.llm.words import slices, text_bytes

MARKER = "\u2581"  # stands for a space in pieces

# How much worse a character without a piece scores than the worst piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class DoubleArray:
    """A trie in two arrays: from state s, byte b leads to base[s] + b if check[there] is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, words: dict[bytes, int]) -> DoubleArray:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for word, number in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        size = 16 * len(children) + 4096
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        # Where a node with so many children was placed last: the search for the next one goes on there.
        todo, last = [(0, 0)], [1] * 257
        while todo:
            node, state = todo.pop()
            piece[state] = ends.get(node, -1)
            if not children[node]:
                continue
            at = last[len(children[node])]
            while any(taken[at + byte] for byte in children[node]):
                at += 1
            base[state] = last[len(children[node])] = at
            for byte in children[node]:
                taken[at + byte] = 1
                check[at + byte] = state
            todo += [(child, at + byte) for byte, child in children[node].items()]
        # Room for any byte after the last state in use.
        used = int(np.flatnonzero(check >= 0).max(initial=0)) + 257
        used = max(used, int(base.max()) + 257)
        return cls(base[:used].copy(), check[:used].copy(), piece[:used].copy())

    def step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and which of them exist."""
        there = self.base[state] + byte
        return there, self.check[there] == state


@dataclass(frozen=True)
class Pieces:
    """The pieces of a model: forward and backward tries, scores, bytes, and the ids of single bytes."""

    forward: DoubleArray
    backward: DoubleArray
    scores: np.ndarray
    text: np.ndarray
    text_starts: np.ndarray
    byte_ids: np.ndarray
    unknown: float

    @classmethod
    def load(cls, model_path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        words, texts, byte_ids = {}, [], np.zeros(256, np.int64)
        scores = np.zeros(model.vocab_size())
        for number in range(model.vocab_size()):
            scores[number] = model.get_score(number)
            text = b""
            if model.is_byte(number):
                value = int(model.id_to_piece(number)[3:5], 16)
                byte_ids[value], text = number, bytes([value])
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                text = model.id_to_piece(number).replace(MARKER, " ").encode()
                words[text] = number
            texts.append(text)
        return cls(
            DoubleArray.build(words), DoubleArray.build({w[::-1]: n for w, n in words.items()}), scores,
            np.frombuffer(b"".join(texts), np.uint8), starts_of(np.array([len(t) for t in texts])), byte_ids,
            min(scores[n] for n in words.values()) - UNKNOWN_PENALTY,
        )


_SPACED = re.compile(" +[^ ]*")


def distinct_parts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and starts of the distinct parts, the parts of all texts by number, and each text's first.

    A space is put before every text that isn't empty, as the models expect.
    """
    # Parts are told apart without their first space, which all of them have.
    lists = [
        [] if not t else [p[1:] for p in _SPACED.findall(" " + t)] if "  " in t or t[0] == " " else t.split(" ") for t in texts
    ]
    numbers = dict(zip(dict.fromkeys(chain.from_iterable(lists)), count()))
    first = starts_of(np.array([len(parts) for parts in lists], np.int64))
    chosen = np.fromiter(map(numbers.__getitem__, chain.from_iterable(lists)), np.int64, first[-1])
    data, starts = text_bytes(pa.array([" " + part for part in numbers], pa.large_string()))
    return data, starts, chosen, first


def encode_parts(data: np.ndarray, starts: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids on each part's best path, and where each part's ids start."""
    n, sizes = len(starts) - 1, np.diff(starts)
    begins = np.append((data & 0xC0) != 0x80, True)
    next_begin = np.flatnonzero(begins)
    next_begin = next_begin[np.searchsorted(next_begin, np.arange(len(data)), side="right")] if len(data) else next_begin
    # One place more than bytes for each part, for its end.
    shift = np.arange(n)
    best = np.full(len(data) + n, -np.inf)
    came, used = np.zeros(len(best), np.int64), np.full(len(best), -1)
    best[starts[:-1] + shift] = 0
    longest_first = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)), side="left")
    for place in range(sizes.max(initial=0)):
        part = longest_first[: active[place]]
        at = starts[part] + place
        part, at = part[begins[at]], at[begins[at]]
        node = at + part
        here, single = best[node], next_begin[at]
        found_single = np.zeros(len(part), bool)
        rows, state, reach = np.arange(len(part)), np.zeros(len(part), np.int64), at
        while len(rows):
            state, exists = pieces.forward.step(state, data[reach])
            rows, state, reach = rows[exists], state[exists], reach[exists] + 1
            number = pieces.forward.piece[state]
            hit = np.flatnonzero(number >= 0)
            found_single[rows[hit]] |= reach[hit] == single[rows[hit]]
            score, target = here[rows[hit]] + pieces.scores[number[hit]], reach[hit] + part[rows[hit]]
            better = score > best[target]
            hit, target = hit[better], target[better]
            best[target], came[target], used[target] = score[better], node[rows[hit]], number[hit]
            inside = reach < starts[part[rows] + 1]
            rows, state, reach = rows[inside], state[inside], reach[inside]
        lost = np.flatnonzero(~found_single)
        target = single[lost] + part[lost]
        score = here[lost] + pieces.unknown
        better = score > best[target]
        target = target[better]
        best[target], came[target], used[target] = score[better], node[lost][better], -1
    # Back from every part's end, all parts in step.
    part, at, steps = np.arange(n), starts[1:] + shift, []
    while len(part):
        open_ = at > starts[part] + part
        part, at = part[open_], at[open_]
        steps.append((part, came[at], at, used[at]))
        at = came[at]
    part, low, high, number = (np.concatenate(column) if steps else np.empty(0, np.int64) for column in zip(*steps)) if steps else [np.empty(0, np.int64)] * 4
    order = np.lexsort((low, part))
    part, low, high, number = part[order], low[order], high[order], number[order]
    lengths = np.where(number < 0, high - low, 1)
    into = starts_of(lengths)
    ids = np.repeat(number, lengths)
    spelled = np.flatnonzero(ids < 0)
    source = (np.repeat(low - part, lengths) + np.arange(into[-1]) - np.repeat(into[:-1], lengths))[spelled]
    ids[spelled] = pieces.byte_ids[data[source]]
    return ids, starts_of(np.bincount(part, lengths, n).astype(np.int64))


def count_parts(data: np.ndarray, starts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How many pieces each part's best path has, found over a trie of the parts."""
    n, sizes = len(starts) - 1, np.diff(starts)
    counts = np.zeros(n, np.int64)
    raw = data.tobytes()
    order = np.array(sorted(range(n), key=lambda k: raw[starts[k] : starts[k + 1]]), np.int64)
    node = np.zeros(n, np.int64)  # of each part, at the depth reached so far
    parent, byte, begin = [np.full(1, -1)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    best, tokens, made = np.zeros(1), np.zeros(1, np.int64), 1
    all_parent, all_byte = np.full(1, -1), np.zeros(1, np.int64)
    for depth in range(sizes.max(initial=0)):
        order = order[sizes[order] > depth]
        letter, above = data[starts[order] + depth].astype(np.int64), node[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (letter[1:] != letter[:-1]) | (above[1:] != above[:-1])
        node[order] = made + np.cumsum(fresh) - 1
        new_parent, new_byte = above[fresh], letter[fresh]
        if made + len(new_parent) > len(best):
            room = max(len(best), len(new_parent))
            best, tokens = np.append(best, np.full(room, -np.inf)), np.append(tokens, np.zeros(room, np.int64))
            all_parent, all_byte = np.append(all_parent, np.full(room, -1)), np.append(all_byte, np.zeros(room, np.int64))
        own = np.arange(made, made + len(new_parent))
        all_parent[own], all_byte[own] = new_parent, new_byte
        made += len(own)
        # Upwards from the new nodes: which pieces end here, and what their starts have scored.
        rows, state, up = own, np.zeros(len(own), np.int64), own
        single = np.zeros(len(own), bool)
        character_done = np.zeros(len(own), bool)
        while len(rows):
            state, exists = pieces.backward.step(state, all_byte[up])
            ended = character_done[rows - own[0]]
            character_done[rows - own[0]] = ended | ((all_byte[up] & 0xC0) != 0x80)
            rows, state, ended, top = rows[exists], state[exists], ended[exists], up[exists]
            up = all_parent[top]
            number = pieces.backward.piece[state]
            hit = np.flatnonzero(number >= 0)
            single[rows[hit] - own[0]] |= ~ended[hit]
            score = best[up[hit]] + pieces.scores[number[hit]]
            # Of equal scores the longest last piece wins, as in encoding.
            better = score >= best[rows[hit]]
            hit = hit[better]
            best[rows[hit]], tokens[rows[hit]] = score[better], tokens[up[hit]] + 1
            below = up > 0
            rows, state, up = rows[below], state[below], up[below]
        # A character without a piece of its own is spelled in bytes; its nodes inside score nothing.
        lost, width = own[~single], 1
        top = lost
        while len(lost):
            whole = (all_byte[top] & 0xC0) != 0x80
            lead = all_byte[top[whole]]
            full = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0], [1, 2, 3], 4) == width
            ends, above = lost[whole][full], all_parent[top[whole][full]]
            score = best[above] + pieces.unknown
            better = score > best[ends]
            best[ends[better]], tokens[ends[better]] = score[better], tokens[above[better]] + width
            lost, top, width = lost[~whole], all_parent[top[~whole]], width + 1
        done = order[sizes[order] == depth + 1]
        counts[done] = tokens[node[done]]
    return counts


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and `token_ids` of every document. Null and empty texts have no ids.

    Characters without a piece become one id for each of their bytes.
    """
    pieces = Pieces.load(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            data, starts, chosen, first = distinct_parts(texts.to_pylist())
            ids, id_starts = encode_parts(data, starts, pieces)
            into = starts_of(np.diff(id_starts)[chosen])
            found = pa.array(gather_lists(ids, id_starts, chosen).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(into[first].astype(np.int32)), found)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, `token_ids` and the `text` they stand for: markers become spaces, the first one goes.

    Texts come back exactly as they were encoded, null ones as empty. Null ids count as none.
    """
    pieces = Pieces.load(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in list_slices(batches, "token_ids"):
            lists = part.column("token_ids").fill_null([])
            ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            sizes = np.concatenate([[0], np.cumsum(np.diff(pieces.text_starts)[ids])])
            text = gather_lists(pieces.text, pieces.text_starts, ids.astype(np.int64)).tobytes()
            cuts = sizes[np.concatenate([[0], ends])]
            texts = [text[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("token_ids"), pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and `n_tokens` of every document, without making the tokens. Null texts have none."""
    pieces = Pieces.load(model_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            data, starts, chosen, first = distinct_parts(texts.to_pylist())
            sums = starts_of(count_parts(data, starts, pieces)[chosen])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(sums[first]))], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_tokens long")
