"""Spelling variants and collocations against plain versions, on texts made up for the test."""

from __future__ import annotations

import collections
import random
import re
import string

import pytest

from meterlake.llm.phrases import collocations
from meterlake.llm.spelling import document_spelling_variants, spelling_variants

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def one_apart(u, v):
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    u, v = sorted((u, v), key=len)
    return len(v) - len(u) == 1 and any(v[:k] + v[k + 1 :] == u for k in range(len(v)))


def plain_variants(counts, lead=10):
    near = {w: [v for v in counts if v != w and one_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= lead * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


@pytest.mark.parametrize("index_words", [50_000, 40])
def test_variants_equal_all_pairs(spark, index_words):
    draw = random.Random(3)
    words = {"".join(draw.choice("aab") for _ in range(draw.randint(4, 9))) for _ in range(500)}
    words |= {"é" + w[1:] for w in list(words)[:40]} | {"x" * 300, "x" * 299, "ab", "ba", "aab"}
    counts = {w: 10 ** draw.randint(0, 4) + draw.randint(0, 1) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sorted(tuple(v or ("" if k == 1 else 0) for k, v in enumerate(r)) for r in spelling_variants(spark, table, index_words=index_words).collect())
    assert got == plain_variants(counts)


def test_variants_of_documents(spark):
    texts = [None, "", "Therefore " * 30 + "THEREFORE, therfore therfore; Ärgerlich ärgerlich", "short words only", "123 therefor_therefor"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near) for r in document_spelling_variants(spark, docs).collect()}
    assert got == {
        "therefore": (None, "therefore", 31, 2), "therfore": ("therefore", "therefore", 2, 1), "therefor": ("therefore", "therefore", 2, 1),
    }
    assert document_spelling_variants(spark, docs.filter("doc_id < 2")).count() == 0


def plain_collocations(rows, least, most):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i:j]) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(5) for j in range(i + 2, 6) if p[i:j] != p and a >= f[p[i:j]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("group_suffixes", [2_000_000, 60])
def test_collocations_equal_plain_counts(spark, group_suffixes):
    draw = random.Random(8)
    words = ["the", "of", "The", "en", "de", "café", "\x01odd", "a", "b", "c"] + ["w%d" % k for k in range(40)]
    rows = [(None, None), ("en", ""), ("de", "en en en en en en en"), ("en", " \t . "), ("", "de en " * 9)]
    for k in range(120):
        text = "".join(draw.choice(words[: draw.choice([5, 12, 50])]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(60))
        rows.append((draw.choice(["en", "de", None]), text))
    # One passage that a third of all documents share.
    rows += [("en", "the same passage of eight words stands everywhere")] * 60
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(5)
    got = sorted(tuple(r) for r in collocations(spark, docs, most=300, least_count=5, group_suffixes=group_suffixes).collect())
    want = plain_collocations([(lang if lang is not None else "und", text) for lang, text in rows], 5, 300)
    assert got == want


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(spark, docs).count() == 0
    assert collocations(spark, spark.createDataFrame([(None, None)], docs.schema)).count() == 0
