"""The mix of sources, on small documents made up for the test."""

from __future__ import annotations

import collections
import re

import pytest

from meterlake.llm.mixing import mix_documents, training_order

COLUMNS = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights):
    """Targets by taking the excess from full sources again and again."""
    full, left = {}, dict(weights)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 3 * sizes[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}


@pytest.fixture(scope="module")
def rows():
    """Small, large and empty sources, one without a name, and odd texts."""
    rows, names = [], ["a", "b", "c", "é", "d", "empty", None]
    for k in range(400):
        source = names[(k % 29) % 7] if k % 3 else "d"
        text = None if source == "empty" else "w " * (k % 40) + (" x\n" if k % 5 else "")
        rows.append((k, text, source, "other"))
    return rows + [(7, "same row", "a", None), (7, "same row", "a", None), (None, "no id", "b", None)]


def test_targets_are_met_and_reruns_agree(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    got = [tuple(r) for r in mix_documents(spark, docs).collect()]
    again = [tuple(r) for r in mix_documents(spark, docs.repartition(3)).collect()]
    assert len(got) == len(rows) and sorted(map(repr, got)) == sorted(map(repr, again))
    sizes = collections.Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    want = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)})
    taken = collections.Counter()
    for _, source, size, source_size, target, words, positions in got:
        taken[source] += words
        assert source_size == sizes[source] and target == pytest.approx(want[source])
        assert words <= 3 * size and len(positions) == -(-words // size if size else 0)
    assert all(abs(taken[s] - want[s]) <= 1 for s in names)
    firsts = [r[6][0] for r in got if r[6]]
    assert firsts == sorted(firsts) and all(not r[6] for r in got[len(firsts):])


def test_positions_follow_the_schedules(spark):
    docs = spark.createDataFrame([(k, "five words in each text", "early" if k % 2 else "late", None) for k in range(2000)], COLUMNS)
    schedules = spark.createDataFrame(
        [("early", [0.0, 0.5, 1.0], [2.0, 1.0, 0.01]), ("late", [0.0, 1.0], [0.01, 2.0])], "source string, moments array<double>, weights array<double>"
    )
    order = training_order(mix_documents(spark, docs, schedules)).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    early = [r.position for r in order if r.source == "early"]
    # By then three quarters of the area under 2 -> 1 -> 0 have been passed, and a quarter of that under 0 -> 2.
    assert sum(p < 0.5 for p in early) / len(early) == pytest.approx(0.75, abs=0.01)
    late = [r.position for r in order if r.source == "late"]
    assert sum(p < 0.5 for p in late) / len(late) == pytest.approx(0.25, abs=0.01)


def test_empty_tables(spark):
    assert mix_documents(spark, spark.createDataFrame([], COLUMNS)).count() == 0
    nothing = mix_documents(spark, spark.createDataFrame([(1, None, None, None), (2, " ", "a", None)], COLUMNS)).collect()
    assert [(r.taken, r.positions) for r in nothing] == [(0, []), (0, [])]
