"""Exact top-k search against all inner products, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from meterlake.llm.nearest import top_inner_products


def test_equals_all_inner_products_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in np.round(rng.normal(size=6), 1)]) for k in range(1500)]
    rows += [(1500 + k, rows[0][1]) for k in range(300)]
    odd = [(5000, None), (5100, [1.0, None]), (5200, [float("nan")] * 6), (5300, [float("inf")] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {k: np.floor(1024 * np.float32(v).astype(float)).astype(int) for k, v in rows}
    want = []
    for q in range(0, 1800, 100):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        want += [(q, n, k, -score) for n, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, top_inner_products(spark, df).collect())) == want
    assert top_inner_products(spark, df.filter("vec_id IN (0, 1, 100)")).count() == 4
    assert top_inner_products(spark, df.limit(0)).count() == 0
