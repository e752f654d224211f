"""Top-k search against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from vitalframe.llm import impact_search


def plain(rows, k=20):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            own = [math.floor(64 * x) for x in v]
            whole[i] = max(own, whole.get(i, own))
    out = []
    for q in whole:
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_matches_every_pair(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(impact_search, "QUERY_ROWS", 20)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    rows = [(i, [0.3 * c + rng.gauss(0, 0.1) for c in centres[i % 5]]) for i in range(700)]
    rows += [(i, rows[0][1]) for i in range(700, 760)]  # ties
    rows += [(760, None), (780, [1.0, None]), (800, [float("nan")] * 16), (820, [float("inf")] * 16), (840, []),
             (860, [0.5]), (None, [1.0] * 16), (0, rows[0][1]), (20, [9.0] * 16), (880, [-0.01] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = impact_search.top_k(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (20, [2.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    got = impact_search.top_k(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert list(map(tuple, got)) == [(0, 1, 20, 8192), (0, 2, 3, -4096), (20, 1, 0, 8192), (20, 2, 3, -8192)]
    assert impact_search.top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_large_components_and_long_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([4e7, -3e8, 0.5, 1e-3]) + i for _ in range(6)]) for i in range(60)]
    rows += [(i, [rng.gauss(0, 1) for _ in range(5000)]) for i in range(60, 75)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = impact_search.top_k(df, F.col("vec_id") % 20 == 0)
    want = plain(rows)
    top = 2 ** 63 - 1
    assert sorted(map(tuple, got.collect())) == [(q, r, i, max(-top - 1, min(top, s))) for q, r, i, s in want]
