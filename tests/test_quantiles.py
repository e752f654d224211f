"""Exact distributed quantiles against NumPy, and the approximate grading within its stated bounds."""

import numpy as np
from pyspark.sql import functions as F

from vitalframe.operators import profile
from vitalframe.operators.ordering import exact_quantiles, global_rank
from vitalframe.sources.tables import read_panel


def test_exact_quantiles_match_numpy(spark, sf001):
    panel = read_panel(spark, sf001)
    q = {r.prob: r.quantile for r in exact_quantiles(panel, "fbs", [0.0, 0.25, 0.402, 0.5, 0.724, 1.0]).collect()}
    vals = np.array([r[0] for r in panel.select(F.col("fbs").cast("double")).collect() if r[0] is not None])
    for p, v in q.items():
        assert abs(v - np.quantile(vals, p)) < 1e-9


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    ranked = global_rank(df, ["k"], "r").orderBy("r").collect()
    assert [r.r for r in ranked] == list(range(1, 5001))
    assert [r.k for r in ranked] == sorted(r.k for r in ranked)


def test_approx_grading_within_bounds(spark, sf001):
    panel = read_panel(spark, sf001)
    exact = profile.quantile_grades(panel)
    approx = profile.approx_quantile_grades(panel).first()
    vals = np.sort(np.array([r[0] for r in exact.select("severity").collect() if r[0] is not None]))
    n = len(vals)
    for cut, p in ((approx.cut1, 0.402), (approx.cut2, 0.724)):
        assert cut in set(vals.tolist())
        ranks = np.nonzero(vals == cut)[0]
        assert min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1
    counts = {r.grade: r["count"] for r in exact.groupBy("grade").count().collect()}
    ties = int(np.isin(vals, [approx.cut1, approx.cut2]).sum())
    for g, name in ((0, "n0"), (1, "n1"), (2, "n2")):
        assert abs(approx[name] - counts[g]) <= 0.002 * n + ties + 1
