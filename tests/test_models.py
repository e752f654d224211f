"""Fitted models: planted effects are found, baselines are beaten, and saved models score identically."""

import math
import os
import tempfile


def test_importances_come_from_the_comparison_made_before(spark, sf001, monkeypatch):
    from vitalframe.plans import models as jobs
    presets = {"tree": {"kind": "tree", "maxDepth": 3}, "boosted": {"kind": "gbt", "maxIter": 20, "stepSize": 0.1, "maxDepth": 3}}
    compared = jobs.compare_models(spark, sf001, seed=7, presets=presets).collect()
    assert all(r["auc"] > 0.5 for r in compared)
    monkeypatch.setattr(jobs, "compare_families", None)  # no second comparison
    found = jobs.feature_importance(spark, sf001, seed=7, presets=presets).collect()
    assert abs(sum(r["pct"] for r in found if r["kind"] == "family") - 100) < 1
    assert [r["rank"] for r in found if r["kind"] == "feature"] == list(range(1, 26))
