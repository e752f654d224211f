"""Whole jobs against plain calculations over the same tables."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitalframe.operators import  maintain, records
from vitalframe.plans import maintenance
from vitalframe.plans import models as model_jobs
from vitalframe.plans import records as record_jobs
from vitalframe.sources.tables import read_panel, read_table


def test_submissions_are_written_by_outcome(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "records")
    records.write_checked(raw, f"{tmp_path}/out")
    records.write_checked(raw, f"{tmp_path}/out")  # a rerun replaces the rows
    accepted = records.read_checked(spark, f"{tmp_path}/out")
    assert sorted(map(str, accepted.collect())) == sorted(map(str, records.ingest(raw).collect()))
    rejected = records.read_checked(spark, f"{tmp_path}/out", "rejected")
    failed = records.validate_records(raw).filter("NOT valid").select("id", "user_id", "errors")
    assert sorted(map(str, rejected.collect())) == sorted(map(str, failed.collect()))
    records.write_checked(raw.limit(0), f"{tmp_path}/none")
    assert records.read_checked(spark, f"{tmp_path}/none").isEmpty()


def test_submissions_are_written_without_sorting(spark, sf001, tmp_path):
    """A sort would hold all rows of a task in memory."""
    tracker = spark._jsparkSession.sharedState().statusStore()
    records.write_checked(read_table(spark, sf001, "records"), f"{tmp_path}/out")
    last = tracker.executionsList().last()
    assert "WriteFiles" in last.physicalPlanDescription() and "Sort" not in last.physicalPlanDescription()


def test_weekly_report_on_a_day_with_records(spark, sf001):
    rows = record_jobs.accepted_records(spark, sf001).select("user_id", "date", "weight").collect()
    as_of = sorted(r["date"] for r in rows)[len(rows) // 2]
    weeks = defaultdict(lambda: ([], []))
    for r in rows:
        age = (as_of - r["date"]).days
        if 0 <= age < 14:
            weeks[r["user_id"]][age // 7].append(r["weight"])
    found = record_jobs.weekly_report(spark, sf001, as_of.isoformat()).collect()
    assert len(found) == read_table(spark, sf001, "users").count() and any(r["change"] for r in found)
    for r in found:
        this, last = [float(np.mean(w)) if w else None for w in weeks[r["user_id"]]]
        assert r["as_of"] == as_of
        assert r["this_week"] == pytest.approx(this, abs=0.0501) if this else r["this_week"] is None
        assert r["last_week"] == pytest.approx(last, abs=0.0501) if last else r["last_week"] is None
        if this and last:
            assert r["change"] == pytest.approx(r["this_week"] - r["last_week"], abs=1e-9)
        else:
            assert r["change"] is None


def test_backtest_learns_from_earlier_quarters_only(spark, sf001, tmp_path):
    panel = read_table(spark, sf001, "panel")
    last = panel.agg(F.max("quarter")).first()[0]
    panel.filter(F.col("quarter") <= last - 2).write.parquet(f"{tmp_path}/panel.parquet")
    whole = {r["quarter"]: r for r in model_jobs.walk_forward_backtest(spark, sf001, last - 4).collect()}
    part = {r["quarter"]: r for r in model_jobs.walk_forward_backtest(spark, str(tmp_path), last - 4).collect()}
    assert set(part) == {last - 4, last - 3} and set(part) < set(whole)
    for quarter, r in part.items():
        assert tuple(r) == pytest.approx(tuple(whole[quarter]), rel=1e-6)
        assert r["auc"] > 0.5 and r["calibration"] == pytest.approx(r["mean_prob"] / r["pos_rate"])


def test_cohort_tables_match_the_panel(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.001")
    panel = read_panel(spark, base).collect()
    persons = sorted({r["person_id"] for r in panel})
    first = {}
    for r in sorted(panel, key=lambda r: r["quarter"]):
        first.setdefault(r["person_id"], r)
    members = {r["username"]: r for r in maintenance.load_cohort_members(spark, base).collect()}
    assert len(members) == len(persons) + 1 == len({r["id"] for r in members.values()})
    assert members["admin"]["role"] == "superadmin" and members["admin"]["person_id"] is None
    for rank, person in enumerate(persons, 1):
        r, seen = members[f"patient{rank:04d}"], first[person]
        assert (r["person_id"], r["age"], r["sex"], r["smoker"]) == (person, int(seen["age"]), seen["sex"], seen["smoker"])
    own = {r["person_id"]: r["id"] for r in members.values()}
    checkups = sorted(maintenance.load_cohort_checkups(spark, base).collect(), key=lambda r: r["id"])
    assert [(r["person_id"], r["quarter"]) for r in checkups] == sorted((r["person_id"], r["quarter"]) for r in panel)
    for r in checkups:
        assert r["user_id"] == own[r["person_id"]]
        assert r["date"] == dt.date(2021, 1, 15) + dt.timedelta(91 * r["quarter"])

    def rounded(r, column, digits):
        return None if r[column] is None else round(r[column], digits)

    for column, digits in (("bmi", 1), ("creatinine", 2), ("systolic", 0), ("ggt", 0)):
        assert sorted(str((r["person_id"], r["quarter"], rounded(r, column, digits))) for r in checkups if r[column] is not None
                      ) == sorted(str((r["person_id"], r["quarter"], type(getattr(checkups[0], column) or 0.0)(
                          rounded(r, column, digits)))) for r in panel if r[column] is not None)
    some = maintain.load_cohort_members(read_panel(spark, base), 3)
    assert some.count() == 4 and sorted(some.collect()) == sorted(maintain.load_cohort_members(read_panel(spark, base), 3).collect())
