"""Physical plans: no Python evaluation, no cartesian products, pruned scans and shared window exchanges."""

import pytest

from vitalframe.plans import checkups, insights, journeys, panel, records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [records.ingest_daily_records, records.record_stats, checkups.risk_distribution,
                                 checkups.member_roster, panel.lag_features, panel.transition_matrix,
                                 panel.correlation_matrix, insights.event_deltas, insights.welch_effects])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(checkups.risk_trend(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "checkups" in line]
    assert scans and all("memo" not in s and "hemoglobin" not in s for s in scans)


def test_lag_and_rolling_share_one_exchange(spark, sf001):
    plan = _plan(panel.rolling_features(spark, sf001))
    assert plan.count("Exchange hashpartitioning(person_id") == 1


def test_latest_rows_are_limited_before_the_shuffle(spark, sf001):
    plan = _plan(checkups.latest_checkup(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_active_filter_reaches_the_users_scan(spark, sf001):
    plan = _plan(checkups.risk_distribution(spark, sf001))
    assert "EqualTo(status,active)" in plan


def test_days_before_a_checkup_are_not_unfolded(spark, sf001):
    """Rows for each of thirty days would be sent to every task as if they were as small as the checkups."""
    assert "Generate" not in _plan(journeys.home_clinic_pressure(spark, sf001))
