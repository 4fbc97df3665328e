"""Physical plans: no cross products or nested-loop joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from tessera.plans import elections, payroll, playlists, transit

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = {
    "payroll_cap_savings": payroll.run_payroll_cap_savings,
    "overtime_staffing": payroll.run_overtime_staffing,
    "cooccurring_by_id": playlists.run_cooccurring_by_id,
    "same_key_tempo": playlists.run_same_key_tempo,
    "similar_loudness": playlists.run_similar_loudness,
    "similar_features": playlists.run_similar_features,
    "popularity_vs_plays": playlists.run_popularity_vs_plays,
    "efficiency_awards": transit.run_efficiency_awards,
    "share_swing": elections.run_share_swing,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pairs_and_no_python_rows(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert not [b for b in BANNED if b in plan], plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(payroll.run_top_overtime_person(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scans)
    assert "ot_hours" in text and "base_salary" not in text and "total_other_pay" not in text
