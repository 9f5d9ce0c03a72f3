"""Scoring, hysteresis and drift plans run without Python evaluation; scans prune columns and drops."""

from __future__ import annotations

from digiscore.functions.scoring import with_score
from digiscore.operators.features import build_features
from digiscore.plans import segment_reports
from digiscore.sources.raw import RawDrops

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_is_jvm_only(spark, sf001):
    plan = _plan(with_score(build_features(RawDrops(spark, sf001), "2025-09-28")))
    assert not any(p in plan for p in PYTHON_NODES)
    assert "PushedFilters" in plan and "ingest_date" in plan


def test_drift_and_hysteresis_plans_are_jvm_only(spark, sf001):
    for df in (segment_reports.psi_day(spark, sf001), segment_reports.banded_segment_history(spark, sf001)):
        assert not any(p in _plan(df) for p in PYTHON_NODES)


def _first_exchange_inputs(plan: str) -> list[str]:
    """The operator right below each hash exchange in a plan's text."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i + 1 < len(lines):
            out.append(lines[i + 1])
    return out


def test_raw_activity_is_reduced_before_any_shuffle(spark, sf001):
    from digiscore.operators.features import build_feature_history

    for df in (
        build_features(RawDrops(spark, sf001), "2025-09-28"),
        build_feature_history(RawDrops(spark, sf001), ["2025-09-27", "2025-09-28"]),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # Every exchange that reads scanned rows is fed by a map-side (partial) aggregation, so a
        # customer holding a large share of the events reaches the shuffle as one row per task.
        for below in _first_exchange_inputs(plan):
            assert "Scan" not in below and "FileScan" not in below
        assert "partial_" in plan
