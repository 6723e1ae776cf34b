"""Physical plans: no Python in the hot path, no unbounded pair joins, pushed-down scans."""

import pytest

from visitlens.plans import analysis, models, recommend

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    analysis.clean_sessions, analysis.session_exits, analysis.item_visits_by_category,
    models.item_similarity, recommend.recommend_by_attributes, recommend.recommend_hybrid,
])
def test_no_python_or_pair_joins(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for word in BANNED:
        assert word not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(analysis.session_count(spark, f"{data_root}/sf0.001"))
    assert "referrer" not in plan and "device" not in plan
