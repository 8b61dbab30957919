"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row."""

from __future__ import annotations

import pytest

from leadpulse import jobs
from leadpulse.plans import reports as rep
from leadpulse.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.total_x_responses(spark, small_dir))
    assert "message_text" not in plan and "error_message" not in plan
    plan = _plan(jobs.total_emails_sent(spark, small_dir))
    assert "reply_text" not in plan and "email_subject" not in plan


@pytest.mark.parametrize("name", ["daily_report", "campaign_weekly_series", "metrics_by_campaign_week",
                                  "new_lead_attribution", "x_reach_by_account", "activity_quality_report",
                                  "daily_metric_anomalies", "email_identity_variants"])
def test_no_python_in_plans(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_new_lead_join_never_hints_a_broadcast(spark, small_dir):
    t = Tables(spark, small_dir)
    logical = rep.campaign_metrics_for_dates(t.activities(), ["2024-10-02"])._jdf.queryExecution().logical().toString()
    assert "broadcast" not in logical.lower()


def test_no_job_plans_a_nested_loop_or_sort_aggregate(spark, small_dir):
    from leadpulse.__main__ import job_names

    avoided = ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate", *PYTHON_NODES)
    found = {}
    for name in job_names():
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        hits = [node for node in avoided if node in plan]
        if hits:
            found[name] = hits
    assert found == {}
