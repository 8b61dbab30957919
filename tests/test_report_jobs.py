"""Report jobs: alert text, the Monday weekly report, reruns and the streaming report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadpulse import jobs
from leadpulse.plans import reports as rep
from leadpulse.session import job_dir
from leadpulse.sources.tables import Tables
from leadpulse.streaming import jobs as streams


def test_message_text_prints_null_as_none(spark):
    report = spark.createDataFrame(
        [(dt.date(2024, 10, 2), None, 0, None, 3, 4, 5, 0)],
        "as_of date, emails_sent bigint, replies bigint, new_leads bigint, li_requests_sent bigint, "
        "li_messages_sent bigint, unique_x_dms bigint, x_responses bigint")
    msgs = {r.report_kind: r.message for r in rep.report_messages(report).collect()}
    assert msgs["daily"] == (
        "Daily Data Usage Monitoring Alert\n\nMetrics:\n\nEmail campaigns:\n"
        "- Total Emails Sent: None\n- Total Replies: 0\n- Total Unique Leads: None\n"
        "- Total LI Requests Sent: 3\n- Total LI Messages Sent: 4\n\nX:\n"
        "- Total Unique X DMs: 5\n- Total X Responses: 0")
    assert msgs["weekly"].startswith("Weekly Data Usage Monitoring Alert\n\nMetrics:\n\nEmail campaigns:\n"
                                     "- Weekly Emails Sent: None\n- Weekly New Leads: None\n- Weekly Replies: 0\n")
    assert msgs["weekly"].endswith("\n\nX:\n- Weekly Unique X DMs: 5\n- Weekly X Responses: 0")


def test_weekly_report_equals_daily_report(spark, small_dir):
    root = job_dir(spark, "tests", "weekly", unique=True)
    daily = jobs.daily_report(spark, small_dir, "2024-10-02", f"{root}/d").first()
    weekly = jobs.weekly_report(spark, small_dir, "2024-10-02", f"{root}/w").first()
    assert (weekly.weekly_emails_sent, weekly.weekly_new_leads, weekly.weekly_replies) == (
        daily.total_emails_sent, daily.total_unique_leads, daily.total_replies)
    assert (weekly.weekly_unique_x_dms, weekly.weekly_x_responses) == (
        daily.total_unique_x_dms, daily.total_x_responses)


def test_report_with_maintained_first_sends_equals_full_history(spark, odd_dir):
    root = job_dir(spark, "tests", "maintained", unique=True)
    full = jobs.daily_report(spark, odd_dir, None, f"{root}/a").first()
    kept = jobs.daily_report(spark, odd_dir, None, f"{root}/b", first_sends_dir=f"{root}/firsts").first()
    assert tuple(full) == tuple(kept)


def test_streaming_daily_report_survives_a_restart(spark, odd_dir):
    root = job_dir(spark, "tests", "stream_report", unique=True)
    t = Tables(spark, odd_dir)
    raw, actions = t.raw_activities(), t.actions()
    cut = F.lit("2024-09-20").cast("timestamp")
    raw.filter(F.col("ingested_at") < cut).coalesce(1).write.parquet(f"{root}/acts")
    actions.coalesce(1).write.parquet(f"{root}/actions")
    as_of = jobs.latest_sync_date(spark, odd_dir)
    streams.daily_report_stream(spark, f"{root}/acts", f"{root}/actions", t.sequences(), as_of, f"{root}/w")
    raw.filter(F.col("ingested_at") >= cut).coalesce(1).write.mode("append").parquet(f"{root}/acts")
    got = streams.daily_report_stream(spark, f"{root}/acts", f"{root}/actions", t.sequences(), as_of,
                                      f"{root}/w").first()
    want = rep.as_daily(rep.reports_for_dates(t.activities(), actions, t.sequences(), [as_of])).first()
    assert tuple(got) == tuple(want)
