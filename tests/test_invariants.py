"""Invariants over the given tables: report consistency, modes and approximations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadpulse import jobs
from leadpulse.functions.time import week_ending
from leadpulse.plans import reports as rep
from leadpulse.sources.tables import Tables

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_fused_report_equals_separate_metrics(spark, tables_dir):
    t = Tables(spark, tables_dir)
    as_of = jobs.latest_sync_date(spark, tables_dir)
    fused = rep.reports_for_dates(t.activities(), t.actions(), t.sequences(), [as_of]).first()
    separate = [jobs.total_emails_sent(spark, tables_dir).first()[0],
                jobs.total_replies(spark, tables_dir).first()[0],
                jobs.total_unique_leads(spark, tables_dir).first()[0],
                jobs.total_li_requests_sent(spark, tables_dir).first()[0],
                jobs.total_li_messages_sent(spark, tables_dir).first()[0],
                jobs.total_unique_x_dms(spark, tables_dir).first()[0],
                jobs.total_x_responses(spark, tables_dir).first()[0]]
    assert list(fused[1:]) == separate
    weekly = [jobs.weekly_emails_sent(spark, tables_dir).first()[0],
              jobs.weekly_replies(spark, tables_dir).first()[0],
              jobs.weekly_new_leads(spark, tables_dir).first()[0]]
    assert weekly == separate[:3]


def test_weekly_series_row_for_the_report_week_equals_the_report(spark, tables_dir):
    t = Tables(spark, tables_dir)
    as_of = jobs.latest_sync_date(spark, tables_dir)
    fused = rep.reports_for_dates(t.activities(), t.actions(), t.sequences(), [as_of]).first()
    x = jobs.x_weekly_series(spark, tables_dir).filter(
        F.col("week_ending") == F.lit(rep.week_ending_of(as_of))).collect()
    got = (x[0].unique_x_dms, x[0].x_responses) if x else (0, 0)
    assert got == (fused.unique_x_dms, fused.x_responses)


def test_backfill_dates_equal_single_reports(spark, tables_dir):
    t = Tables(spark, tables_dir)
    days = ["2024-09-28", "2024-09-29", "2024-10-02"]
    many = {r.as_of: tuple(r) for r in
            rep.reports_for_dates(t.activities(), t.actions(), t.sequences(), days).collect()}
    for d in days:
        one = rep.reports_for_dates(t.activities(), t.actions(), t.sequences(), [d]).first()
        assert many[one.as_of] == tuple(one)
