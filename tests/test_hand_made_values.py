"""Jobs over one small hand-made folder, with results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from leadpulse import jobs
from leadpulse.session import job_dir
from leadpulse.sources import schemas
from tests.builders import UTC, actions, activities, sequences

SYNC = dt.date(2024, 10, 2)


@pytest.fixture(scope="module")
def folder(spark):
    root = job_dir(spark, "tests", "hand_made", unique=True)
    day = lambda month, number, hour=12: dt.datetime(2024, month, number, hour, tzinfo=UTC)
    first = (1, "2024-09-30 09:00:00", "emailsSent", "a@x.example", "Web3 A", "c1", day(9, 30, 20))
    activities(spark, [
        first, first,
        (3, "2024-09-30 09:00:00", "emailsSent", "a@x.example", "Web2 B", "c2", day(9, 30, 20)),
        (4, "2024-10-01 10:00:00", "emailsReplied", "a@x.example", "Web3 A", "c1", day(10, 1, 20)),
        # Lands after its week closed, on Sunday 29 September at 07:00 UTC.
        (5, "2024-09-27 08:00:00", "emailsSent", "b@x.example", "Web3 A", "c1", day(9, 29, 8)),
        (6, "2024-09-20 08:00:00", "emailsSent", "c@x.example", "other", "c3", day(9, 20, 20)),
        (7, "2024-10-01 11:00:00", "linkedinSent", None, "Web3 A", "c1", day(10, 1, 20)),
        (8, "junk", "emailsSent", "d@x.example", "Web3 A", "c1", day(10, 1, 20)),
        # The clocks go back on Sunday 3 November: this week closes at 07:00 UTC, the next at 08:00.
        (9, "2024-11-02 23:00:00", "emailsSent", "e@x.example", "Web3 A", "c1", day(11, 3, 7)),
        (10, "2024-11-09 23:00:00", "emailsSent", "f@x.example", "Web3 A", "c1", day(11, 10, 8)),
    ]).write.parquet(f"{root}/campaign_activities.parquet")
    acted = dt.datetime(2024, 10, 1, 9)
    actions(spark, [
        (1, 70, "s", acted, "SEND_TWITTER_DM", "SUCCESS", None, SYNC),
        (2, 70, "s", acted, "CHECK_REPLY", "SKIPPED", "REPLIED", SYNC),
        (3, 71, "t", acted, "SEND_TWITTER_DM", "FAILED", None, SYNC),
        (4, 71, None, acted, "SEND_TWITTER_DM", "SUCCESS", None, SYNC),
        (5, None, "gone", acted, "WAIT", "SUCCESS", None, dt.date(2024, 10, 1)),
    ]).write.parquet(f"{root}/sequence_actions.parquet")
    # One sequence is run by two tracked accounts.
    sequences(spark, [("s", 411, SYNC), ("s", 522, SYNC), ("t", 633, SYNC), ("s", 411, dt.date(2024, 10, 1))]
              ).write.parquet(f"{root}/outreach_sequences.parquet")
    spark.createDataFrame([("c1", "Web3 A", "running", dt.datetime(2024, 1, 1), "s@x.example", 1),
                           ("c2", "Web2 C", "ended", dt.datetime(2024, 1, 1), "s@x.example", 5)],
                          schemas.CAMPAIGNS).write.parquet(f"{root}/campaigns.parquet")
    return root


D = dt.date
A, B, C, E, F = (f"{letter}@x.example" for letter in "abcef")
WEEKS = {9: D(2024, 9, 28), 10: D(2024, 10, 5), 11: D(2024, 11, 2), 12: D(2024, 11, 9)}
EXPECTED = {
    "case_flags": [(1, 1, 0, 0, 0, A), (1, 1, 0, 0, 0, A), (3, 1, 0, 0, 0, A), (4, 0, 1, 0, 0, None), (5, 1, 0, 0, 0, B),
                   (6, 1, 0, 0, 0, C), (7, 0, 0, 1, 0, None), (8, 1, 0, 0, 0, None), (9, 1, 0, 0, 0, E), (10, 1, 0, 0, 0, F)],
    "activity_by_week": [(WEEKS[9], 1, 0, 0, 0), (WEEKS[10], 3, 1, 1, 0), (WEEKS[11], 1, 0, 0, 0), (WEEKS[12], 1, 0, 0, 0)],
    "new_leads_by_week": [(week, 1) for week in WEEKS.values()],
    "current_week_total": [(5,)],
    "distinct_leads": [(2,)],
    "daily_activity_counts": [
        (D(2024, 9, 20), "emailsSent", 1, 1), (D(2024, 9, 27), "emailsSent", 1, 1), (D(2024, 9, 30), "emailsSent", 3, 1),
        (D(2024, 10, 1), "emailsReplied", 1, 1), (D(2024, 10, 1), "linkedinSent", 1, 0),
        (D(2024, 11, 2), "emailsSent", 1, 1), (D(2024, 11, 9), "emailsSent", 1, 1)],
    "metrics_by_campaign_week": [
        ("c1", WEEKS[9], "Web3 A", "running", 1, 0, 0, 0, 1), ("c1", WEEKS[10], "Web3 A", "running", 2, 1, 1, 0, 1),
        ("c1", WEEKS[11], "Web3 A", "running", 1, 0, 0, 0, 1), ("c1", WEEKS[12], "Web3 A", "running", 1, 0, 0, 0, 1),
        ("c2", WEEKS[10], "Web2 C", "ended", 1, 0, 0, 0, 1), ("c3", D(2024, 9, 21), None, None, 1, 0, 0, 0, 1)],
    "new_lead_attribution": [
        (A, dt.datetime(2024, 9, 30, 9), 2, "c1", True), (B, dt.datetime(2024, 9, 27, 8), 1, "c1", True),
        (C, dt.datetime(2024, 9, 20, 8), 1, "c3", False), (E, dt.datetime(2024, 11, 2, 23), 1, "c1", True),
        (F, dt.datetime(2024, 11, 9, 23), 1, "c1", True)],
    "late_arrivals_by_week": [(D(2024, 9, 21), 1, 0), (WEEKS[9], 1, 1), (WEEKS[10], 5, 0), (WEEKS[11], 1, 0), (WEEKS[12], 1, 0)],
    "metric_restatement": [(WEEKS[9], 0, 1, 1), (WEEKS[10], 3, 3, 0), (WEEKS[11], 1, 1, 0), (WEEKS[12], 1, 1, 0)],
    "duplicate_deliveries": [(1, 2)],
    "email_step_funnel": [("c1", 1, 5, 0, 0, 1, 0, 0), ("c2", 1, 1, 0, 0, 0, 0, 0), ("c3", 1, 1, 0, 0, 0, 0, 0)],
    "new_lead_reply_cohorts": [(WEEKS[9], None, 1), (WEEKS[10], 0, 1), (WEEKS[11], None, 1), (WEEKS[12], None, 1)],
    "lead_contact_gaps": [(A, 2, 0, 0.0, 0, 2), (B, 1, None, None, None, 5), (C, 1, None, None, None, 12)],
    "reply_survival": [("c1", 1, 1, 2, 0.5)],
    "stale_sequence_report": [("outreach_sequences", D(2024, 10, 1), 1, 1), ("outreach_sequences", SYNC, 3, 2),
                              ("sequence_actions", D(2024, 10, 1), 1, 1), ("sequence_actions", SYNC, 4, 4)],
    "unknown_sequence_actions": [(4, None, "null"), (5, "gone", "unknown")],
    "x_reach_by_account": [(411, WEEKS[10], 1, 1), (522, WEEKS[10], 1, 1)],
    "x_reach_by_sequence": [("s", 411, 1, 1)],
    "dm_failure_reasons": [(WEEKS[10], None, 1, 1)],
    "daily_limit_usage": [
        ("c1", D(2024, 9, 27), "Web3 A", "running", 1, 1, 1.0, False), ("c1", D(2024, 9, 30), "Web3 A", "running", 2, 1, 2.0, True),
        ("c1", D(2024, 11, 2), "Web3 A", "running", 1, 1, 1.0, False), ("c1", D(2024, 11, 9), "Web3 A", "running", 1, 1, 1.0, False),
        ("c2", D(2024, 9, 30), "Web2 C", "ended", 1, 5, 0.2, False), ("c3", D(2024, 9, 20), None, None, 1, None, None, False)],
    "campaign_name_history": [
        ("c1", "Web3 A", 8, dt.datetime(2024, 9, 27, 8), dt.datetime(2024, 11, 9, 23), True, True),
        ("c2", "Web2 B", 1, dt.datetime(2024, 9, 30, 9), dt.datetime(2024, 9, 30, 9), True, False),
        ("c3", "other", 1, dt.datetime(2024, 9, 20, 8), dt.datetime(2024, 9, 20, 8), False, False)],
    "add_weeks": [(1, D(2024, 9, 23)), (1, D(2024, 9, 23)), (3, D(2024, 9, 23)), (4, D(2024, 9, 24)), (5, D(2024, 9, 20)),
                  (6, D(2024, 9, 13)), (7, D(2024, 9, 24)), (8, None), (9, D(2024, 10, 26)), (10, D(2024, 11, 2))],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_the_values_worked_out_by_hand(spark, folder, name):
    rows = [tuple(row) for row in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED[name], key=str)


def test_dedup_leaves_one_of_equal_rows(spark, folder):
    assert sorted(row.activity_id for row in jobs.activities_dedup(spark, folder).collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10]


def test_sends_after_unsubscribe_follow_the_first_one_of_any_spelling(spark):
    root = job_dir(spark, "tests", "unsubscribed", unique=True)
    activities(spark, [
        (1, "2024-09-01 09:00:00", "emailsSent", "a@x.example", "n", "c1"),
        (2, "2024-09-02 09:00:00", "emailsUnsubscribed", "A@x.example ", "n", "c1"),
        (3, "2024-09-02 09:00:00", "emailsSent", "a@x.example", "n", "c1"),
        (4, "2024-09-03 09:00:00", "emailsSent", "a@x.example", "n", "c2"),
        (5, "2024-09-04 09:00:00", "emailsUnsubscribed", "a@x.example", "n", "c2"),
        (6, "2024-09-05 09:00:00", "emailsSent", "b@x.example", "n", "c2"),
    ]).write.parquet(f"{root}/campaign_activities.parquet")
    assert [tuple(row) for row in jobs.sends_after_unsubscribe(spark, root).collect()] == [
        (4, "a@x.example", "c2", dt.datetime(2024, 9, 3, 9), dt.datetime(2024, 9, 2, 9))]
