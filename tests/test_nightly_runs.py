"""What each scheduled run knew, worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadpulse.plans.nightly import nightly_runs
from leadpulse.sources.tables import type_activities
from tests.builders import UTC, actions, activities, sequences

MON, TUE = dt.date(2024, 9, 30), dt.date(2024, 10, 1)


def at(day: int, hour: int, minute: int, second: int = 0, month: int = 10) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute, second, tzinfo=UTC)


def runs_of(spark, rows, first=MON, last=TUE, **options):
    acts = actions(spark, [(1, 7, "s", dt.datetime(2024, 10, 1), "SEND_TWITTER_DM", "SUCCESS", None, TUE)])
    found = nightly_runs(type_activities(activities(spark, rows)), acts, sequences(spark, [("s", 411, TUE)]), first, last, **options)
    text = F.date_format(F.col("run_at"), "dd HH:mm")
    return {row[0]: tuple(row)[1:] for row in found.select(
        text, "emails_sent", "replies", "new_leads", "li_requests_sent", "unique_x_dms").collect()}


def test_rows_count_from_the_first_run_after_their_arrival(spark):
    sent = "2024-09-30 01:00:00"
    rows = [(1, sent, "emailsSent", "a@x.example", "Web3", "c", at(30, 0, 5, month=9)),
            (2, sent, "emailsReplied", "a@x.example", "Web3", "c", at(30, 0, 5, 1, month=9)),
            (3, sent, "linkedinSent", None, "Web2", "c", at(30, 0, 55, 1, month=9)),
            (4, sent, "emailsSent", "b@x.example", "Web3", "c", at(1, 0, 55)),
            (5, sent, "emailsSent", "c@x.example", "Web3", "c", at(1, 0, 55, 1)),
            (6, sent, "emailsSent", "d@x.example", "web3", "c", at(1, 0, 0, month=1)),
            (7, "N/A", "emailsSent", "e@x.example", "Web3", "c", at(1, 0, 0, month=1))]
    found = runs_of(spark, rows)
    assert len(found) == 24
    assert found["30 00:00"] == (None, None, None, None, 0)
    assert found["30 00:05"] == (1, 0, 1, 0, 0)
    assert found["30 00:10"] == found["30 00:55"] == (1, 1, 1, 0, 0)
    assert found["01 00:00"] == found["01 00:50"] == (1, 1, 1, 1, 1)
    assert found["01 00:55"] == (2, 1, 2, 1, 1)


def test_an_earlier_send_takes_a_lead_from_its_week(spark):
    early = at(1, 0, 0, month=9)
    rows = [(1, "2024-09-30 01:00:00", "emailsSent", "a@x.example", "Web3", "c", early),
            # An older send of another campaign lands before the third run, an even older one of ours before the fourth.
            (2, "2024-09-29 01:00:00", "emailsSent", "a@x.example", "other", "d", at(30, 0, 10, month=9)),
            (3, "2024-09-29 00:30:00", "emailsSent", "a@x.example", "Web2", "c", at(30, 0, 15, month=9)),
            # At the same time as the first send, but not ours; then a copy of ours.
            (4, "2024-09-30 02:00:00", "emailsSent", "b@x.example", "other", "d", early),
            (5, "2024-09-30 02:00:00", "emailsSent", "b@x.example", "Web3", "c", at(30, 0, 20, month=9)),
            # First mailed in the week before.
            (6, "2024-09-30 03:00:00", "emailsSent", "c@x.example", "Web3", "c", early),
            (7, "2024-09-28 03:00:00", "emailsSent", "c@x.example", "Web3", "c", at(30, 0, 25, month=9))]
    found = runs_of(spark, rows, last=MON)
    assert [found[f"30 00:{minute:02}"][2] for minute in (0, 5, 10, 15, 20, 25, 30)] == [2, 2, 1, 2, 3, 2, 2]


def test_other_schedules(spark):
    rows = [(1, "2024-09-30 01:00:00", "emailsSent", "a@x.example", "Web3", "c", at(30, 1, 0, month=9))]
    found = runs_of(spark, rows, runs=3, minutes=60)
    assert {run: values[0] for run, values in found.items()} == {
        "30 00:00": None, "30 01:00": 1, "30 02:00": 1, "01 00:00": 1, "01 01:00": 1, "01 02:00": 1}


def test_no_activities_at_all(spark):
    found = runs_of(spark, [])
    assert len(found) == 24 and found["01 00:55"] == (None, None, None, None, 1)
