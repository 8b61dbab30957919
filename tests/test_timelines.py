"""Days between emails, days until replies and leads of any span. All hand-made rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from leadpulse import jobs
from leadpulse.jobs_sql import UNIQUE_LEADS_BY_SPAN
from leadpulse.plans import timelines
from leadpulse.session import job_dir
from leadpulse.sources.tables import type_activities
from tests.builders import UTC, activities
from tests.conftest import data_root, duckdb_rows

AS_OF = dt.date(2024, 10, 2)


def test_contact_gaps_equal_a_loop_over_sorted_sends(spark):
    rng, rows = random.Random(4), []
    for number in range(600):
        # One address gets half of all emails, several a day.
        email = rng.choice(["hot@x.example"] * 20 + [f"{n}@x.example" for n in range(20)] + [None])
        at = dt.datetime(2024, 8, 1) + dt.timedelta(hours=rng.randint(0, 24 * 80))
        rows += [(number, str(at), rng.choice(["emailsSent"] * 3 + ["emailsOpened"]), email, "any")] * rng.choice([1, 1, 2])
    found = {row.email: tuple(row)[1:] for row in
             timelines.lead_contact_gaps(type_activities(activities(spark, rows)), AS_OF).collect()}
    days: dict[str, list[dt.date]] = {}
    for _, at, kind, email, _ in sorted(set(rows), key=lambda row: row[1]):
        day = dt.date.fromisoformat(at[:10])
        if email and kind == "emailsSent" and day <= AS_OF:
            days.setdefault(email, []).append(day)
    expected = {}
    for email, own in days.items():
        gaps = [(b - a).days for a, b in zip(own, own[1:])]
        expected[email] = (len(own), *((min(gaps), float(statistics.median(gaps)), max(gaps)) if gaps else (None,) * 3), (AS_OF - own[-1]).days)
    assert found == expected


def test_reply_survival_of_a_table_worked_out_by_hand(spark):
    rows, number = [], 0
    # Leads first mailed on 20 September, replying after 1, 1, 3 and 6 days; one mailed on the 28th is open after 4.
    for lead, sent, reply in [("a", 20, 21), ("b", 20, 21), ("c", 20, 23), ("d", 20, 26), ("e", 28, None)]:
        rows.append((number := number + 1, f"2024-09-{sent} 09:00:00", "emailsSent", lead, "n", "one"))
        if reply:
            rows.append((number := number + 1, f"2024-09-{reply} 08:00:00", "emailsReplied", lead, "n", "one"))
    rows += [(90, "2024-09-19 09:00:00", "emailsReplied", "e", "n", "one"),   # before the first email
             (91, "2024-10-03 09:00:00", "emailsReplied", "e", "n", "one"),   # after the last day
             (92, "2024-09-20 09:00:00", "emailsReplied", "z", "n", "one"),   # never mailed
             (93, "2024-09-20 09:00:00", "emailsSent", "a", "n", "two"), rows[0]]
    found = timelines.reply_survival(type_activities(activities(spark, rows)), AS_OF).orderBy("days").collect()
    assert [tuple(row)[:4] for row in found] == [("one", 1, 2, 5), ("one", 3, 1, 3), ("one", 6, 1, 1)]
    assert [row.open_share for row in found] == pytest.approx([3 / 5, 2 / 5, 0])


def test_unique_leads_are_close_in_every_span(spark):
    folder = f"{data_root()}/sf0.01"
    rows = jobs.unique_leads_any_span(spark, folder, state_dir=job_dir(spark, "tests", "daily_leads", unique=True)).collect()
    exact = {(first, last): leads for first, last, leads in duckdb_rows(folder, UNIQUE_LEADS_BY_SPAN)[1]}
    assert len(rows) == 465 and {(row.first_day, row.last_day) for row in rows} == set(exact) and max(exact.values()) > 100
    for row in rows:
        leads = exact[row.first_day, row.last_day]
        assert abs(row.unique_leads - leads) <= 0.05 * leads


def test_late_rows_correct_the_summary_of_their_own_day(spark):
    root = job_dir(spark, "tests", "any_span", unique=True)
    sent = lambda number, day, email, hour, name="Web3 a": (
        number, f"2024-09-{day:02} 09:00:00", "emailsSent", email, name, "c", dt.datetime(2024, 10, 1, hour, tzinfo=UTC))
    land = lambda *rows: activities(spark, rows).write.mode("append").parquet(f"{root}/campaign_activities.parquet")
    spans = [("2024-09-01", "2024-09-01"), ("2024-09-01", "2024-09-03"), ("2024-09-04", "2024-09-09")]

    def counts():
        found = jobs.unique_leads_any_span(spark, root, spans).collect()
        return [round(row.unique_leads) for row in sorted(found, key=lambda row: (row.first_day, row.last_day))]

    land(sent(1, 1, "a", 1), sent(2, 2, "a", 1), sent(3, 3, "b", 1), sent(4, 1, "c", 1, "other"), sent(5, 1, None, 1))
    assert counts() == [1, 2, 0] == counts()
    land(sent(1, 1, "a", 2), sent(6, 1, "d", 3))
    assert counts() == [2, 3, 0]
