"""Campaign metrics on hand-built rows: week edges, ties, nulls, case and empty weeks."""

from __future__ import annotations

import datetime as dt

from leadpulse.operators import campaigns as camp
from leadpulse.operators import filters as flt
from leadpulse.plans import reports as rep
from leadpulse.sources.tables import type_activities

from tests import builders

AS_OF = dt.date(2024, 10, 2)  # a Wednesday; the week is 2024-09-29 .. 2024-10-05

# Made-up activity rows; each line names what it exercises.
ROWS = [
    (1, "2024-09-29 00:00:00", "emailsSent", "a@x.test", "Web3 A"),        # first instant of the week, new lead
    (2, "2024-09-30 09:30:00", "emailsSent", "b@x.test", "Q1 Web2"),       # new lead
    (3, "2024-09-30 09:30:00", "emailsSent", "b@x.test", "Web3 A"),        # tie with row 2: one lead
    (4, "2023-12-01 10:00:00", "emailsSent", "c@x.test", "Newsletter"),    # earlier first send elsewhere
    (5, "2024-09-30 10:00:00", "emailsSent", "c@x.test", "Web3 A"),        # a send, not new
    (6, "2024-09-30 11:00:00", "emailsSent", None, "Web3 A"),              # a send, never a lead
    (7, "2024-09-30 12:00:00", "emailsSent", "d@x.test", "web3 a"),        # wrong case: out of scope
    (8, "2024-09-30 12:00:00", "emailsSent", "e@x.test", None),            # null campaign: out of scope
    (9, "2024-10-05 23:59:59", "emailsReplied", "a@x.test", "Web3 A"),     # after as_of, same week
    (10, "2024-10-06 00:00:00", "emailsReplied", "b@x.test", "Web3 A"),    # next week
    (11, "2024-09-28 23:59:59", "emailsSent", "f@x.test", "Web3 A"),       # previous week
    (12, "2024-10-01 00:00:00", "linkedinSent", "g@x.test", "Web2 Web3"),  # both patterns: counts once
    (13, "2024-10-01 08:00:00", "linkedinSent", "g@x.test", "Web3 A"),
    (14, "2024-10-02T08:00:00.000", "linkedinInviteDone", "g@x.test", "Web3 A"),
    (15, "N/A", "emailsSent", "i@x.test", "Web3 A"),                       # junk time: nowhere
    (16, "2024-09-30 13:00:00", None, "j@x.test", "Web3 A"),               # null type: in week, no count
    (17, "2024-09-30 14:00:00", "emailsSent", "A@x.test", "Web3 A"),       # case variant: its own lead
    (18, "2024-09-30 14:00:00", "emailsSent", "A@x.test", "Web3 A"),       # repeated row
]


def _metrics(spark, rows, literal=False):
    acts = type_activities(builders.activities(spark, rows))
    return rep.campaign_metrics_for_dates(acts, [AS_OF], midnight_only=literal).first()


def test_calendar_week_counts(spark):
    m = _metrics(spark, ROWS)
    assert (m.emails_sent, m.replies, m.li_requests_sent, m.li_messages_sent) == (7, 1, 2, 1)
    assert m.new_leads == 3  # a, b and A; c was first mailed by another campaign


def test_literal_week_counts_only_midnight_rows(spark):
    m = _metrics(spark, ROWS, literal=True)
    assert (m.emails_sent, m.replies, m.li_requests_sent, m.li_messages_sent, m.new_leads) == (1, 0, 1, 0, 1)


def test_empty_week_is_null_and_type_less_week_is_zero(spark):
    assert tuple(_metrics(spark, [ROWS[15]])[2:]) == (0, 0, 0, 0, 0)
    assert tuple(_metrics(spark, [ROWS[9]])[2:]) == (None, None, None, None, None)
    assert tuple(_metrics(spark, [ROWS[1]], literal=True)[2:]) == (None, None, None, None, None)


def test_first_sends_use_all_history_and_exact_addresses(spark):
    acts = type_activities(builders.activities(spark, ROWS))
    firsts = {r.email: r.first_sent_at for r in camp.first_send_by_lead(acts).collect()}
    assert firsts["c@x.test"] == dt.datetime(2023, 12, 1, 10)
    assert "A@x.test" in firsts and "a@x.test" in firsts
    assert None not in firsts and "i@x.test" not in firsts


def test_join_first_send_never_multiplies_rows(spark):
    acts = type_activities(builders.activities(spark, ROWS))
    assert camp.join_first_send(acts).count() == len(ROWS)


def test_lookback_is_utc_with_no_upper_bound(spark):
    rows = [(1, "2024-09-24 17:00:00", "emailsSent", "a", "Web3"),   # 2024-09-25 00:00 UTC: passes
            (2, "2024-09-24 16:59:59", "emailsSent", "a", "Web3"),   # one second before: fails
            (3, "2025-01-01 00:00:00", "emailsSent", "a", "Web3"),   # far after: passes
            (4, None, "emailsSent", "a", "Web3")]
    kept = flt.filter_lookback(builders.activities(spark, rows), AS_OF)
    assert sorted(r.activity_id for r in kept.collect()) == [1, 3]


def test_duplicating_rows_keeps_new_leads(spark):
    once = _metrics(spark, ROWS)
    twice = _metrics(spark, ROWS + ROWS)
    assert twice.new_leads == once.new_leads
    assert twice.emails_sent == 2 * once.emails_sent
