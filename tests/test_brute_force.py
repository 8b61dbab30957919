"""Both campaign plans against a plain-Python count on random small tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadpulse.plans.reports import (
    _dated,
    single_week_metrics,
    week_metrics_with_first_sends,
)
from leadpulse.operators.campaigns import first_send_by_lead
from leadpulse.sources.tables import type_activities

from tests import builders

WEEK = dt.date(2024, 10, 5)  # Saturday ending the week of 2024-10-02
TYPES = ["emailsSent", "emailsReplied", "linkedinSent", "linkedinInviteDone", "emailsOpened", None]
NAMES = ["Web3 A", "Q1 Web2", "web3 a", "Newsletter", None]
EMAILS = ["a@x.test", "A@x.test", "b@x.test", "b@x.test ", None]
# Times around the week edges, a midnight stamp, an ISO stamp, older history and junk.
TIMES = ["2024-09-28 23:59:59", "2024-09-29 00:00:00", "2024-09-30 09:30:00",
         "2024-10-02T08:00:00.000", "2024-10-05 23:59:59", "2024-10-06 00:00:00",
         "2023-12-01 10:00:00", "N/A", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(TIMES), st.sampled_from(TYPES), st.sampled_from(EMAILS),
              st.sampled_from(NAMES)),
    min_size=0, max_size=25)


def _parse(text):
    if text is None or text == "N/A":
        return None
    return dt.datetime.fromisoformat(text.replace("T", " "))


def brute_force(rows):
    """The week's metrics counted row by row, straight from their definition."""
    parsed = [(_parse(t), k, e, n) for t, k, e, n in rows]
    first = {}
    for ts, kind, email, _ in parsed:
        if kind == "emailsSent" and email is not None and ts is not None:
            first[email] = min(first.get(email, ts), ts)
    start, end = dt.datetime(2024, 9, 29), dt.datetime(2024, 10, 6)
    scoped = [(ts, k, e) for ts, k, e, n in parsed
              if ts is not None and n is not None and ("Web3" in n or "Web2" in n) and start <= ts < end]
    if not scoped:
        return (None,) * 5
    def count(kind):
        return sum(1 for _, k, _ in scoped if k == kind)

    leads = {e for ts, k, e in scoped if k == "emailsSent" and e is not None and first.get(e) == ts}
    return (count("emailsSent"), count("emailsReplied"), count("linkedinSent"),
            count("linkedinInviteDone"), len(leads))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_both_plans_equal_brute_force(spark, rows):
    numbered = [(i + 1, *r) for i, r in enumerate(rows)]
    acts = type_activities(builders.activities(spark, numbered))
    want = brute_force(rows)
    single = _dated(single_week_metrics(acts, WEEK), [dt.date(2024, 10, 2)], WEEK).first()
    joined = _dated(week_metrics_with_first_sends(acts, WEEK, first_send_by_lead(acts)),
                    [dt.date(2024, 10, 2)], WEEK).first()
    assert tuple(single[2:]) == want
    assert tuple(joined[2:]) == want
    from leadpulse.plans.reports import campaign_metrics_for_dates

    weekly = {r.as_of: tuple(r[2:]) for r in
              campaign_metrics_for_dates(acts, [dt.date(2024, 10, 2), dt.date(2024, 9, 25)]).collect()}
    assert weekly[dt.date(2024, 10, 2)] == want


AS_OF = dt.date(2024, 10, 2)
SYNCS = [AS_OF, dt.date(2024, 10, 1), None]
SEQ_IDS = ["s1", "s2", "s3", None]
action_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(SEQ_IDS),
              st.sampled_from([dt.datetime(2024, 9, 28, 23), dt.datetime(2024, 9, 29, 0),
                               dt.datetime(2024, 10, 5, 23, 59), dt.datetime(2024, 10, 6, 0)]),
              st.sampled_from(["SEND_TWITTER_DM", "CHECK_REPLY"]),
              st.sampled_from(["SUCCESS", "success", "FAILED"]),
              st.sampled_from(["REPLIED", "replied", None]),
              st.sampled_from(SYNCS)),
    max_size=25)
sequence_strategy = st.lists(
    st.tuples(st.sampled_from(SEQ_IDS), st.sampled_from([411, 522, 633]), st.sampled_from(SYNCS[:2])),
    max_size=6)


def brute_force_reach(actions, sequences):
    tracked = {u for u, a, d in sequences if u is not None and a in (411, 522) and d == AS_OF}
    dms, replies = set(), set()
    for lead, seq_id, created, kind, status, trigger, sync in actions:
        in_week = dt.datetime(2024, 9, 29) <= created < dt.datetime(2024, 10, 6)
        if lead is None or seq_id not in tracked or sync != AS_OF or not in_week:
            continue
        if kind == "SEND_TWITTER_DM" and status == "SUCCESS":
            dms.add(lead)
        if trigger == "REPLIED":
            replies.add(lead)
    return len(dms), len(replies)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(actions=action_strategy, sequences=sequence_strategy)
def test_x_reach_equals_brute_force(spark, actions, sequences):
    from leadpulse.operators.sequences import x_reach, x_reach_for_dates

    acts = builders.actions(spark, [(i + 1, *a) for i, a in enumerate(actions)])
    seqs = builders.sequences(spark, sequences)
    want = brute_force_reach(actions, sequences)
    assert tuple(x_reach(acts, seqs, AS_OF).first()) == want
    many = {r.as_of: (r.unique_x_dms, r.x_responses)
            for r in x_reach_for_dates(acts, seqs, [AS_OF, dt.date(2024, 10, 1)]).collect()}
    assert many.get(AS_OF, (0, 0)) == want
