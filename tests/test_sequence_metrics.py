"""X metrics on hand-built rows: tracked sequences, stale syncs, duplicates and nulls."""

from __future__ import annotations

import datetime as dt

from leadpulse.operators import sequences as seq
from leadpulse.plans import reports as rep

from tests import builders

AS_OF = dt.date(2024, 10, 2)
STALE = dt.date(2024, 10, 1)
T = dt.datetime

# Made-up sequence definitions.
SEQS = [("s1", 411, AS_OF), ("s1", 411, AS_OF),   # duplicate key
        ("s2", 522, AS_OF), ("s3", 633, AS_OF),   # other account
        ("s4", 411, STALE), (None, 411, AS_OF)]   # stale, null key

# Made-up actions.
ACTS = [
    (1, 1, "s1", T(2024, 9, 29, 8), "SEND_TWITTER_DM", "SUCCESS", None, AS_OF),
    (2, 1, "s2", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "SUCCESS", None, AS_OF),      # same lead again
    (3, 2, "s2", T(2024, 10, 5, 23, 59, 59), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", AS_OF),
    (4, 3, "s1", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "FAILED", "REPLIED", AS_OF),  # reply only
    (5, 4, "s3", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", AS_OF),  # other account
    (6, 5, "s4", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", AS_OF),  # stale sequence
    (7, 6, "s1", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", STALE),  # stale action
    (8, 7, "s1", T(2024, 9, 28, 23, 59, 59), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", AS_OF),  # last week
    (9, None, "s1", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", AS_OF),
    (10, 8, None, T(2024, 9, 30, 8), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", AS_OF),
    (11, 9, "s2", T(2024, 9, 30, 8), "OTHER", "SUCCESS", "REPLIED", AS_OF),          # reply, any type
    (12, 10, "s2", T(2024, 9, 30, 8), "SEND_TWITTER_DM", "success", "replied", AS_OF),  # wrong case
]


def _reach(spark, acts, seqs):
    return seq.x_reach(builders.actions(spark, acts), builders.sequences(spark, seqs), AS_OF).first()


def test_tracked_reach(spark):
    r = _reach(spark, ACTS, SEQS)
    assert (r.unique_x_dms, r.x_responses) == (2, 3)


def test_no_actions_gives_zero_not_null(spark):
    r = _reach(spark, [ACTS[4]], SEQS)
    assert (r.unique_x_dms, r.x_responses) == (0, 0)


def test_repeated_rows_and_uuids_do_not_raise_counts(spark):
    r = _reach(spark, ACTS + ACTS, SEQS + SEQS)
    assert (r.unique_x_dms, r.x_responses) == (2, 3)


def test_semi_join_keeps_each_action_once(spark):
    kept = seq.semi_join_sequences(builders.actions(spark, ACTS), builders.sequences(spark, SEQS), AS_OF)
    assert sorted(r.action_id for r in kept.collect()) == [1, 2, 3, 4, 7, 8, 9, 11, 12]


def test_many_dates_equal_single_dates(spark):
    acts, seqs = builders.actions(spark, ACTS), builders.sequences(spark, SEQS)
    many = {r.as_of: (r.unique_x_dms, r.x_responses)
            for r in seq.x_reach_for_dates(acts, seqs, [AS_OF, STALE]).collect()}
    assert many[AS_OF] == (2, 3)
    assert many.get(STALE, (0, 0)) == tuple(seq.x_reach(acts, seqs, STALE).first())


def test_funnel_orders_reply_after_dm(spark):
    rows = [
        (1, 1, "s1", T(2024, 9, 1), "SEND_TWITTER_DM", "SUCCESS", None, AS_OF),
        (2, 1, "s1", T(2024, 9, 2), "CHECK_REPLY", "SKIPPED", "REPLIED", AS_OF),   # after the DM
        (3, 2, "s1", T(2024, 9, 5), "SEND_TWITTER_DM", "SUCCESS", None, AS_OF),
        (4, 2, "s1", T(2024, 9, 1), "CHECK_REPLY", "SKIPPED", "REPLIED", AS_OF),   # before the DM
    ]
    f = seq.sequence_reply_funnel(builders.actions(spark, rows),
                                  builders.sequences(spark, [("s1", 411, AS_OF), ("s9", 522, AS_OF)]),
                                  AS_OF)
    got = {r.uuid: (r.dm_leads, r.replied_leads, r.replied_after_dm) for r in f.collect()}
    assert got == {"s1": (2, 2, 1), "s9": (0, 0, 0)}


def test_report_combines_families_without_losing_the_date(spark):
    acts = builders.activities(spark, [(1, "2024-09-30 10:00:00", "emailsSent", "a", "Web3")])
    from leadpulse.sources.tables import type_activities

    report = rep.reports_for_dates(type_activities(acts), builders.actions(spark, ACTS),
                                   builders.sequences(spark, SEQS), [AS_OF]).first()
    assert report.as_of == AS_OF
    assert (report.emails_sent, report.new_leads, report.unique_x_dms, report.x_responses) == (1, 1, 2, 3)
