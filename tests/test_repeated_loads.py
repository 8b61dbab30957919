"""Tables that grow between runs: no row is lost and nothing stays stale. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from leadpulse import jobs
from leadpulse.session import job_dir
from leadpulse.streaming import jobs as streams
from tests.builders import UTC, actions, activities, sequences

DAY = dt.date(2024, 10, 2)


def at(hour: int, day: int = 2) -> dt.datetime:
    return dt.datetime(2024, 10, day, hour, tzinfo=UTC)


MORNING = [(1, "2024-10-01 09:00:00", "emailsSent", "a@x.example", "Web3 one", "c", at(1)),
           (2, "2024-10-01 10:00:00", "emailsReplied", "a@x.example", "Web3 one", "c", at(2))]
EVENING = [(3, "2024-10-02 09:00:00", "emailsSent", "b@x.example", "Web3 one", "c", at(20)),
           (4, "2024-06-01 09:00:00", "emailsSent", "a@x.example", "other", "d", at(21))]


@pytest.fixture()
def folder(spark):
    """A tables folder with the morning's rows, and a function that lands more activities."""
    root = job_dir(spark, "tests", "growing", unique=True)
    land = lambda rows: activities(spark, rows).write.mode("append").parquet(f"{root}/campaign_activities.parquet")
    actions(spark, [(1, 7, "s", dt.datetime(2024, 10, 1), "SEND_TWITTER_DM", "SUCCESS", None, DAY)]
            ).write.parquet(f"{root}/sequence_actions.parquet")
    sequences(spark, [("s", 411, DAY)]).write.parquet(f"{root}/outreach_sequences.parquet")
    land(MORNING)
    return root, land


def test_incremental_report_follows_rows_of_a_day_already_applied(spark, folder):
    root, land = folder
    for _ in range(2):
        assert tuple(jobs.first_send_report_incremental(spark, root).first()) == (DAY, 1, 1, 1, 0, 0, 1, 0)
    land(EVENING)
    for _ in range(2):
        # b is new; the late row shows that a was first mailed in June.
        report = jobs.first_send_report_incremental(spark, root).first()
        assert tuple(report) == (DAY, 2, 1, 1, 0, 0, 1, 0) == tuple(jobs.daily_report(spark, root).first())


def test_backfill_writes_again_what_a_live_report_wrote_early(spark, folder):
    root, land = folder
    history = f"{root}/_history"
    jobs.daily_report(spark, root, DAY, history)
    land(EVENING)
    span = ("2024-09-30", "2024-10-02", history)
    rows = {r.as_of: tuple(r) for r in jobs.report_backfill(spark, root, *span).collect()}
    assert len(rows) == 3 and rows[DAY] == tuple(jobs.daily_report(spark, root, DAY, f"{root}/_fresh").first())
    land([(5, "2024-10-02 10:00:00", "emailsSent", "c@x.example", "Web2", "c", at(22))])
    assert {r.total_emails_sent for r in jobs.report_backfill(spark, root, *span).collect()} == {3}


def test_replica_takes_the_rest_of_a_sync(spark, folder):
    root, _ = folder
    assert jobs.actions_replica_merge(spark, root).count() == 1
    more = actions(spark, [(2, 8, "s", dt.datetime(2024, 10, 1), "WAIT", "SUCCESS", None, DAY),
                           (3, 8, "s", dt.datetime(2024, 10, 1), "WAIT", "SUCCESS", None, None),
                           (1, 7, "s", dt.datetime(2024, 10, 1), "WAIT", "FAILED", None, DAY - dt.timedelta(days=1))])
    more.write.mode("append").parquet(f"{root}/sequence_actions.parquet")
    for _ in range(2):
        merged = {r.action_id: r.status for r in jobs.actions_replica_merge(spark, root).collect()}
        assert merged == {1: "SUCCESS", 2: "SUCCESS", 3: "SUCCESS"}


def test_replica_takes_rows_of_an_old_sync_that_land_late(spark, folder):
    root, _ = folder
    before = DAY - dt.timedelta(days=1)
    assert jobs.actions_replica_merge(spark, root).count() == 1
    for number, status in ((2, "PENDING"), (3, "FAILED")):
        actions(spark, [(number, 8, "s", dt.datetime(2024, 10, 1), "WAIT", status, None, before)]
                ).write.mode("append").parquet(f"{root}/sequence_actions.parquet")
        assert jobs.actions_replica_merge(spark, root).count() == number
    sequences(spark, [("s", 411, before), ("old", 411, before)]).write.mode("append").parquet(f"{root}/outreach_sequences.parquet")
    assert {r.uuid: r.is_current for r in jobs.sequences_replica_merge(spark, root).collect()} == {"s": True, "old": False}
    sequences(spark, [("older", 411, before)]).write.mode("append").parquet(f"{root}/outreach_sequences.parquet")
    assert jobs.sequences_replica_merge(spark, root).count() == 3


def test_backfill_follows_sequences_that_land_after_it(spark, folder):
    root, _ = folder
    before = DAY - dt.timedelta(days=1)
    actions(spark, [(2, 7, "s", dt.datetime(2024, 10, 1), "SEND_TWITTER_DM", "SUCCESS", None, before)]
            ).write.mode("append").parquet(f"{root}/sequence_actions.parquet")
    span = (before, DAY, f"{root}/_history")
    assert {r.as_of: r.total_unique_x_dms for r in jobs.report_backfill(spark, root, *span).collect()} == {before: 0, DAY: 1}
    sequences(spark, [("s", 411, before)]).write.mode("append").parquet(f"{root}/outreach_sequences.parquet")
    assert {r.as_of: r.total_unique_x_dms for r in jobs.report_backfill(spark, root, *span).collect()} == {before: 1, DAY: 1}


def test_nightly_runs_keep_the_last_one_of_each_night(spark, folder):
    root, land = folder
    land(EVENING)
    for _ in range(2):
        runs = jobs.nightly_report_runs(spark, root, "2024-10-01", "2024-10-03", f"{root}/_nights")
        assert runs.count() == 36
        history = spark.read.parquet(f"{root}/_nights/daily_report").collect()
        assert {r.as_of.day: (r.total_emails_sent, r.total_unique_leads) for r in history} == {1: (None, None), 2: (None, None), 3: (2, 1)}
        assert spark.read.parquet(f"{root}/_nights/runs").count() == 36


def test_one_stream_folder_serves_reports_of_two_weeks(spark, folder):
    root, land = folder
    args = (f"{root}/campaign_activities.parquet", f"{root}/sequence_actions.parquet")
    later = dt.date(2024, 10, 9)

    def run(day):
        known = spark.read.parquet(f"{root}/outreach_sequences.parquet")
        return tuple(streams.daily_report_stream(spark, *args, known, day, f"{root}/_work", partitions=2).first())

    assert run(DAY) == (DAY, 1, 1, 1, 0, 0, 1, 0)
    land([(6, "2024-10-08 09:00:00", "emailsSent", "n@x.example", "Web3 one", "c", at(9, 9))])
    actions(spark, [(5, 9, "s", dt.datetime(2024, 10, 8), "SEND_TWITTER_DM", "SUCCESS", "REPLIED", later)]
            ).write.mode("append").parquet(args[1])
    sequences(spark, [("s", 411, later)]).write.mode("append").parquet(f"{root}/outreach_sequences.parquet")
    assert run(later) == (later, 1, 0, 1, 0, 0, 1, 1)
    assert run(DAY) == (DAY, 1, 1, 1, 0, 0, 1, 0)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_stream_history_is_right_after_every_load_and_the_same_for_any_order(spark, order, monkeypatch):
    root = job_dir(spark, "tests", "history", unique=True)
    saturday, sunday = dt.date(2024, 9, 28), dt.date(2024, 9, 29)
    loads = [[(1, "2024-09-28 09:00:00", "emailsSent", "a", "Web3", "c", at(1)),
              (2, "2024-09-29 09:00:00", "emailsSent", "b", "Web3", "c", at(1))],
             # An earlier send moves b to the week before and a out of both.
             [(3, "2024-09-22 09:00:00", "emailsSent", "b", "Web2", "c", at(2)),
              (4, "2024-01-01 09:00:00", "emailsSent", "a", "other", "d", at(2))],
             [(5, "2024-09-30 09:00:00", "emailsReplied", "a", "Web3", "c", at(3))]]
    known = sequences(spark, [("s", 411, saturday), ("s", 411, sunday)])
    message = (7, "s", dt.datetime(2024, 9, 28), "SEND_TWITTER_DM", "SUCCESS", "REPLIED")
    syncs = [[(1, *message, saturday)], [(1, *message, sunday), (1, *message, saturday)],
             [(2, 8, "s", dt.datetime(2024, 9, 29), "SEND_TWITTER_DM", "SUCCESS", None, sunday)]]
    args = (spark, f"{root}/activities", f"{root}/actions", known, saturday, sunday, f"{root}/work", f"{root}/history")
    for count, number in enumerate(order, 1):
        activities(spark, loads[number]).write.mode("append").parquet(args[1])
        actions(spark, syncs[number]).write.mode("append").parquet(args[2])
        if count == 2:
            # A run that stops before it writes the history is made up for by the next one.
            with monkeypatch.context() as patch:
                patch.setattr(streams, "write_partitions", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    streams.report_history_stream(*args)
        streams.report_history_stream(*args)
        for table, rows in (("campaign_activities", args[1]), ("sequence_actions", args[2])):
            spark.read.parquet(rows).write.mode("overwrite").parquet(f"{root}/{count}/{table}.parquet")
        known.write.parquet(f"{root}/{count}/outreach_sequences.parquet")
        batch = jobs.report_backfill(spark, f"{root}/{count}", saturday, sunday).collect()
        assert sorted(map(tuple, spark.read.parquet(args[-1]).select(batch[0].__fields__).collect())) == sorted(map(tuple, batch))
    assert sorted(map(tuple, batch)) == [(saturday, 2, 0, 1, 0, 0, 1, 1), (sunday, 1, 1, 0, 0, 0, 1, 0)]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_cutoff_depends_on_arrival_not_on_file_order(spark, order):
    # The week of 28 September closes on Tuesday 1 October at 07:00 UTC.
    files = [[(1, "2024-09-27 09:00:00", "emailsSent", "a", "Web3", "c", at(7, 1))],
             [(2, "2024-09-27 09:00:00", "emailsReplied", "a", "Web3", "c", at(8, 1))],
             [(3, "2024-10-02 09:00:00", "emailsSent", "a", "Web3", "c", at(9, 3))]]
    root = job_dir(spark, "tests", "cutoff", unique=True)
    for number in order:
        activities(spark, files[number]).coalesce(1).write.mode("append").parquet(f"{root}/in")
    rows = streams.weekly_counts_with_cutoff_stream(spark, f"{root}/in", f"{root}/out", f"{root}/_c",
                                                    files_per_trigger=1, partitions=2).collect()
    assert sorted(map(tuple, rows)) == [(dt.date(2024, 9, 28), 1, 0, 0, 0, 1), (dt.date(2024, 10, 5), 1, 0, 0, 0, 0)]


def test_week_against_last_week(spark, folder):
    root, land = folder
    land([(7, "2024-09-24 09:00:00", "emailsSent", "q@x.example", "Web2", "c", at(3)),
          (8, "2024-09-28 09:00:00", "emailsSent", "r@x.example", "Web2", "c", at(3))])
    rows = {r.metric: tuple(r)[1:] for r in jobs.report_vs_last_week(spark, root).collect()}
    # Saturday 28 September lies after the same days of the week before.
    assert rows["total_emails_sent"] == (1, 1, 0, 0.0) and rows["total_replies"] == (1, 0, 1, None)
    assert rows["total_unique_leads"] == (1, 1, 0, 0.0) and rows["total_unique_x_dms"] == (1, 0, 1, None)
    assert len(rows) == 7
