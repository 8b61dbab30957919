"""Job entry points: one function per job, taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``campaign_activities``,
``sequence_actions``, ``outreach_sequences``, ``campaigns``). Jobs that take
a report date accept ``as_of``; without it they report on the latest replica
sync found in ``outreach_sequences``, the date the data is complete to. Jobs
that store results write below ``spark.checkpoint.dir`` unless given a path.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse import settings
from leadpulse.functions.time import (
    add_days as add_days_expr,
    as_date,
    day_of_week as day_of_week_expr,
    parse_wall_time,
    to_utc,
    week_ending as week_ending_expr,
)
from leadpulse.operators import campaigns as camp
from leadpulse.operators import filters as flt
from leadpulse.operators import quality as qual
from leadpulse.operators import sequences as seq
from leadpulse.plans import anomalies
from leadpulse.plans import follow_up
from leadpulse.plans import history as hist
from leadpulse.plans import nightly
from leadpulse.plans import reply_scores
from leadpulse.plans import reports as rep
from leadpulse.plans import series as ser
from leadpulse.plans import state
from leadpulse.plans import timelines
from leadpulse.session import ensure_context_checkpoint, job_dir
from leadpulse.sources import schemas
from leadpulse.sources.ingest import ingest_day, write_typed_activities
from leadpulse.sources.tables import Tables, type_activities


def latest_sync_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """The latest sync date of the sequence replica (one scalar)."""
    row = Tables(spark, tables_dir).sequences().agg(F.max("updated_date")).first()
    if row is None or row[0] is None:
        raise ValueError("outreach_sequences holds no sync date; pass as_of")
    return row[0]


def _as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None) -> dt.date:
    return as_date(as_of) if as_of is not None else latest_sync_date(spark, tables_dir)


def store_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Default folder of a stored result, per source folder, below the shared folder."""
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", tables_dir.strip("/")) or "tables"
    return job_dir(spark, "store", slug, name)


# Column expressions over the activity export.

def _raw_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_activities()
    return raw.select("activity_id", "created_at", parse_wall_time("created_at").alias("_ts"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's text time parsed into a wall time (null when invalid)."""
    return _raw_times(spark, tables_dir).select(
        "activity_id", "created_at", F.col("_ts").alias("created_ts"))


def to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's wall-clock calendar date."""
    return _raw_times(spark, tables_dir).select("activity_id", F.to_date("_ts").alias("created_date"))


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's weekday, Sunday = 0."""
    return _raw_times(spark, tables_dir).select(
        "activity_id", day_of_week_expr("_ts").cast("int").alias("day_of_week"))


def add_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity time moved to the Saturday of its week, time of day kept."""
    return _raw_times(spark, tables_dir).select("activity_id", add_days_expr("_ts").alias("week_end_ts"))


def convert_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity time read in Los Angeles and expressed in UTC."""
    return _raw_times(spark, tables_dir).select("activity_id", to_utc("_ts").alias("created_utc"))


def add_weeks(spark: SparkSession, tables_dir: str, weeks: int = -1) -> DataFrame:
    """Each activity's wall-clock date moved by whole weeks (one week back by default),
    the date arithmetic of the lookback bound."""
    return _raw_times(spark, tables_dir).select(
        "activity_id", F.date_add(F.to_date("_ts"), 7 * weeks).alias("shifted_date"))


def week_ending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's week, named by its Saturday."""
    return _raw_times(spark, tables_dir).select("activity_id", week_ending_expr("_ts").alias("week_ending"))


# Filters.

def filter_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities of the followed campaigns (name contains Web3 or Web2), raw columns."""
    return flt.filter_campaigns(Tables(spark, tables_dir).raw_activities())


def filter_lookback(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Activities from 00:00 UTC seven days before as_of on, raw columns."""
    as_of = _as_of(spark, tables_dir, as_of)
    return flt.filter_lookback(Tables(spark, tables_dir).raw_activities(), as_of)


def filter_current_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sequence actions dated in the Sunday-to-Saturday week of as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    return flt.filter_current_week(Tables(spark, tables_dir).actions(), as_of)


def filter_current_week_literal(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Activities stamped exactly at midnight of a day in the week of as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    return flt.filter_current_week_literal(Tables(spark, tables_dir).raw_activities(), as_of)


def filter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence rows of the tracked X accounts, older copies included."""
    return flt.filter_accounts(Tables(spark, tables_dir).sequences())


def filter_updated_on(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sequence actions seen by the sync of as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    return flt.filter_updated_on(Tables(spark, tables_dir).actions(), as_of)


def filter_successful_dms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful X DM actions, exact case."""
    return flt.filter_successful_dms(Tables(spark, tables_dir).actions())


def filter_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions that recorded a reply, whatever their type and status."""
    return flt.filter_replies(Tables(spark, tables_dir).actions())


# Campaign operators.

def case_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity: 0/1 flags for the counted types and the email of first-send rows."""
    return camp.case_flags(Tables(spark, tables_dir).activities())


def first_send_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest valid send time per address over all history and campaigns."""
    return camp.first_send_by_lead(Tables(spark, tables_dir).activities())


def join_first_send(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity with its address's first send time."""
    joined = camp.join_first_send(Tables(spark, tables_dir).activities())
    return joined.select("activity_id", "email", "first_sent_at")


def activity_by_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weekly counts of the four counted types for in-scope rows from the lookback on."""
    as_of = _as_of(spark, tables_dir, as_of)
    return camp.activity_by_week(Tables(spark, tables_dir).activities(), as_of)


def new_leads_by_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weekly new leads among in-scope rows from the lookback on."""
    as_of = _as_of(spark, tables_dir, as_of)
    return camp.new_leads_by_week(Tables(spark, tables_dir).activities(), as_of)


def current_week_total(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """In-scope rows of the four counted types in the week of as_of (NULL when none)."""
    as_of = _as_of(spark, tables_dir, as_of)
    return camp.current_week_total(Tables(spark, tables_dir).activities(), as_of)


# Sequence operators.

def project_lead_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action's lead and the Saturday ending its week."""
    return seq.project_lead_weeks(Tables(spark, tables_dir).actions())


def semi_join_sequences(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Actions of sequences tracked on as_of, each row once."""
    as_of = _as_of(spark, tables_dir, as_of)
    t = Tables(spark, tables_dir)
    return seq.semi_join_sequences(t.actions(), t.sequences(), as_of)


def distinct_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct X leads over the whole action history."""
    return seq.distinct_leads(Tables(spark, tables_dir).actions())


def x_weekly_series(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weekly distinct X leads messaged and replying in tracked sequences, sync as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    t = Tables(spark, tables_dir)
    return seq.x_weekly_series(t.actions(), t.sequences(), as_of)


def x_reach_by_account(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weekly distinct X leads messaged and replying per X account, sync as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    t = Tables(spark, tables_dir)
    return seq.x_reach_by_account(t.actions(), t.sequences(), as_of)


def x_reach_by_sequence(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The report week's X DMs and responses per tracked sequence, zeros included."""
    as_of = _as_of(spark, tables_dir, as_of)
    t = Tables(spark, tables_dir)
    return seq.x_reach_by_sequence(t.actions(), t.sequences(), as_of)


def sequence_reply_funnel(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per sequence: leads messaged, replying, and replying after a DM."""
    as_of = _as_of(spark, tables_dir, as_of)
    t = Tables(spark, tables_dir)
    return seq.sequence_reply_funnel(t.actions(), t.sequences(), as_of)


def dm_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly failed X DMs per failure reason."""
    return seq.dm_failure_reasons(Tables(spark, tables_dir).actions())


# Metrics: each is one column of the report for one date.

def _campaign_metric(spark: SparkSession, tables_dir: str, as_of, column: str, name: str) -> DataFrame:
    """One campaign metric; only new leads need more than the report week's rows."""
    as_of = _as_of(spark, tables_dir, as_of)
    activities = Tables(spark, tables_dir).activities()
    if column in settings.COUNTED_TYPES:
        return camp.week_count(activities, as_of, settings.COUNTED_TYPES[column]).select(F.col("count").alias(name))
    return rep.campaign_metrics_for_dates(activities, [as_of]).select(F.col(column).alias(name))


def _x_metric(spark: SparkSession, tables_dir: str, as_of, column: str, name: str) -> DataFrame:
    as_of = _as_of(spark, tables_dir, as_of)
    t = Tables(spark, tables_dir)
    return seq.x_reach(t.actions(), t.sequences(), as_of).select(F.col(column).alias(name))


def total_emails_sent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """emailsSent rows of followed campaigns in the week of as_of."""
    return _campaign_metric(spark, tables_dir, as_of, "emails_sent", "total_emails_sent")


def total_replies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """emailsReplied rows of followed campaigns in the week of as_of."""
    return _campaign_metric(spark, tables_dir, as_of, "replies", "total_replies")


def total_unique_leads(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Leads first emailed in the week of as_of by a followed campaign."""
    return _campaign_metric(spark, tables_dir, as_of, "new_leads", "total_unique_leads")


def total_li_requests_sent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """LinkedIn connection requests (linkedinSent) in the week of as_of."""
    return _campaign_metric(spark, tables_dir, as_of, "li_requests_sent", "total_li_requests_sent")


def total_li_messages_sent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """LinkedIn messages (linkedinInviteDone) in the week of as_of."""
    return _campaign_metric(spark, tables_dir, as_of, "li_messages_sent", "total_li_messages_sent")


def total_unique_x_dms(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct X leads sent a successful DM in tracked sequences this week."""
    return _x_metric(spark, tables_dir, as_of, "unique_x_dms", "total_unique_x_dms")


def total_x_responses(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct X leads who replied in tracked sequences this week."""
    return _x_metric(spark, tables_dir, as_of, "x_responses", "total_x_responses")


def weekly_emails_sent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """emailsSent rows of followed campaigns in the week of as_of (weekly name)."""
    return _campaign_metric(spark, tables_dir, as_of, "emails_sent", "weekly_emails_sent")


def weekly_new_leads(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Leads first emailed in the week of as_of by a followed campaign (weekly name)."""
    return _campaign_metric(spark, tables_dir, as_of, "new_leads", "weekly_new_leads")


def weekly_replies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """emailsReplied rows of followed campaigns in the week of as_of (weekly name)."""
    return _campaign_metric(spark, tables_dir, as_of, "replies", "weekly_replies")


def weekly_li_requests_sent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """LinkedIn requests (linkedinSent) in the week of as_of (weekly name)."""
    return _campaign_metric(spark, tables_dir, as_of, "li_requests_sent", "weekly_li_requests_sent")


def weekly_li_messages_sent(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """LinkedIn messages (linkedinInviteDone) in the week of as_of (weekly name)."""
    return _campaign_metric(spark, tables_dir, as_of, "li_messages_sent", "weekly_li_messages_sent")


def weekly_unique_x_dms(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct X leads sent a successful DM this week (weekly name)."""
    return _x_metric(spark, tables_dir, as_of, "unique_x_dms", "weekly_unique_x_dms")


def weekly_x_responses(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct X leads who replied this week (weekly name)."""
    return _x_metric(spark, tables_dir, as_of, "x_responses", "weekly_x_responses")


# Data quality and audits.



def activities_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows failing validation, with every reason in check order."""
    return qual.activities_quarantine(Tables(spark, tables_dir).raw_activities())


def activity_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row counts of the seven documented checks."""
    return qual.activity_quality_report(Tables(spark, tables_dir).raw_activities())


def activities_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per activity_id."""
    return qual.activities_dedup(Tables(spark, tables_dir).raw_activities())


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity ids loaded more than once, with their copy counts."""
    return qual.duplicate_deliveries(Tables(spark, tables_dir).raw_activities())


def email_identity_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses stored under several case or white-space spellings."""
    return qual.email_identity_variants(Tables(spark, tables_dir).raw_activities())


def campaign_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored campaign names: rows, rule match and near misses."""
    return qual.campaign_name_audit(Tables(spark, tables_dir).raw_activities())


def stale_sequence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and keys per sync date of both replica tables."""
    t = Tables(spark, tables_dir)
    return qual.stale_sequence_report(t.actions(), t.sequences())


def unknown_sequence_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions whose sequence is missing or unknown."""
    t = Tables(spark, tables_dir)
    return qual.unknown_sequence_actions(t.actions(), t.sequences())


# Series and analyses.

def daily_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct addresses per day and activity type, all campaigns."""
    return ser.daily_activity_counts(Tables(spark, tables_dir).activities())


def campaign_weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full weekly history of the five campaign metrics, no lookback."""
    return ser.campaign_weekly_series(Tables(spark, tables_dir).activities())


def metrics_by_campaign_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly campaign metrics per campaign with its current name and status."""
    t = Tables(spark, tables_dir)
    return ser.metrics_by_campaign_week(t.activities(), t.campaigns())


def daily_limit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email sends per campaign and day against the campaign's daily limit."""
    t = Tables(spark, tables_dir)
    return ser.daily_limit_usage(t.activities(), t.campaigns())


def campaign_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's stored names over time, to follow renames across the campaign rule."""
    t = Tables(spark, tables_dir)
    return ser.campaign_name_history(t.activities(), t.campaigns())


def week_mode_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: emails sent by calendar week against midnight-only matching."""
    return ser.week_mode_gap(Tables(spark, tables_dir).activities())


def new_lead_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead: first send time, tied first campaigns, and whether it counts as new."""
    return ser.new_lead_attribution(Tables(spark, tables_dir).activities())


def late_arrivals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: rows and rows ingested after the week closed."""
    return ser.late_arrivals_by_week(Tables(spark, tables_dir).activities())


def metric_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: emails sent as known at close against now."""
    return ser.metric_restatement(Tables(spark, tables_dir).activities())


def approx_weekly_unique_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct addresses emailed per week by followed campaigns."""
    return ser.approx_weekly_unique_leads(Tables(spark, tables_dir).activities())


def approx_x_reach_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weekly distinct X leads messaged and replying, all sequences."""
    return ser.approx_x_reach_by_week(Tables(spark, tables_dir).actions())


# Reports and their histories.

def _report_inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.activities(), t.actions(), t.sequences()


def _first_sends(spark: SparkSession, tables_dir: str, first_sends_dir: str | None,
                 reused: bool = False):
    """The maintained first-send table when a folder is given, brought up to date first.

    Without it the report derives first sends from all activity history, which
    is exact but scans every email send; with it only new days are folded in.
    When several reports of one run need them (``reused``), first sends from
    history are computed once and checkpointed to the shared folder.
    """
    if first_sends_dir is not None:
        return first_send_upsert(spark, tables_dir, first_sends_dir)
    if not reused:
        return None
    ensure_context_checkpoint(spark)
    return camp.first_send_by_lead(Tables(spark, tables_dir).activities()).checkpoint(eager=True)


def _stored(spark: SparkSession, path: str, schema, dates: list[dt.date]) -> DataFrame:
    """The stored rows of ``dates``, one each, held by the driver so that later
    rewrites of the history cannot pull files from under the returned frame."""
    rows = hist.read_history(spark, path, schema).filter(F.col("as_of").isin(sorted(set(dates))))
    return spark.createDataFrame(rows.collect(), schema)


def _write_and_read(spark: SparkSession, frame: DataFrame, path: str, schema,
                    dates: list[dt.date]) -> DataFrame:
    hist.write_partitions(frame, path)
    return _stored(spark, path, schema, dates)


def daily_report(spark: SparkSession, tables_dir: str, as_of=None,
                 history_dir: str | None = None, first_sends_dir: str | None = None) -> DataFrame:
    """Compute the daily report for as_of, store it and its alert text, return the stored row."""
    as_of = _as_of(spark, tables_dir, as_of)
    path = history_dir or store_path(spark, tables_dir, "daily_report")
    report = rep.as_daily(rep.reports_for_dates(*_report_inputs(spark, tables_dir), [as_of],
                                                _first_sends(spark, tables_dir, first_sends_dir)))
    stored = _write_and_read(spark, report, path, hist.DAILY_SCHEMA, [as_of])
    neutral = stored.select("as_of", *[F.col(d).alias(n) for d, n in
                                       zip(rep.DAILY_COLUMNS, rep.NEUTRAL_COLUMNS)])
    messages = rep.report_messages(neutral).filter(F.col("report_kind") == "daily")
    hist.write_partitions(messages, f"{path}_messages")
    return stored


def daily_report_literal(spark: SparkSession, tables_dir: str, as_of=None,
                         history_dir: str | None = None) -> DataFrame:
    """The daily report with only midnight-stamped activities matching a week, in its own history."""
    as_of = _as_of(spark, tables_dir, as_of)
    path = history_dir or store_path(spark, tables_dir, "daily_report_literal")
    report = rep.as_daily(rep.reports_for_dates(*_report_inputs(spark, tables_dir), [as_of],
                                                midnight_only=True))
    return _write_and_read(spark, report, path, hist.DAILY_SCHEMA, [as_of])


def weekly_report(spark: SparkSession, tables_dir: str, as_of=None,
                  history_dir: str | None = None) -> DataFrame:
    """The weekly report for as_of, stored with its alert text; returns the stored row."""
    as_of = _as_of(spark, tables_dir, as_of)
    path = history_dir or store_path(spark, tables_dir, "weekly_report")
    report = rep.as_weekly(rep.reports_for_dates(*_report_inputs(spark, tables_dir), [as_of]))
    stored = _write_and_read(spark, report, path, hist.WEEKLY_SCHEMA, [as_of])
    weekly_to_neutral = dict(zip(
        ["weekly_emails_sent", "weekly_new_leads", "weekly_replies", "weekly_li_requests_sent",
         "weekly_li_messages_sent", "weekly_unique_x_dms", "weekly_x_responses"],
        ["emails_sent", "new_leads", "replies", "li_requests_sent", "li_messages_sent",
         "unique_x_dms", "x_responses"]))
    neutral = stored.select("as_of", *[F.col(w).alias(n) for w, n in weekly_to_neutral.items()])
    messages = rep.report_messages(neutral).filter(F.col("report_kind") == "weekly")
    hist.write_partitions(messages, f"{path}_messages")
    return stored


def report_sink(spark: SparkSession, tables_dir: str, as_of=None,
                history_dir: str | None = None) -> DataFrame:
    """Store the daily report of as_of in its history, as a rerun would, and read it back.

    The row is written twice; the history still holds one row for the date.
    """
    as_of = _as_of(spark, tables_dir, as_of)
    path = history_dir or store_path(spark, tables_dir, "daily_report")
    report = rep.as_daily(rep.reports_for_dates(*_report_inputs(spark, tables_dir), [as_of]))
    report = spark.createDataFrame(report.collect(), hist.DAILY_SCHEMA)
    hist.write_partitions(report, path)
    return _write_and_read(spark, report, path, hist.DAILY_SCHEMA, [as_of])


def report_message(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """(as_of, report_kind, message): the daily and weekly alert text for as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    report = rep.reports_for_dates(*_report_inputs(spark, tables_dir), [as_of])
    return rep.report_messages(report)


def scheduled_reports(spark: SparkSession, tables_dir: str, as_of=None,
                      store_dir: str | None = None) -> DataFrame:
    """The scheduled run for as_of: the daily report always, the weekly one on Mondays.

    Each report goes to its own history with its message beside it. Reruns and
    restarts for one date replace that date's partitions, so every history
    holds exactly one row per date.
    """
    as_of = _as_of(spark, tables_dir, as_of)
    root = store_dir or store_path(spark, tables_dir, "scheduled")
    report = rep.reports_for_dates(*_report_inputs(spark, tables_dir), [as_of])
    daily_path = f"{root}/daily_report"
    stored = _write_and_read(spark, rep.as_daily(report), daily_path, hist.DAILY_SCHEMA, [as_of])
    neutral = stored.select("as_of", *[F.col(d).alias(n) for d, n in
                                       zip(rep.DAILY_COLUMNS, rep.NEUTRAL_COLUMNS)])
    messages = rep.report_messages(neutral)
    kinds = ["daily"]
    if as_of.isoweekday() == 1:
        kinds.append("weekly")
        hist.write_partitions(rep.as_weekly(neutral), f"{root}/weekly_report")
        hist.write_partitions(messages.filter(F.col("report_kind") == "weekly"),
                              f"{root}/weekly_report_messages")
    hist.write_partitions(messages.filter(F.col("report_kind") == "daily"),
                          f"{root}/daily_report_messages")
    out = [neutral.select("as_of", F.lit(k).alias("report_kind"), *rep.NEUTRAL_COLUMNS) for k in kinds]
    result = out[0]
    for extra in out[1:]:
        result = result.unionByName(extra)
    return result


def report_history_upsert(spark: SparkSession, tables_dir: str, dates=None,
                          history_dir: str | None = None) -> DataFrame:
    """Write the daily report of each date, in order, into the history; read it back.

    A date written again replaces its partition. Without dates, the latest
    sync date is written.
    """
    days = [as_date(d) for d in dates] if dates else [latest_sync_date(spark, tables_dir)]
    path = history_dir or store_path(spark, tables_dir, "daily_report")
    inputs = _report_inputs(spark, tables_dir)
    firsts = _first_sends(spark, tables_dir, None, reused=len(days) > 1)
    for day in days:
        hist.write_partitions(rep.as_daily(rep.reports_for_dates(*inputs, [day], firsts)), path)
    return _stored(spark, path, hist.DAILY_SCHEMA, days)


def default_backfill_start(end: dt.date) -> dt.date:
    """First day of the month three months before ``end``: a quarter and the month to date."""
    month = end.month - 3
    year = end.year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    return dt.date(year, month, 1)


def _input_state(activities: DataFrame, actions: DataFrame, sequences: DataFrame) -> str:
    """A name for the rows that have arrived so far: their numbers and latest times."""
    latest = (F.max(F.unix_micros("ingested_at")), F.max("updated_date"), F.max("updated_date"))
    found = [table.agg(F.count("*"), last).first() for table, last in zip((activities, actions, sequences), latest)]
    return "/".join(str(value) for row in found for value in row)


def report_backfill(spark: SparkSession, tables_dir: str, start=None, end=None,
                    history_dir: str | None = None, chunk_days: int = 366,
                    first_sends_dir: str | None = None) -> DataFrame:
    """Fill the daily report history for every date in [start, end]; resumes after a stop.

    All dates of a chunk come from one plan, which computes each week once. Dates
    that live reports wrote are computed again, and so is the whole range once more
    rows have arrived. Returns the history rows of the range.
    """
    end = as_date(end) if end is not None else latest_sync_date(spark, tables_dir)
    start = as_date(start) if start is not None else default_backfill_start(end)
    path = history_dir or store_path(spark, tables_dir, "daily_report")
    inputs = _report_inputs(spark, tables_dir)
    days = rep.date_range(start, end)
    firsts = _first_sends(spark, tables_dir, first_sends_dir, reused=len(days) > chunk_days)
    hist.backfill(spark, lambda part: rep.as_daily(rep.reports_for_dates(*inputs, part, firsts)),
                  days, path, hist.DAILY_SCHEMA, chunk_days, _input_state(*inputs))
    return _stored(spark, path, hist.DAILY_SCHEMA, days)


def nightly_report_runs(spark: SparkSession, tables_dir: str, start=None, end=None,
                        store_dir: str | None = None) -> DataFrame:
    """What every scheduled run of the nights in [start, end] reported, given what had arrived by then.

    Without dates, the week up to the latest sync. Each run is kept in a history of its
    own; the daily history keeps a night's last run. Repeating nights replaces them.
    """
    end = _as_of(spark, tables_dir, end)
    start = as_date(start) if start is not None else end - dt.timedelta(days=6)
    root = store_dir or store_path(spark, tables_dir, "nightly_runs")
    runs = nightly.nightly_runs(*_report_inputs(spark, tables_dir), start, end)
    runs = rep.as_daily(runs, "run_at")
    # A few rows a night.
    runs = spark.createDataFrame(runs.collect(), runs.schema)
    hist.write_partitions(runs, f"{root}/runs")
    last = runs.groupBy("as_of").agg(F.max("run_at").alias("run_at"))
    hist.write_partitions(runs.join(last, ["as_of", "run_at"]).drop("run_at"), f"{root}/daily_report")
    return runs


def lead_reply_scores(spark: SparkSession, tables_dir: str, cutoff=None, horizon_days: int = 28) -> DataFrame:
    """(email, score, replied): how likely each lead mailed before ``cutoff`` is to reply from then on.

    Without a cutoff, 30 days before the latest sync, so that the outcome can be seen.
    """
    cutoff = as_date(cutoff) if cutoff is not None else latest_sync_date(spark, tables_dir) - dt.timedelta(days=30)
    path = job_dir(spark, "lead_histories", unique=True)
    histories = reply_scores.lead_histories(Tables(spark, tables_dir).activities(), cutoff, horizon_days)
    histories.write.parquet(path)
    return reply_scores.reply_scores(spark.read.schema(histories.schema).parquet(path))


# Scans.

def scan_campaign_activities(spark: SparkSession, tables_dir: str,
                             table_path: str | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """Read the export with its declared schema, write the typed table and the quarantine.

    Returns every input row with created_at parsed (null when invalid).
    """
    raw = Tables(spark, tables_dir).raw_activities()
    write_typed_activities(
        raw,
        table_path or store_path(spark, tables_dir, "campaign_activities_typed"),
        quarantine_path or store_path(spark, tables_dir, "campaign_activities_quarantine"))
    return type_activities(raw)


def scan_sequence_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action history with its declared schema; fails on missing or retyped columns."""
    return Tables(spark, tables_dir).actions()


def scan_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence definitions with their declared schema."""
    return Tables(spark, tables_dir).sequences()


# Replica merges and incremental first sends.

def _replica(spark: SparkSession, path: str, schema, key: str) -> state.BatchTable:
    return state.BatchTable(spark, path, schema, lambda rows: state.latest_by_key(rows, key, "updated_date"))


def actions_replica_merge(spark: SparkSession, tables_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Merge every sync of the action replica into a current-state table keyed by action_id."""
    table = _replica(spark, state_dir or store_path(spark, tables_dir, "actions_current"),
                     schemas.SEQUENCE_ACTIONS, "action_id")
    state.merge_syncs(table, Tables(spark, tables_dir).actions())
    return table.read()


def sequences_replica_merge(spark: SparkSession, tables_dir: str,
                            state_dir: str | None = None) -> DataFrame:
    """One current row per sequence uuid; is_current marks uuids seen by the latest sync."""
    table = _replica(spark, state_dir or store_path(spark, tables_dir, "sequences_current"), schemas.SEQUENCES, "uuid")
    state.merge_syncs(table, Tables(spark, tables_dir).sequences())
    current = table.read()
    latest = current.agg(F.max("updated_date")).first()[0]
    is_current = F.coalesce(F.col("updated_date") == F.lit(latest), F.lit(False))
    return current.withColumn("is_current", is_current)


FIRST_SENDS_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("first_sent_at", T.TimestampNTZType()),
])


def first_sends_table(spark: SparkSession, path: str) -> state.BatchTable:
    """The maintained first-send table under ``path``."""
    return state.BatchTable(spark, path, FIRST_SENDS_SCHEMA,
                            lambda rows: state.earliest_by_key(rows, "email", "first_sent_at"))


def _utc_midnight(day: dt.date):
    """00:00 UTC of ``day`` as an instant literal."""
    return F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def first_send_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      through=None) -> DataFrame:
    """Fold activity batches (by UTC ingestion date) into the first-send table.

    Each day adds the earliest send per address; readers keep the earliest of all
    days, so late rows can move a first send earlier and a day applied twice
    changes nothing. ``through`` limits the run to days up to a date.

    Rows arrive in ingestion order, so a run reads from the newest applied day on,
    through a range on ``ingested_at`` that the Parquet scan prunes with. That day
    is always applied again, since more of its rows may have landed.
    """
    table = first_sends_table(spark, state_dir or store_path(spark, tables_dir, "first_sends"))
    _add_new_days(table, Tables(spark, tables_dir).activities(), camp.first_send_by_lead, through)
    return table.read()


def _add_new_days(table: state.BatchTable, acts: DataFrame, summary, through=None) -> None:
    """Add the ``summary`` of activities ingested since the newest applied day, that day included."""
    done = [dt.date.fromisoformat(b) for b in table.applied_batches() if re.fullmatch(r"\d{4}-\d{2}-\d{2}", b)]
    if done:
        acts = acts.filter(F.col("ingested_at") >= _utc_midnight(max(done)))
    if through is not None:
        acts = acts.filter(F.col("ingested_at") < _utc_midnight(as_date(through) + dt.timedelta(days=1)))
    days = sorted(r[0] for r in acts.select(ingest_day().alias("day")).distinct().collect())
    if days:
        table.add(summary(acts), [str(day) for day in days])


def first_send_report_incremental(spark: SparkSession, tables_dir: str, as_of=None,
                                  history_dir: str | None = None, first_sends_dir: str | None = None) -> DataFrame:
    """The daily report with first sends from the maintained table, brought up to date first.

    Equal to daily_report at any time, but reads only new days and the report week.
    """
    return daily_report(spark, tables_dir, as_of, history_dir,
                        first_sends_dir or store_path(spark, tables_dir, "first_sends"))


def daily_metric_anomalies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days whose metrics depart sharply from their weekday baseline, up to as_of."""
    as_of = _as_of(spark, tables_dir, as_of)
    return anomalies.daily_metric_anomalies(*_report_inputs(spark, tables_dir), as_of)


# What became of the outreach.

def email_step_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and step: leads mailed, opening, clicking, replying, bouncing and unsubscribing."""
    return follow_up.email_step_funnel(Tables(spark, tables_dir).activities())


def new_lead_reply_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first contact: how many weeks the new leads took to reply."""
    return follow_up.new_lead_reply_cohorts(Tables(spark, tables_dir).activities())


def sends_after_unsubscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails sent to addresses that had unsubscribed."""
    return follow_up.sends_after_unsubscribe(Tables(spark, tables_dir).activities())


def report_vs_last_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each metric of the daily report beside the same days of the previous week."""
    as_of = _as_of(spark, tables_dir, as_of)
    return follow_up.report_vs_last_week(*_report_inputs(spark, tables_dir), as_of)


def lead_contact_gaps(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per lead: emails sent up to as_of and the days between them, to find leads mailed too often or forgotten."""
    return timelines.lead_contact_gaps(Tables(spark, tables_dir).activities(), _as_of(spark, tables_dir, as_of))


def reply_survival(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per campaign: the share of leads that have not replied after so many days, recent leads counted as open."""
    return timelines.reply_survival(Tables(spark, tables_dir).activities(), _as_of(spark, tables_dir, as_of))


def unique_leads_any_span(spark: SparkSession, tables_dir: str, spans: list[tuple] | None = None,
                          state_dir: str | None = None) -> DataFrame:
    """About how many different leads followed campaigns mailed in each span of days.

    Answers come from stored daily summaries, first brought up to date with the rows
    ingested since the last run; a late row changes the summary of its own day.
    ``spans`` are pairs of a first and a last day; without them, every span of the last
    full month before the latest sync.
    """
    table = state.BatchTable(spark, state_dir or store_path(spark, tables_dir, "daily_leads"),
                             timelines.DAILY_LEADS, timelines.merge_lead_sketches)
    _add_new_days(table, Tables(spark, tables_dir).activities(), timelines.daily_lead_sketches)
    if spans is None:
        last = latest_sync_date(spark, tables_dir).replace(day=1) - dt.timedelta(days=1)
        wanted = timelines.spans_within(spark, last.replace(day=1), last)
    else:
        wanted = spark.createDataFrame([(as_date(first), as_date(last)) for first, last in spans],
                                       "first_day date, last_day date").distinct()
    return timelines.unique_leads(table.read(), wanted)
