"""The outreach report: seven current-week metrics per report date.

Campaign metrics (emails sent, replies, new leads, LinkedIn requests and
messages) count activity rows of the followed campaigns in the Sunday-to-
Saturday week of the report date. X metrics count distinct leads messaged or
replying in the tracked sequences, as seen by that date's sync.

One plan serves any number of report dates. Campaign rows are scoped once to
the weeks the dates fall in and aggregated per week; X rows are aggregated per
sync date. Both are joined to the small frame of requested dates, so a 90-day
backfill costs about as much as a single day. The seven-day lookback of the
campaign metrics never removes a row of the report week: the week starts at
most six days before the report date, and a Los Angeles wall time is earlier
than its UTC reading. The week test alone therefore decides.

Empty weeks keep the report's historical meaning: campaign metrics are NULL
when no in-scope row falls in the week and 0 when rows exist but none has the
type; X metrics are 0, never NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import (
    as_date,
    campaign_matches,
    is_midnight,
    ntz_literal,
    week_ending_of,
    week_start_of,
)
from leadpulse.operators.campaigns import (
    campaign_metrics,
    first_send_by_lead,
    new_leads,
    scoped_rows,
)
from leadpulse.operators.sequences import x_reach, x_reach_for_dates

# Metric columns in the daily report's order, with their weekly names.
DAILY_COLUMNS = [
    "total_emails_sent", "total_replies", "total_unique_leads",
    "total_li_requests_sent", "total_li_messages_sent",
    "total_unique_x_dms", "total_x_responses",
]
WEEKLY_COLUMNS = [
    "weekly_emails_sent", "weekly_new_leads", "weekly_replies",
    "weekly_li_requests_sent", "weekly_li_messages_sent",
    "weekly_unique_x_dms", "weekly_x_responses",
]
# Neutral metric names, report order.
NEUTRAL_COLUMNS = [
    "emails_sent", "replies", "new_leads", "li_requests_sent", "li_messages_sent",
    "unique_x_dms", "x_responses",
]
_DAILY_FROM_NEUTRAL = dict(zip(NEUTRAL_COLUMNS, DAILY_COLUMNS))
_WEEKLY_FROM_NEUTRAL = {
    "emails_sent": "weekly_emails_sent", "new_leads": "weekly_new_leads",
    "replies": "weekly_replies", "li_requests_sent": "weekly_li_requests_sent",
    "li_messages_sent": "weekly_li_messages_sent", "unique_x_dms": "weekly_unique_x_dms",
    "x_responses": "weekly_x_responses",
}


def dates_frame(spark: SparkSession, dates: Iterable[dt.date | str]) -> DataFrame:
    """(as_of, week_ending) for the requested report dates."""
    days = sorted({as_date(d) for d in dates})
    return spark.createDataFrame([(d, week_ending_of(d)) for d in days],
                                 "as_of date, week_ending date")


def date_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


_CAMPAIGN = [*settings.COUNTED_TYPES, "new_leads"]


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row.

    The frames are stacked and every column takes its one non-null value, so
    no join (and no nested-loop plan over literal keys) is needed.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def _in_week(week: dt.date, patterns: Iterable[str], midnight_only: bool) -> F.Column:
    ts = F.col("created_at")
    start = week - dt.timedelta(days=6)
    cond = (ts.isNotNull() & campaign_matches("campaign_name", patterns)
            & (ts >= ntz_literal(start)) & (ts < ntz_literal(week + dt.timedelta(days=1))))
    return cond & is_midnight(ts) if midnight_only else cond


def single_week_metrics(activities: DataFrame, week: dt.date,
                        patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                        midnight_only: bool = False) -> DataFrame:
    """One row: ``_rows`` in scope and the campaign metrics of one week, in a single pass.

    Each address gets its earliest send over all history, its earliest in-scope
    send of the week and its in-week type counts; one roll-up then sums the
    counts and counts the addresses whose two times are equal. The
    activity table is read once and shuffled once, by address after a map-side
    partial aggregation (a hot address costs one row per task), with no join.
    """
    ts = F.col("created_at")
    in_week = _in_week(week, patterns, midnight_only)
    sent = F.coalesce(F.col("activity_type") == settings.EMAIL_SENT, F.lit(False))
    valid_send = sent & ts.isNotNull()
    per_address = (activities.filter(valid_send | in_week)
                   .groupBy("email")
                   .agg(F.min(F.when(valid_send, ts)).alias("_first"),
                        F.min(F.when(in_week & sent, ts)).alias("_first_in_week"),
                        F.count_if(in_week).alias("_rows"),
                        *[F.count_if(in_week & (F.col("activity_type") == t)).alias(n)
                          for n, t in settings.COUNTED_TYPES.items()]))
    is_new = F.col("email").isNotNull() & (F.col("_first_in_week") == F.col("_first"))
    return per_address.agg(F.sum("_rows").alias("_rows"),
                           *[F.sum(n).alias(n) for n in settings.COUNTED_TYPES],
                           F.count_if(is_new).alias("new_leads"))


def week_metrics_with_first_sends(activities: DataFrame, week: dt.date, first_sends: DataFrame,
                                  patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                                  midnight_only: bool = False) -> DataFrame:
    """One row: ``_rows`` and the campaign metrics of one week, given the first sends.

    Only the week's rows are read (``created_at`` ranges and ``event_date``
    partitions prune the scan); the week's sends, one row per address, meet the
    first-send table in a join Spark sizes itself.
    """
    rows = scoped_rows(activities, patterns, week - dt.timedelta(days=6), week,
                       midnight_only=midnight_only)
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col("activity_type") == t).alias(n)
                        for n, t in settings.COUNTED_TYPES.items()])
    return one_row(counts, new_leads(rows, [], first_sends))


def _dated(week_row: DataFrame, days: Sequence[dt.date], week: dt.date) -> DataFrame:
    """Attach the report dates to a one-row week result; NULL metrics for an empty week."""
    present = F.coalesce(F.col("_rows") > 0, F.lit(False))
    dates = F.explode(F.array(*[F.lit(d) for d in days]))
    return week_row.select(dates.alias("as_of"), F.lit(week).alias("week_ending"),
                           *[F.when(present, F.col(c)).alias(c) for c in _CAMPAIGN])


def campaign_metrics_for_dates(activities: DataFrame, dates: Sequence[dt.date | str],
                               first_sends: DataFrame | None = None,
                               patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                               midnight_only: bool = False) -> DataFrame:
    """(as_of, week_ending, emails_sent, replies, li_requests_sent, li_messages_sent, new_leads).

    Metrics are NULL for a date whose week holds no in-scope row. With
    ``midnight_only`` only rows stamped exactly at midnight belong to a week.

    Plan choice for dates within one week: without a first-send table and
    without ``event_date`` partitions to prune, the single pass of
    :func:`single_week_metrics` replaces three scans; otherwise only the week's
    rows are read and joined to the first sends. Dates over several weeks are
    aggregated per week and joined to the requested dates by week.
    """
    days = sorted({as_date(d) for d in dates})
    weeks = sorted({week_ending_of(d) for d in days})
    if len(weeks) == 1:
        if first_sends is None and "event_date" not in activities.columns:
            row = single_week_metrics(activities, weeks[0], patterns, midnight_only)
        else:
            if first_sends is None:
                first_sends = first_send_by_lead(activities)
            row = week_metrics_with_first_sends(activities, weeks[0], first_sends, patterns,
                                                midnight_only)
        return _dated(row, days, weeks[0])
    if first_sends is None:
        first_sends = first_send_by_lead(activities)
    rows = scoped_rows(activities, patterns, week_start_of(days[0]), weeks[-1],
                       midnight_only=midnight_only)
    if len(weeks) * 7 < (weeks[-1] - weeks[0]).days + 7:
        rows = rows.filter(F.col("week_ending").isin(weeks))
    weekly = campaign_metrics(rows, ["week_ending"], first_sends)
    return dates_frame(activities.sparkSession, days).join(weekly, "week_ending", "left")


def reports_for_dates(activities: DataFrame, actions: DataFrame, sequences: DataFrame,
                      dates: Sequence[dt.date | str], first_sends: DataFrame | None = None,
                      patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                      accounts: Iterable[int] = settings.TRACKED_ACCOUNTS,
                      midnight_only: bool = False) -> DataFrame:
    """One report row per date: as_of and the seven metrics under neutral names.

    A single date combines two one-row results without a join; several dates
    join the per-week campaign rows and the per-sync X rows on the date.
    """
    days = sorted({as_date(d) for d in dates})
    campaign = campaign_metrics_for_dates(activities, days, first_sends, patterns, midnight_only)
    if len(days) == 1:
        reach = x_reach(actions, sequences, days[0], accounts)
        combined = one_row(campaign.drop("week_ending"), reach)
        return combined.select("as_of", *NEUTRAL_COLUMNS)
    reach = x_reach_for_dates(actions, sequences, days, accounts)
    zero = F.lit(0).cast("bigint")
    return (campaign.join(reach, "as_of", "left")
            .select("as_of",
                    *[F.col(c) for c in NEUTRAL_COLUMNS[:5]],
                    F.coalesce("unique_x_dms", zero).alias("unique_x_dms"),
                    F.coalesce("x_responses", zero).alias("x_responses")))


def as_daily(report: DataFrame, *keys: str) -> DataFrame:
    """Neutral report columns under the daily names and order, after ``keys`` and the date."""
    return report.select(*keys, "as_of", *[F.col(n).alias(_DAILY_FROM_NEUTRAL[n]) for n in NEUTRAL_COLUMNS])


def as_weekly(report: DataFrame) -> DataFrame:
    """Neutral report columns under the weekly names and order (new leads second)."""
    order = ["emails_sent", "new_leads", "replies", "li_requests_sent", "li_messages_sent",
             "unique_x_dms", "x_responses"]
    return report.select("as_of", *[F.col(n).alias(_WEEKLY_FROM_NEUTRAL[n]) for n in order])


# Labels of the alert text, in report order: five campaign metrics, then two X metrics.
DAILY_LABELS = [
    "Total Emails Sent", "Total Replies", "Total Unique Leads",
    "Total LI Requests Sent", "Total LI Messages Sent",
    "Total Unique X DMs", "Total X Responses",
]
WEEKLY_LABELS = [
    "Weekly Emails Sent", "Weekly New Leads", "Weekly Replies",
    "Weekly LI Requests Sent", "Weekly LI Messages Sent",
    "Weekly Unique X DMs", "Weekly X Responses",
]


def _message(kind: str, labels: list[str], values: list[str]) -> F.Column:
    parts: list[F.Column] = [F.lit(f"{kind} Data Usage Monitoring Alert\n\nMetrics:\n\nEmail campaigns:\n")]
    for i, (label, value) in enumerate(zip(labels, values)):
        if i == 5:
            parts.append(F.lit("\nX:\n"))
        parts.append(F.lit(f"- {label}: "))
        parts.append(F.coalesce(F.col(value).cast("string"), F.lit("None")))
        if i < len(labels) - 1:
            parts.append(F.lit("\n"))
    return F.concat(*parts)


def report_messages(report: DataFrame) -> DataFrame:
    """(as_of, report_kind, message): the daily and weekly alert text per report row.

    Both messages come from one pass over the neutral report; NULL prints as None.
    """
    daily = _message("Daily", DAILY_LABELS, NEUTRAL_COLUMNS)
    weekly_order = ["emails_sent", "new_leads", "replies", "li_requests_sent",
                    "li_messages_sent", "unique_x_dms", "x_responses"]
    weekly = _message("Weekly", WEEKLY_LABELS, weekly_order)
    kinds = F.array(
        F.struct(F.lit("daily").alias("report_kind"), daily.alias("message")),
        F.struct(F.lit("weekly").alias("report_kind"), weekly.alias("message")))
    return (report.select("as_of", F.explode(kinds).alias("m"))
            .select("as_of", "m.report_kind", "m.message"))
