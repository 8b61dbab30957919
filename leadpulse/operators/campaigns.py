"""Campaign activity aggregations: counts by type, first sends, new leads.

Inputs are typed activity frames (see :func:`leadpulse.sources.tables.read_activities`).
A lead is an email address exactly as stored. Its first send is the earliest
valid ``emailsSent`` time over the whole table, any campaign or date, and a
lead is *new* in a group of rows (a week, a campaign-week) when one of the
group's ``emailsSent`` rows carries that time.

Plan shape. First sends are one partial-then-final aggregation over all
``emailsSent`` rows keyed by email. Each group's sends are pre-aggregated to
one row per (group, email) holding its earliest send, and only then joined to
the first sends. Since a lead's first send is never later than any of its
sends, "some send of the group equals the first send" is the same as "the
group's earliest send equals the first send". So no activity row is shuffled
by email and a hot address costs one row per group, never one task holding all
of its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import (
    campaign_matches,
    is_midnight,
    ntz_literal,
    week_ending,
    week_ending_of,
    week_start_of,
)
from leadpulse.operators.filters import lookback_condition


def type_flag(activity_type: str) -> Column:
    """1 when activity_type equals ``activity_type`` exactly, else 0 (null gives 0)."""
    return F.coalesce((F.col("activity_type") == activity_type).cast("int"), F.lit(0))


def is_send() -> Column:
    return F.col("activity_type") == settings.EMAIL_SENT


def first_send_by_lead(activities: DataFrame) -> DataFrame:
    """(email, first_sent_at): earliest valid emailsSent time per non-null address."""
    return (activities
            .filter(is_send() & F.col("email").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("email")
            .agg(F.min("created_at").alias("first_sent_at")))


def join_first_send(activities: DataFrame, first_sends: DataFrame | None = None) -> DataFrame:
    """Every activity with its address's first send time (null when none).

    ``first_sends`` has one row per email, so the left join never multiplies rows.
    Spark chooses the join strategy from its size; the first-send table grows
    with the lead count, so it is never forced into a broadcast. In a shuffle
    join an address holding a large share of all rows lands in one partition;
    adaptive execution's skew handling splits that partition across tasks and
    repeats the address's single first-send row for each piece.
    """
    if first_sends is None:
        first_sends = first_send_by_lead(activities)
    return activities.join(first_sends, "email", "left")


def case_flags(activities: DataFrame, first_sends: DataFrame | None = None) -> DataFrame:
    """0/1 flags for the four counted types and the email of first-send rows."""
    joined = join_first_send(activities, first_sends)
    is_first = is_send() & (F.col("created_at") == F.col("first_sent_at"))
    return joined.select(
        "activity_id",
        type_flag(settings.EMAIL_SENT).alias("is_email_sent"),
        type_flag(settings.EMAIL_REPLIED).alias("is_reply"),
        type_flag(settings.LI_REQUEST).alias("is_li_request"),
        type_flag(settings.LI_MESSAGE).alias("is_li_message"),
        F.when(is_first, F.col("email")).alias("new_lead_email"),
    )


def type_counts(rows: DataFrame, keys: list[str],
                counted: Mapping[str, str] = settings.COUNTED_TYPES) -> DataFrame:
    """One row per key with a row count per counted activity type."""
    return rows.groupBy(*keys).agg(
        *[F.count_if(F.col("activity_type") == t).alias(name) for name, t in counted.items()])


def new_leads(rows: DataFrame, keys: list[str], first_sends: DataFrame,
              name: str = "new_leads") -> DataFrame:
    """Per key, distinct emails with a send in the group equal to their first send.

    Keys without any new lead do not appear; callers left-join and fill 0.
    """
    group_sends = (rows
                   .filter(is_send() & F.col("email").isNotNull())
                   .groupBy(*keys, "email")
                   .agg(F.min("created_at").alias("group_first")))
    return (group_sends
            .join(first_sends, "email")
            .filter(F.col("group_first") == F.col("first_sent_at"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(name)))


def campaign_metrics(rows: DataFrame, keys: list[str], first_sends: DataFrame,
                     counted: Mapping[str, str] = settings.COUNTED_TYPES) -> DataFrame:
    """Type counts and new leads per key over already-scoped activity rows."""
    counts = type_counts(rows, keys, counted)
    leads = new_leads(rows, keys, first_sends)
    return (counts.join(leads, keys, "left")
            .withColumn("new_leads", F.coalesce("new_leads", F.lit(0).cast("bigint"))))


def scoped_rows(activities: DataFrame,
                patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                first: dt.date | None = None, last: dt.date | None = None,
                midnight_only: bool = False) -> DataFrame:
    """Valid-time rows of matching campaigns, optionally within [first, last] dates,
    labelled with their week_ending."""
    ts = F.col("created_at")
    cond = ts.isNotNull()
    if first is not None:
        cond = cond & (ts >= ntz_literal(first))
        if "event_date" in activities.columns:
            cond = cond & (F.col("event_date") >= F.lit(first))
    if last is not None:
        cond = cond & (ts < ntz_literal(last + dt.timedelta(days=1)))
        if "event_date" in activities.columns:
            cond = cond & (F.col("event_date") <= F.lit(last))
    if midnight_only:
        cond = cond & is_midnight(ts)
    cond = cond & campaign_matches("campaign_name", patterns)
    return activities.filter(cond).withColumn("week_ending", week_ending(ts))


def weekly_metrics(activities: DataFrame, first_sends: DataFrame | None = None,
                   patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                   first: dt.date | None = None, last: dt.date | None = None,
                   midnight_only: bool = False) -> DataFrame:
    """(week_ending, emails_sent, replies, li_requests_sent, li_messages_sent, new_leads)."""
    if first_sends is None:
        first_sends = first_send_by_lead(activities)
    rows = scoped_rows(activities, patterns, first, last, midnight_only)
    return campaign_metrics(rows, ["week_ending"], first_sends)


def lookback_rows(activities: DataFrame, as_of: dt.date | str,
                  patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """In-scope rows for ``as_of``: matching campaigns, valid times from the lookback on."""
    rows = scoped_rows(activities, patterns)
    return rows.filter(lookback_condition(rows, as_of))


def activity_by_week(activities: DataFrame, as_of: dt.date | str,
                     patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """Weekly counts of the four counted types for in-scope rows from the lookback on."""
    return type_counts(lookback_rows(activities, as_of, patterns), ["week_ending"])


def new_leads_by_week(activities: DataFrame, as_of: dt.date | str,
                      first_sends: DataFrame | None = None,
                      patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """Weekly count of new leads among in-scope rows from the lookback on.

    Every week holding an in-scope row appears, with 0 when none is new.
    """
    if first_sends is None:
        first_sends = first_send_by_lead(activities)
    rows = lookback_rows(activities, as_of, patterns)
    weeks = rows.groupBy("week_ending").agg(F.count(F.lit(1)).alias("_rows"))
    leads = new_leads(rows, ["week_ending"], first_sends)
    return (weeks.join(leads, "week_ending", "left")
            .select("week_ending", F.coalesce("new_leads", F.lit(0).cast("bigint")).alias("new_leads")))


def current_week_total(activities: DataFrame, as_of: dt.date | str,
                       patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """One row: in-scope rows of the four counted types in the week of ``as_of``.

    NULL when no in-scope row falls in the week, 0 when rows exist but none
    has a counted type.
    """
    start = week_start_of(as_of)
    rows = scoped_rows(activities, patterns, start, week_ending_of(as_of))
    rows = rows.filter(lookback_condition(rows, as_of))
    counted = F.col("activity_type").isin(list(settings.COUNTED_TYPES.values()))
    return rows.agg(
        F.when(F.count(F.lit(1)) > 0, F.count_if(counted)).alias("current_week_total"))


def week_count(activities: DataFrame, as_of: dt.date | str, activity_type: str,
               patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """One row, ``count``: in-scope rows of one type in the week of ``as_of``.

    NULL when no in-scope row falls in the week, 0 when none has the type. Reads the
    week's rows only and keeps no row per address.
    """
    rows = scoped_rows(activities, patterns, week_start_of(as_of), week_ending_of(as_of))
    return rows.agg(F.when(F.count(F.lit(1)) > 0, F.count_if(F.col("activity_type") == activity_type)).alias("count"))
