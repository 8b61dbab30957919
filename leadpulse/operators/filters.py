"""Row filters of the outreach metrics.

Every filter returns the input rows that pass, all columns unchanged and
repeated rows kept. Activity filters accept the raw export (created_at as
text) or the typed table (created_at as a wall time); invalid times never pass
a time filter. Bounds are computed on the driver from the report date and
written as literals, so range tests on a typed ``created_at`` or an
``event_date`` partition column reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse import settings
from leadpulse.functions.time import (
    as_date,
    campaign_matches,
    is_midnight,
    lookback_start,
    ntz_literal,
    parse_wall_time,
    to_utc,
    week_start_of,
)


def wall_time(df: DataFrame, column: str = "created_at") -> Column:
    """The wall time of ``column``: parsed when stored as text, as is otherwise."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return parse_wall_time(column)
    return F.col(column)


def _date_range(df: DataFrame, ts: Column, first: dt.date, last: dt.date) -> Column:
    """``first <= date(ts) <= last`` as a half-open timestamp range.

    When the frame carries an ``event_date`` partition column the same range is
    applied to it too, so whole partitions outside it are never listed.
    """
    cond = (ts >= ntz_literal(first)) & (ts < ntz_literal(last + dt.timedelta(days=1)))
    if "event_date" in df.columns:
        cond = cond & F.col("event_date").between(F.lit(first), F.lit(last))
    return cond


def filter_campaigns(activities: DataFrame,
                     patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """Keep activities whose campaign name contains a pattern, case-sensitive."""
    return activities.filter(campaign_matches("campaign_name", patterns))


def lookback_condition(df: DataFrame, as_of: dt.date | str,
                       days: int = settings.LOOKBACK_DAYS,
                       zone: str = settings.SOURCE_ZONE) -> Column:
    """Wall time read in ``zone`` is at or after 00:00 UTC of ``as_of - days``."""
    ts = wall_time(df)
    bound = lookback_start(as_of, days)
    # Zone offsets stay within a day, so this looser test on the stored column is
    # implied by the exact one; it is the part a scan can prune with.
    coarse = ts >= ntz_literal(bound - dt.timedelta(days=1))
    return coarse & (to_utc(ts, zone) >= ntz_literal(bound))


def filter_lookback(activities: DataFrame, as_of: dt.date | str,
                    days: int = settings.LOOKBACK_DAYS,
                    zone: str = settings.SOURCE_ZONE) -> DataFrame:
    """Keep activities from 00:00 UTC of ``as_of - days`` on; no upper bound."""
    return activities.filter(lookback_condition(activities, as_of, days, zone))


def current_week_condition(df: DataFrame, as_of: dt.date | str,
                           column: str = "created_at") -> Column:
    """The date of ``column`` lies in the Sunday-to-Saturday week of ``as_of``."""
    start = week_start_of(as_of)
    return _date_range(df, wall_time(df, column), start, start + dt.timedelta(days=6))


def filter_current_week(df: DataFrame, as_of: dt.date | str,
                        column: str = "created_at") -> DataFrame:
    """Keep rows whose date falls in the week of ``as_of``, later days included."""
    return df.filter(current_week_condition(df, as_of, column))


def filter_current_week_literal(activities: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Keep rows stamped exactly at midnight of a day in the week of ``as_of``.

    This is how a timestamp week key compares with a date: only midnight rows
    equal it. It reproduces the report's historical behaviour.
    """
    ts = wall_time(activities)
    return activities.filter(current_week_condition(activities, as_of) & is_midnight(ts))


def filter_accounts(sequences: DataFrame,
                    accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """Keep sequences run by the tracked X accounts; older copies kept too."""
    return sequences.filter(F.col("account_id").isin(list(accounts)))


def filter_updated_on(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Keep rows seen by the sync of ``as_of``; null dates fail."""
    return df.filter(F.col("updated_date") == F.lit(as_date(as_of)))


def successful_dm() -> Column:
    return ((F.col("action_type") == settings.DM_ACTION)
            & (F.col("status") == settings.DM_SUCCESS))


def reply() -> Column:
    return F.col("trigger_type") == settings.REPLY_TRIGGER


def filter_successful_dms(actions: DataFrame) -> DataFrame:
    """Keep successful DM actions, exact case."""
    return actions.filter(successful_dm())


def filter_replies(actions: DataFrame) -> DataFrame:
    """Keep actions that recorded a reply, whatever their type and status."""
    return actions.filter(reply())
