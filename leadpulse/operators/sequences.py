"""X sequence metrics: tracked sequences, semi joins and distinct-lead counts.

A lead is a ``lead_id``. Distinct-lead counts are computed in two steps, flags
per (key, lead) and then sums per key, each with a map-side partial
aggregation, rather than as several ``count(distinct)`` that would duplicate
every row through an ``Expand``. A hot lead or sequence is thereby reduced to
one row per task before the shuffle.

Sequence definitions are a dimension table. Joins against it are written as
plain semi or equi joins so Spark's size statistics (and adaptive execution at
runtime) decide between a broadcast and a shuffle join; nothing is broadcast on
an unchecked assumption about its size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import as_date, ntz_literal, week_ending, week_start_of
from leadpulse.operators.filters import (
    filter_accounts,
    filter_current_week,
    filter_updated_on,
    reply,
    successful_dm,
)


def dm_flag() -> Column:
    return F.coalesce(successful_dm().cast("int"), F.lit(0))


def reply_flag() -> Column:
    return F.coalesce(reply().cast("int"), F.lit(0))


def project_lead_weeks(actions: DataFrame) -> DataFrame:
    """(lead_id, week_ending) per action: the reusable input of the X metrics."""
    return actions.select("lead_id", week_ending("created_at").alias("week_ending"))


def tracked_sequences(sequences: DataFrame, as_of: dt.date | str,
                      accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """Sequence rows of the tracked accounts seen by the sync of ``as_of``."""
    return filter_updated_on(filter_accounts(sequences, accounts), as_of)


def semi_join_sequences(actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
                        accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """Actions whose sequence is tracked on ``as_of``.

    A semi join: repeated uuids never multiply rows and null ids never match.
    The action's own updated_date is not tested here.
    """
    tracked = tracked_sequences(sequences, as_of, accounts).select("uuid")
    return actions.join(tracked, actions["sequence_id"] == tracked["uuid"], "left_semi")


def distinct_leads(actions: DataFrame) -> DataFrame:
    """One row: distinct non-null lead_id over all actions (0 when empty)."""
    return actions.agg(F.count_distinct("lead_id").alias("distinct_leads"))


def lead_reach(rows: DataFrame, keys: Sequence[str],
               dm_name: str = "unique_x_dms", reply_name: str = "x_responses") -> DataFrame:
    """Per key: distinct non-null leads with a successful DM and with a reply.

    Only DM or reply rows are considered; a key appears when it holds at least
    one of them, even if its leads are all null.
    """
    per_lead = (rows
                .filter(successful_dm() | reply())
                .groupBy(*keys, "lead_id")
                .agg(F.max(dm_flag()).alias("_dm"), F.max(reply_flag()).alias("_reply")))
    known = F.col("lead_id").isNotNull()
    return per_lead.groupBy(*keys).agg(
        F.count_if(known & (F.col("_dm") == 1)).alias(dm_name),
        F.count_if(known & (F.col("_reply") == 1)).alias(reply_name))


def x_reach_for_dates(actions: DataFrame, sequences: DataFrame,
                      dates: Sequence[dt.date],
                      accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """(as_of, unique_x_dms, x_responses) for each report date that has qualifying rows.

    For a date d: actions of sync d, in sequences of the tracked accounts seen
    by sync d, dated in the week of d. All dates are computed by one plan; the
    sync date is part of every key, so the semi join matches a row only with
    sequences of its own sync.
    """
    dates = sorted({as_date(d) for d in dates})
    lo, hi = week_start_of(dates[0]), week_start_of(dates[-1]) + dt.timedelta(days=7)
    tracked = (filter_accounts(sequences, accounts)
               .filter(F.col("updated_date").isin(dates))
               .select(F.col("uuid"), F.col("updated_date").alias("_sync")))
    rows = (actions
            .filter(F.col("updated_date").isin(dates)
                    & (F.col("created_at") >= ntz_literal(lo))
                    & (F.col("created_at") < ntz_literal(hi))
                    & (successful_dm() | reply()))
            .filter(week_ending("created_at") == week_ending("updated_date")))
    rows = rows.join(tracked,
                     (rows["sequence_id"] == tracked["uuid"])
                     & (rows["updated_date"] == tracked["_sync"]),
                     "left_semi")
    return lead_reach(rows.withColumnRenamed("updated_date", "as_of"), ["as_of"])


def x_reach(actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
            accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """One row (unique_x_dms, x_responses) for the week of ``as_of``; 0, never NULL.

    A global aggregation always yields its one row, so no join to the date is needed.
    """
    rows = filter_current_week(synced_tracked_actions(actions, sequences, as_of, accounts), as_of)
    return lead_reach(rows, [])


def synced_tracked_actions(actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
                           accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """Actions of sync ``as_of`` in sequences tracked on ``as_of``."""
    return semi_join_sequences(filter_updated_on(actions, as_of), sequences, as_of, accounts)


def x_weekly_series(actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
                    accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """(week_ending, unique_x_dms, x_responses) over all history as seen by sync ``as_of``."""
    rows = synced_tracked_actions(actions, sequences, as_of, accounts)
    return lead_reach(rows.withColumn("week_ending", week_ending("created_at")), ["week_ending"])


def x_reach_by_account(actions: DataFrame, sequences: DataFrame,
                       as_of: dt.date | str) -> DataFrame:
    """(account_id, week_ending, unique_x_dms, x_responses) for every account.

    Actions are first reduced to one flag row per (sequence, week, lead); only
    those rows meet the (uuid, account) pairs, so a hot sequence never sends
    its raw rows through the join.
    """
    accounts = (filter_updated_on(sequences, as_of)
                .select("uuid", "account_id").distinct())
    per_seq = (filter_updated_on(actions, as_of)
               .filter(F.col("sequence_id").isNotNull() & (successful_dm() | reply()))
               .groupBy("sequence_id", week_ending("created_at").alias("week_ending"), "lead_id")
               .agg(F.max(dm_flag()).alias("_dm"), F.max(reply_flag()).alias("_reply")))
    joined = per_seq.join(accounts, per_seq["sequence_id"] == accounts["uuid"])
    per_lead = (joined.groupBy("account_id", "week_ending", "lead_id")
                .agg(F.max("_dm").alias("_dm"), F.max("_reply").alias("_reply")))
    known = F.col("lead_id").isNotNull()
    return per_lead.groupBy("account_id", "week_ending").agg(
        F.count_if(known & (F.col("_dm") == 1)).alias("unique_x_dms"),
        F.count_if(known & (F.col("_reply") == 1)).alias("x_responses"))


def x_reach_by_sequence(actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
                        accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """(uuid, account_id, unique_x_dms, x_responses) per tracked sequence, zeros included."""
    tracked = (tracked_sequences(sequences, as_of, accounts)
               .groupBy("uuid").agg(F.min("account_id").alias("account_id")))
    rows = filter_current_week(filter_updated_on(actions, as_of), as_of)
    reach = lead_reach(rows.filter(F.col("sequence_id").isNotNull()), ["sequence_id"])
    joined = tracked.join(reach, tracked["uuid"] == reach["sequence_id"], "left")
    return joined.select(
        "uuid", "account_id",
        F.coalesce("unique_x_dms", F.lit(0).cast("bigint")).alias("unique_x_dms"),
        F.coalesce("x_responses", F.lit(0).cast("bigint")).alias("x_responses"))


def sequence_reply_funnel(actions: DataFrame, sequences: DataFrame,
                          as_of: dt.date | str) -> DataFrame:
    """Per sequence of sync ``as_of``: leads messaged, replying, and replying after a DM.

    A lead replied after a DM when its latest reply row is at or after its
    earliest successful DM row in that sequence.
    """
    seqs = (filter_updated_on(sequences, as_of)
            .groupBy("uuid").agg(F.min("account_id").alias("account_id")))
    per_lead = (filter_updated_on(actions, as_of)
                .filter(F.col("sequence_id").isNotNull() & F.col("lead_id").isNotNull()
                        & (successful_dm() | reply()))
                .groupBy("sequence_id", "lead_id")
                .agg(F.min(F.when(successful_dm(), F.col("created_at"))).alias("_first_dm"),
                     F.max(F.when(reply(), F.col("created_at"))).alias("_last_reply")))
    dm, rep = F.col("_first_dm").isNotNull(), F.col("_last_reply").isNotNull()
    funnel = per_lead.groupBy("sequence_id").agg(
        F.count_if(dm).alias("dm_leads"),
        F.count_if(rep).alias("replied_leads"),
        F.count_if(dm & rep & (F.col("_last_reply") >= F.col("_first_dm"))).alias("replied_after_dm"))
    joined = seqs.join(funnel, seqs["uuid"] == funnel["sequence_id"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "uuid", "account_id",
        F.coalesce("dm_leads", zero).alias("dm_leads"),
        F.coalesce("replied_leads", zero).alias("replied_leads"),
        F.coalesce("replied_after_dm", zero).alias("replied_after_dm"))


def dm_failure_reasons(actions: DataFrame) -> DataFrame:
    """(week_ending, error_message, failed_dms, failed_leads) over failed DM actions."""
    failed = actions.filter((F.col("action_type") == settings.DM_ACTION)
                            & (F.col("status") == settings.DM_FAILED))
    return (failed
            .groupBy(week_ending("created_at").alias("week_ending"), "error_message")
            .agg(F.count(F.lit(1)).alias("failed_dms"),
                 F.count_distinct("lead_id").alias("failed_leads")))
