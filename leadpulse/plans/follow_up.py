"""What became of the outreach: funnels per step, replies of new leads, unwanted sends, week on week."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import as_date, campaign_matches, ntz_literal, week_ending, week_start_of
from leadpulse.operators.campaigns import campaign_metrics, first_send_by_lead, is_send
from leadpulse.operators.filters import reply, successful_dm
from leadpulse.operators.quality import normalized_email
from leadpulse.operators.sequences import semi_join_sequences
from leadpulse.plans.reports import DAILY_COLUMNS, NEUTRAL_COLUMNS, one_row

FUNNEL_TYPES = {
    "leads_sent": "emailsSent", "leads_opened": "emailsOpened", "leads_clicked": "emailsClicked",
    "leads_replied": "emailsReplied", "leads_bounced": "emailsBounced", "leads_unsubscribed": "emailsUnsubscribed",
}


def email_step_funnel(activities: DataFrame) -> DataFrame:
    """Distinct addresses per campaign and step with a row of each email activity type."""
    step = ["campaign_id", "sequence_step"]
    flags = [F.max((F.col("activity_type") == kind).cast("int")).alias(name) for name, kind in FUNNEL_TYPES.items()]
    per_lead = (activities.filter(F.col("activity_type").isin(list(FUNNEL_TYPES.values())))
                .groupBy(*step, "email").agg(*flags))
    known = F.col("email").isNotNull()
    return per_lead.groupBy(*step).agg(*[F.count_if(known & (F.col(name) == 1)).alias(name) for name in FUNNEL_TYPES])


def new_lead_reply_cohorts(activities: DataFrame,
                           patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """New leads per week of their first send and whole weeks until they replied (null: no reply)."""
    sent_at = F.col("created_at")
    known = F.col("email").isNotNull() & sent_at.isNotNull()
    leads = (activities.filter(is_send() & known).groupBy("email")
             .agg(F.min("created_at").alias("first_sent_at"),
                  F.min(F.when(campaign_matches("campaign_name", patterns), sent_at)).alias("_followed"))
             .filter("first_sent_at = _followed"))
    replies = (activities.filter((F.col("activity_type") == settings.EMAIL_REPLIED) & known)
               .select("email", sent_at.alias("_reply"))
               .join(leads, "email").filter("_reply >= first_sent_at")
               .groupBy("email").agg(F.min("_reply").alias("_reply")))
    week = week_ending("first_sent_at")
    weeks = (F.datediff(week_ending("_reply"), week) / 7).cast("int")
    return (leads.join(replies, "email", "left")
            .groupBy(week.alias("week_ending"), weeks.alias("weeks_to_reply")).agg(F.count("*").alias("leads")))


def sends_after_unsubscribe(activities: DataFrame) -> DataFrame:
    """Each email sent later than its address's first unsubscribe; spellings of an address count as one."""
    timed = activities.filter(F.col("email").isNotNull() & F.col("created_at").isNotNull())
    gone = (timed.filter(F.col("activity_type") == "emailsUnsubscribed")
            .groupBy(normalized_email("email").alias("_address"))
            .agg(F.min("created_at").alias("unsubscribed_at")))
    sends = timed.filter(is_send()).select("activity_id", "email", "campaign_id", F.col("created_at").alias("sent_at"))
    return (sends.withColumn("_address", normalized_email("email")).join(gone, "_address")
            .filter("sent_at > unsubscribed_at").drop("_address").distinct())


def report_vs_last_week(activities: DataFrame, actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
                        patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                        accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """The daily report's metrics from Sunday to ``as_of`` beside the same days a week earlier."""
    as_of, week = as_date(as_of), dt.timedelta(days=7)
    start, end = week_start_of(as_of), as_of + dt.timedelta(days=1)
    at = F.col("created_at")
    span = (F.when((at >= ntz_literal(start)) & (at < ntz_literal(end)), F.lit("this_week"))
            .when((at >= ntz_literal(start - week)) & (at < ntz_literal(end - week)), F.lit("last_week")))
    both = (at >= ntz_literal(start - week)) & (at < ntz_literal(end))
    rows = (activities.filter(both & campaign_matches("campaign_name", patterns))
            .withColumn("span", span).filter("span is not null"))
    campaign = campaign_metrics(rows, ["span"], first_send_by_lead(activities))
    leads = (semi_join_sequences(actions.filter(both & (F.col("updated_date") == F.lit(as_of))
                                                & F.col("lead_id").isNotNull() & (successful_dm() | reply())),
                                 sequences, as_of, accounts)
             .withColumn("span", span).filter("span is not null").groupBy("span", "lead_id")
             .agg(F.max(F.coalesce(successful_dm(), F.lit(False)).cast("int")).alias("unique_x_dms"),
                  F.max(F.coalesce(reply(), F.lit(False)).cast("int")).alias("x_responses")))
    spans, x_names = ("this_week", "last_week"), NEUTRAL_COLUMNS[5:]
    wide = one_row(
        campaign.agg(*[F.max(F.when(F.col("span") == s, F.col(c))).alias(f"{c}_{s}")
                       for c in NEUTRAL_COLUMNS[:5] for s in spans]),
        leads.agg(*[F.coalesce(F.sum(F.when(F.col("span") == s, F.col(c))), F.lit(0)).alias(f"{c}_{s}")
                    for c in x_names for s in spans]))
    stacked = ", ".join(f"'{name}', {c}_this_week, {c}_last_week" for name, c in zip(DAILY_COLUMNS, NEUTRAL_COLUMNS))
    change = F.col("this_week") - F.col("last_week")
    return (wide.selectExpr(f"stack({len(DAILY_COLUMNS)}, {stacked}) AS (metric, this_week, last_week)")
            .withColumn("change", change)
            .withColumn("change_ratio", F.when(F.col("last_week") != 0, change / F.col("last_week"))))
