"""How outreach to a lead runs over time: days between emails, days until a reply, leads reached in any span.

Rows are first reduced to one per lead and calendar day. However many emails an address
gets, what has to be sorted or kept for it is bounded by the days of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leadpulse import settings
from leadpulse.functions.time import as_date, campaign_matches, ntz_literal
from leadpulse.operators.campaigns import is_send

# One row per day; ``leads`` is a sketch of the addresses mailed on it.
DAILY_LEADS = T.StructType([T.StructField("day", T.DateType()), T.StructField("leads", T.BinaryType())])
# Sketches of 2^14 registers are about 0.8 % off (one standard deviation) and take 16 KB at most.
SKETCH_SIZE = 14


def known_leads_until(activities: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows with an address and a valid time on or before ``as_of``, with their ``day``."""
    return (activities.filter(F.col("email").isNotNull() & (F.col("created_at") < ntz_literal(as_of + dt.timedelta(days=1))))
            .withColumn("day", F.col("created_at").cast("date")))


def lead_contact_gaps(activities: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per address: emails of all campaigns, and the days between one and the next.

    Emails of one day are gaps of 0 days, counted rather than listed.
    """
    as_of = as_date(as_of)
    days = (known_leads_until(activities.filter(is_send()), as_of)
            .groupBy("email", "day").agg(F.count_distinct("activity_id").alias("emails")))
    before = F.lag("day").over(Window.partitionBy("email").orderBy("day"))
    gap = F.datediff("day", before)
    gaps = days.select("email", "day", "emails", gap.alias("gap")).select("email", "day", F.explode(F.array(
        F.struct(F.col("gap"), F.col("gap").isNotNull().cast("long").alias("times")),
        F.struct(F.lit(0).alias("gap"), (F.col("emails") - 1).alias("times")))).alias("run")).select("email", "day", "run.*")
    happened = F.when(F.col("times") > 0, F.col("gap"))
    return gaps.groupBy("email").agg(
        (F.sum("times") + 1).alias("emails_sent"), F.min(happened).alias("shortest_gap"),
        F.percentile("gap", 0.5, F.col("times")).alias("median_gap"), F.max(happened).alias("longest_gap"),
        F.datediff(F.lit(as_of), F.max("day")).alias("days_since_last"))


def reply_survival(activities: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per campaign and days since the first email: the share of leads still without a reply.

    The product-limit estimate: leads without a reply count as open for as long as they
    were watched, up to ``as_of``, and leave the leads at risk after that.
    """
    as_of = as_date(as_of)
    replied = F.col("activity_type") == settings.EMAIL_REPLIED
    leads = (known_leads_until(activities.filter(is_send() | replied), as_of).groupBy("campaign_id", "email")
             .agg(F.min(F.when(is_send(), F.col("day"))).alias("first"),
                  F.collect_set(F.when(replied, F.col("day"))).alias("replies"))
             .filter("first is not null")
             .withColumn("reply", F.array_min(F.filter("replies", lambda day: day >= F.col("first")))))
    per_day = (leads.groupBy("campaign_id", F.datediff(F.coalesce("reply", F.lit(as_of)), "first").alias("days"))
               .agg(F.count("reply").alias("replies"), F.count("*").alias("leads")))
    campaign = Window.partitionBy("campaign_id")
    at_risk = F.sum("leads").over(campaign.orderBy("days").rowsBetween(0, Window.unboundedFollowing))
    return (per_day.withColumn("at_risk", at_risk)
            .withColumn("open_share", F.product(1 - F.col("replies") / F.col("at_risk")).over(
                campaign.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)))
            .filter("replies > 0").select("campaign_id", "days", "replies", "at_risk", "open_share"))


def daily_lead_sketches(activities: DataFrame, patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """A sketch per day of the addresses that followed campaigns mailed."""
    sent = activities.filter(is_send() & F.col("email").isNotNull() & F.col("created_at").isNotNull()
                             & campaign_matches("campaign_name", patterns))
    return (sent.groupBy(F.col("created_at").cast("date").alias("day"))
            .agg(F.hll_sketch_agg("email", SKETCH_SIZE).alias("leads")))


def merge_lead_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per day; an address that is in several of them counts once."""
    return sketches.groupBy("day").agg(F.hll_union_agg("leads").alias("leads"))


def unique_leads(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """About how many different addresses were mailed in each span (``first_day``, ``last_day``, both included)."""
    days = spans.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    leads: Column = F.hll_sketch_estimate(F.hll_union_agg("leads"))
    return (days.join(sketches, "day", "left").groupBy("first_day", "last_day")
            .agg(F.coalesce(leads, F.lit(0)).cast("double").alias("unique_leads")))


def spans_within(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every span of days from ``first`` to ``last``."""
    days = (last - first).days + 1
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("first_day")).select(
        "first_day", F.explode(F.sequence("first_day", F.lit(last))).alias("last_day"))
