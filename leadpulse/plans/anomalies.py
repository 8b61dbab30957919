"""Daily metric anomalies against a learned weekday baseline.

The outreach volume has a strong weekly rhythm (weekends are quiet), so each
day is compared with the same weekday of the previous weeks, not with the day
before. For every metric and day: the value, the mean and standard deviation
of that weekday over the ``history_weeks`` before it, a z-score, a flag and
its direction. Drops are what broken sends or syncs look like: a day is
flagged as a drop when enough history exists, the baseline is active, and the
value is ``z_threshold`` deviations below it or under ``drop_ratio`` of it
(a zero always is). Volume grows over time, so a spike needs both
``spike_z`` deviations and more than ``spike_ratio`` times the baseline,
which is what a doubled load or a runaway sequence looks like.

Days without any row appear with value 0 (from a calendar spine between the
first and last day of the data), because a missing day is the strongest
signal of all. The daily series are small aggregates; the windows partition
them by (metric, weekday).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import as_date, campaign_matches
from leadpulse.operators.campaigns import first_send_by_lead
from leadpulse.operators.filters import reply, successful_dm
from leadpulse.operators.sequences import tracked_sequences

METRICS = ("emails_sent", "replies", "new_leads", "li_requests_sent", "li_messages_sent",
           "unique_x_dms", "x_responses")


def daily_campaign_metrics(activities: DataFrame,
                           patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> DataFrame:
    """(day, emails_sent, replies, li_requests_sent, li_messages_sent, new_leads) per wall-clock day."""
    rows = activities.filter(F.col("created_at").isNotNull()
                             & campaign_matches("campaign_name", patterns))
    counts = rows.groupBy(F.to_date("created_at").alias("day")).agg(
        *[F.count_if(F.col("activity_type") == t).alias(n) for n, t in settings.COUNTED_TYPES.items()])
    sends = (rows.filter((F.col("activity_type") == settings.EMAIL_SENT) & F.col("email").isNotNull())
             .groupBy(F.to_date("created_at").alias("day"), "email")
             .agg(F.min("created_at").alias("_first_in_day")))
    leads = (sends.join(first_send_by_lead(activities), "email")
             .filter(F.col("_first_in_day") == F.col("first_sent_at"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new_leads")))
    return counts.join(leads, "day", "left")


def daily_x_metrics(actions: DataFrame, sequences: DataFrame, as_of: dt.date | str,
                    accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """(day, unique_x_dms, x_responses): distinct leads per day in tracked sequences of sync as_of."""
    tracked = tracked_sequences(sequences, as_of, accounts).select("uuid")
    rows = (actions.filter((F.col("updated_date") == F.lit(as_date(as_of))) & (successful_dm() | reply()))
            .join(tracked, F.col("sequence_id") == tracked["uuid"], "left_semi"))
    per_lead = (rows.filter(F.col("lead_id").isNotNull())
                .groupBy(F.to_date("created_at").alias("day"), "lead_id")
                .agg(F.max(F.coalesce(successful_dm().cast("int"), F.lit(0))).alias("_dm"),
                     F.max(F.coalesce(reply().cast("int"), F.lit(0))).alias("_reply")))
    return per_lead.groupBy("day").agg(F.sum("_dm").cast("bigint").alias("unique_x_dms"),
                                       F.sum("_reply").cast("bigint").alias("x_responses"))


def daily_metric_anomalies(activities: DataFrame, actions: DataFrame, sequences: DataFrame,
                           as_of: dt.date | str, history_weeks: int = 8,
                           min_history: int = 4, z_threshold: float = 3.0,
                           drop_ratio: float = 0.5, spike_z: float = 4.0,
                           spike_ratio: float = 2.0, active_mean: float = 5.0) -> DataFrame:
    """(day, metric, value, baseline_mean, baseline_std, z_score, is_anomaly, direction) up to ``as_of``."""
    spark: SparkSession = activities.sparkSession
    as_of = as_date(as_of)
    campaign = daily_campaign_metrics(activities)
    x = daily_x_metrics(actions, sequences, as_of)
    scoped = activities.filter(campaign_matches("campaign_name", settings.CAMPAIGN_PATTERNS))
    bounds = scoped.select(F.to_date("created_at").alias("day")).unionByName(x.select("day"))
    first_day = bounds.filter(F.col("day") <= F.lit(as_of)).agg(F.min("day")).first()[0]
    if first_day is None:
        schema = ("day date, metric string, value bigint, baseline_mean double, "
                  "baseline_std double, z_score double, is_anomaly boolean, direction string")
        return spark.createDataFrame([], schema)
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(as_of))).alias("day"))
    wide = spine.join(campaign, "day", "left").join(x, "day", "left")
    stack = ", ".join(f"'{m}', coalesce({m}, 0L)" for m in METRICS)
    long = wide.selectExpr("day", f"stack({len(METRICS)}, {stack}) AS (metric, value)")
    past = (Window.partitionBy("metric", F.dayofweek("day")).orderBy("day")
            .rowsBetween(-history_weeks, -1))
    scored = (long
              .withColumn("baseline_mean", F.avg("value").over(past))
              .withColumn("baseline_std", F.stddev_samp("value").over(past))
              .withColumn("_n", F.count("value").over(past)))
    z = F.when(F.col("baseline_std") > 0,
               (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std"))
    value, mean = F.col("value"), F.col("baseline_mean")
    enough = (F.col("_n") >= min_history) & (mean >= active_mean)
    drop = enough & (F.coalesce(z <= -z_threshold, F.lit(False)) | (value < mean * drop_ratio))
    spike = enough & F.coalesce(z >= spike_z, F.lit(False)) & (value > mean * spike_ratio)
    direction = F.when(drop, F.lit("drop")).when(spike, F.lit("spike"))
    return scored.select("day", "metric", "value", "baseline_mean", "baseline_std",
                         z.alias("z_score"), (drop | spike).alias("is_anomaly"),
                         direction.alias("direction"))
