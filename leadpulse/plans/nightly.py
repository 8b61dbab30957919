"""What each run of a nightly schedule knew, for all runs of many nights in one plan.

Activity rows keep arriving between runs, so every run sees a few more of them. A row
is placed once, at the first run that sees it; everything a run reports is then a sum
over the runs up to it. Counts add up directly. New leads do so as steps: a lead
counts for the week of its first send as known so far, and when an earlier send
arrives, one run takes the lead from the old week and gives it to the new one. The
activities are read twice however many runs there are, and a busy address takes one
row per run at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import as_date, campaign_matches, week_ending, week_ending_of, week_start_of
from leadpulse.operators.campaigns import is_send, scoped_rows
from leadpulse.operators.sequences import x_reach_for_dates
from leadpulse.plans.reports import NEUTRAL_COLUMNS, date_range

DAY = 86_400_000_000
MINUTE = 60_000_000


def schedule(first: dt.date, last: dt.date, runs: int, minutes: int) -> list[tuple]:
    """(run_at, as_of, run, week_ending) of every run; runs are numbered over all nights."""
    midnight = dt.time(tzinfo=dt.timezone.utc)
    return [(dt.datetime.combine(day, midnight) + dt.timedelta(minutes=minutes * slot), day, night * runs + slot, week_ending_of(day))
            for night, day in enumerate(date_range(first, last)) for slot in range(runs)]


def first_run_after(arrival: str, first: dt.date, runs: int, minutes: int) -> Column:
    """Number of the earliest run at or after an arrival time; null if the time is null."""
    start = int(dt.datetime.combine(first, dt.time(tzinfo=dt.timezone.utc)).timestamp()) * 1_000_000
    since = F.unix_micros(arrival) - start
    night = F.floor(since / DAY)
    slot = F.ceil((since - night * DAY) / (minutes * MINUTE))
    # Rows that land after a night's last run wait for the next night.
    run = night * runs + F.least(slot, F.lit(runs))
    return F.when(since.isNotNull(), F.greatest(run, F.lit(0)))


def _lead_steps(arrived: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """(week_ending, run, new_leads): by how much each run changes a week's number of new leads."""
    outside = (~F.coalesce(campaign_matches("campaign_name", patterns), F.lit(False))).cast("int")
    known = Window.partitionBy("email").orderBy("run")
    # The smallest pair is the earliest send; at equal times one of a followed campaign wins.
    firsts = (arrived.filter(is_send() & F.col("email").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("email", "run").agg(F.min(F.struct("created_at", outside.alias("outside"))).alias("send"))
              .withColumn("first", F.min("send").over(known))
              .withColumn("before", F.lag("first").over(known)))

    def week(send: str) -> Column:
        return F.when(F.col(f"{send}.outside") == 0, week_ending(f"{send}.created_at"))

    steps = F.array(F.struct(week("first").alias("week_ending"), F.lit(1).alias("new_leads")),
                    F.struct(week("before").alias("week_ending"), F.lit(-1).alias("new_leads")))
    return (firsts.select("run", F.explode(steps).alias("step")).select("run", "step.*")
            .filter(F.col("week_ending").isNotNull())
            .groupBy("week_ending", "run").agg(F.sum("new_leads").alias("new_leads")))


def nightly_runs(activities: DataFrame, actions: DataFrame, sequences: DataFrame,
                 first: dt.date | str, last: dt.date | str,
                 runs: int = settings.RUNS_A_NIGHT, minutes: int = settings.MINUTES_BETWEEN_RUNS,
                 patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                 accounts: Iterable[int] = settings.TRACKED_ACCOUNTS) -> DataFrame:
    """``run_at``, ``as_of`` and the seven metrics under neutral names, one row per scheduled run.

    Campaign metrics cover the activities that had arrived by the run and are NULL
    until one of the week has. The sequence tables carry no time of arrival, so all
    runs of a night report the same X metrics.
    """
    first, last = as_date(first), as_date(last)
    plan = schedule(first, last, runs, minutes)
    planned = activities.sparkSession.createDataFrame(plan, "run_at timestamp, as_of date, run long, week_ending date")
    arrived = (activities.withColumn("run", first_run_after("ingested_at", first, runs, minutes))
               .filter(F.col("run") < len(plan)))
    rows = scoped_rows(arrived, patterns, week_start_of(first), week_ending_of(last))
    counts = rows.groupBy("week_ending", "run").agg(
        F.count("*").alias("rows"), *[F.count_if(F.col("activity_type") == t).alias(name) for name, t in settings.COUNTED_TYPES.items()])
    changes = (counts.unionByName(_lead_steps(arrived, patterns), allowMissingColumns=True)
               .unionByName(planned, allowMissingColumns=True))
    # At most a few rows a run and week are left here.
    so_far = Window.partitionBy("week_ending").orderBy("run").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    metrics = NEUTRAL_COLUMNS[:5]
    sums = changes.select("run_at", "as_of", F.sum("rows").over(so_far).alias("rows"),
                          *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in metrics])
    reach = x_reach_for_dates(actions, sequences, date_range(first, last), accounts)
    return (sums.filter(F.col("run_at").isNotNull()).join(reach, "as_of", "left")
            .select("run_at", "as_of", *[F.when(F.col("rows") > 0, F.col(c)).alias(c) for c in metrics],
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in NEUTRAL_COLUMNS[5:]]))
