"""How likely each mailed lead is to reply from a date on, learned from what came before it.

The history of every lead is summed up twice: as it stood at the date, and as it stood
some weeks earlier. A logistic regression learns from the earlier state who replied in
those weeks and scores the later one. Nothing that happened at or after the date takes
part; it only tells afterwards how good the scores were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import as_date, ntz_literal, wall_micros
from leadpulse.operators.campaigns import is_send

RECENT_DAYS = 14
DAY = 86_400_000_000


def history_features(day: dt.date) -> dict[str, Column]:
    """Aggregates over one lead's activities that describe its history before 00:00 of ``day``.

    Counts and days enter as logarithms, so that a busy lead does not outweigh all others.
    """
    ts = F.col("created_at")
    past = ts < ntz_literal(day)
    recent = past & (ts >= ntz_literal(day - dt.timedelta(days=RECENT_DAYS)))
    now = wall_micros(F.lit(day).cast("timestamp_ntz"))

    def days_since(latest: Column) -> Column:
        return F.log1p(F.coalesce((now - wall_micros(latest)) / DAY, F.lit(3650.0)))

    counts = {t: F.count_if(past & (F.col("activity_type") == t)) for t in settings.DOCUMENTED_ACTIVITY_TYPES}
    counts["recent"] = F.count_if(recent)
    features = {name: F.log1p(count) for name, count in counts.items()}
    features["last_activity"] = days_since(F.max(F.when(past, ts)))
    features["last_send"] = days_since(F.max(F.when(past & is_send(), ts)))
    features["steps"] = F.coalesce(F.max(F.when(past, F.col("sequence_step"))), F.lit(0)).cast("double")
    return features


def lead_histories(activities: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """One row per address mailed before ``cutoff``: its state then and ``horizon_days`` earlier.

    ``learn`` holds the earlier state, null for leads first mailed later, and
    ``answered`` whether a reply came in between. ``replied`` is the later outcome.
    """
    earlier = cutoff - dt.timedelta(days=horizon_days)
    ts, reply = F.col("created_at"), F.col("activity_type") == settings.EMAIL_REPLIED
    first_send = F.min(F.when(is_send(), ts))
    states = {name: F.array(*history_features(day).values()) for name, day in (("learn", earlier), ("now", cutoff))}
    answered = reply & (ts >= ntz_literal(earlier)) & (ts < ntz_literal(cutoff))
    return (activities.filter(F.col("email").isNotNull() & ts.isNotNull()).groupBy("email")
            .agg(first_send.alias("first_send"), states["now"].alias("now"),
                 F.when(first_send < ntz_literal(earlier), states["learn"]).alias("learn"),
                 (F.count_if(answered) > 0).cast("double").alias("answered"),
                 (F.count_if(reply & (ts >= ntz_literal(cutoff))) > 0).alias("replied"))
            .filter(F.col("first_send") < ntz_literal(cutoff)).drop("first_send"))


def reply_scores(histories: DataFrame, regularisation: float = 0.001) -> DataFrame:
    """(email, score, replied) for rows of :func:`lead_histories`; scores lie between 0 and 1.

    ``histories`` is read several times, so pass a stored table. If the weeks to learn
    from have no reply, or nothing but replies, every lead gets the share of replies.
    """
    size = len(history_features(dt.date(2000, 1, 1)))

    def vectors(rows: DataFrame, state: str) -> DataFrame:
        names = [f"f{n}" for n in range(size)]
        flat = rows.withColumns({name: F.col(state)[n] for n, name in enumerate(names)})
        return VectorAssembler(inputCols=names, outputCol="features").transform(flat).drop(*names)

    known = histories.filter(F.col("learn").isNotNull())
    share = known.agg(F.avg("answered")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return histories.select("email", F.lit(share).alias("score"), "replied")
    model = LogisticRegression(labelCol="answered", regParam=regularisation).fit(vectors(known, "learn"))
    scored = model.transform(vectors(histories, "now"))
    # Sums in another order may differ in the last digits.
    return scored.select("email", F.round(vector_to_array("probability")[1], 9).alias("score"), "replied")
