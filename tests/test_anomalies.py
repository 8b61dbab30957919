"""Weekday-baseline anomalies: a silent day after steady weeks is flagged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadpulse.plans.anomalies import daily_metric_anomalies

from tests import builders


def test_zero_day_on_an_active_weekday_is_flagged(spark):
    # Made-up steady volume: 10 sends every day for ten weeks, then one silent Wednesday.
    start = dt.date(2024, 7, 1)
    rows, aid = [], 0
    silent = dt.date(2024, 9, 4)
    for i in range(70):
        day = start + dt.timedelta(days=i)
        if day == silent:
            continue
        for k in range(10):
            aid += 1
            rows.append((aid, f"{day} 1{k % 10}:00:00", "emailsSent", f"l{aid}@x.test", "Web3"))
    acts = builders.activities(spark, rows)
    from leadpulse.sources.tables import type_activities

    out = daily_metric_anomalies(type_activities(acts), builders.actions(spark, []),
                                 builders.sequences(spark, []), start + dt.timedelta(days=69))
    flagged = out.filter(F.col("is_anomaly") & (F.col("metric") == "emails_sent")).collect()
    assert [(r.day, r.direction) for r in flagged] == [(silent, "drop")]
    assert out.filter((F.col("day") == F.lit(silent)) & (F.col("metric") == "emails_sent")).first().value == 0


def test_doubled_day_is_a_spike_and_growth_is_not(spark):
    # Made-up volume growing by one send a week, with one day loaded twice.
    start = dt.date(2024, 7, 1)
    doubled = dt.date(2024, 9, 5)
    rows, aid = [], 0
    for i in range(70):
        day = start + dt.timedelta(days=i)
        n = 10 + i // 7
        for k in range(n * (2 if day == doubled else 1) + (n if day == doubled else 0)):
            aid += 1
            rows.append((aid, f"{day} 10:00:00", "emailsSent", f"l{aid}@x.test", "Web3"))
    from leadpulse.sources.tables import type_activities

    out = daily_metric_anomalies(type_activities(builders.activities(spark, rows)),
                                 builders.actions(spark, []), builders.sequences(spark, []),
                                 start + dt.timedelta(days=69))
    flagged = out.filter(F.col("is_anomaly") & (F.col("metric") == "emails_sent")).collect()
    assert [(r.day, r.direction) for r in flagged] == [(doubled, "spike")]
