"""Reply scores: order leads by later replies, and never look at them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadpulse import jobs
from leadpulse.functions.time import as_date
from leadpulse.plans.reply_scores import lead_histories, reply_scores
from leadpulse.sources.tables import Tables, type_activities
from tests.builders import activities
from tests.conftest import data_root

CUTOFF = as_date("2024-09-02")


def test_leads_that_reply_later_score_higher(spark):
    rows = jobs.lead_reply_scores(spark, f"{data_root()}/sf0.01", CUTOFF).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    yes, no = ([row.score for row in rows if row.replied is answer] for answer in (True, False))
    assert len(yes) >= 100
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert right / (len(yes) * len(no)) >= 0.65


def test_later_rows_change_no_score(spark):
    table = Tables(spark, f"{data_root()}/sf0.001").activities()
    later = F.col("created_at") >= F.lit(CUTOFF).cast("timestamp_ntz")
    changed = table.withColumn("activity_type", F.when(later, F.lit("emailsReplied")).otherwise(F.col("activity_type")))
    scores = [{row.email: row.score for row in reply_scores(lead_histories(rows, CUTOFF, 28)).collect()}
              for rows in (table, table.filter(~later), changed)]
    assert len(set(scores[0].values())) > 10
    for other in scores[1:]:
        assert other == pytest.approx(scores[0], abs=1e-8)


def test_leads_and_outcomes(spark):
    # Made-up rows: only a and b were mailed before the cutoff; nobody replied in the weeks to learn from.
    rows = [(1, "2024-07-01 10:00:00", "emailsSent", "a@x.example", "Web3"),
            (2, "2024-09-02 00:00:00", "emailsReplied", "a@x.example", "Web3"),
            (3, "2024-09-01T23:59:59.999", "emailsSent", "b@x.example", None),
            (4, "2024-09-02 00:00:00", "emailsSent", "c@x.example", "Web3"),
            (5, "2024-08-01 00:00:00", "emailsReplied", "d@x.example", "Web3"),
            (6, "2024-02-30 00:00:00", "emailsSent", "e@x.example", "Web3"),
            (7, "2024-07-01 10:00:00", "emailsSent", None, "Web3")]
    found = reply_scores(lead_histories(type_activities(activities(spark, rows)), CUTOFF, 28)).collect()
    assert {tuple(row) for row in found} == {("a@x.example", 0.0, True), ("b@x.example", 0.0, False)}
    assert reply_scores(lead_histories(type_activities(activities(spark, [])), CUTOFF, 28)).count() == 0
