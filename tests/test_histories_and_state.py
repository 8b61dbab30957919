"""Report histories, backfill resume, versioned state tables and replica merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadpulse import jobs
from leadpulse.session import job_dir


@pytest.fixture()
def fresh(spark):
    return lambda name: job_dir(spark, "tests", name, unique=True)


def test_first_send_upsert_in_steps_equals_full_history(spark, odd_dir, fresh):
    path = fresh("first_sends")
    partial = jobs.first_send_upsert(spark, odd_dir, path, through="2024-08-01")
    assert partial.count() > 0
    final = jobs.first_send_upsert(spark, odd_dir, path)
    again = jobs.first_send_upsert(spark, odd_dir, path)
    full = jobs.first_send_by_lead(spark, odd_dir)
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0
    assert again.exceptAll(final).count() == 0


def test_action_merge_keeps_latest_sync_per_action(spark, odd_dir, fresh):
    merged = jobs.actions_replica_merge(spark, odd_dir, fresh("actions"))
    assert merged.count() == merged.select("action_id").distinct().count()
    latest = (jobs.Tables(spark, odd_dir).actions().groupBy("action_id")
              .agg(F.max("updated_date").alias("d")))
    joined = merged.join(latest, "action_id")
    assert joined.filter(~F.col("updated_date").eqNullSafe(F.col("d"))).count() == 0


def test_sequence_merge_marks_current_rows(spark, odd_dir, fresh):
    merged = jobs.sequences_replica_merge(spark, odd_dir, fresh("sequences"))
    assert merged.count() == merged.select("uuid").distinct().count()
    latest = merged.agg(F.max("updated_date")).first()[0]
    assert merged.filter(F.col("is_current") != (F.col("updated_date") == F.lit(latest))).count() == 0
