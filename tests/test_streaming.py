"""Stream jobs: a stop and restart ends with the same tables as the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadpulse import jobs
from leadpulse.session import job_dir
from leadpulse.sources.tables import Tables
from leadpulse.streaming import jobs as streams


def _land(df, order, path, parts=2):
    """Append ``df`` to a landing folder in ``parts`` arrival-ordered files."""
    keyed = df.withColumn("_o", order)
    cuts = keyed.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = keyed
        if lo is not None:
            part = part.filter(F.col("_o") > lo)
        if hi is not None:
            part = part.filter(F.col("_o") <= hi)
        part.drop("_o").coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def staged(spark):
    from tests.conftest import data_root

    odd = f"{data_root()}/odd"
    root = job_dir(spark, "tests", "streams", unique=True)
    raw = Tables(spark, odd).raw_activities()
    order = F.unix_micros("ingested_at").cast("double")
    early = raw.filter(F.col("ingested_at") < F.lit("2024-08-15").cast("timestamp"))
    late = raw.filter(F.col("ingested_at") >= F.lit("2024-08-15").cast("timestamp"))
    return {"odd": odd, "root": root, "early": early, "late": late, "order": order}


def test_ingest_restart_is_exactly_once(spark, staged):
    root, landing = staged["root"] + "/ingest", staged["root"] + "/ingest/landing"
    _land(staged["early"], staged["order"], landing)
    args = (landing, f"{root}/typed", f"{root}/quarantine", f"{root}/_ckpt")
    streams.ingest_activity_stream(spark, *args, files_per_trigger=1)
    _land(staged["late"], staged["order"], landing)
    typed = streams.ingest_activity_stream(spark, *args, files_per_trigger=1)
    typed = streams.ingest_activity_stream(spark, *args, files_per_trigger=1)
    raw = Tables(spark, staged["odd"]).raw_activities()
    expected = jobs.scan_campaign_activities(spark, staged["odd"], f"{root}/batch", f"{root}/batch_q")
    expected = expected.filter(F.col("created_at").isNotNull())
    assert typed.drop("event_date").exceptAll(expected).count() == 0
    assert expected.exceptAll(typed.drop("event_date")).count() == 0
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert typed.count() + quarantined == raw.count()


def test_x_reach_stream_equals_weekly_series(spark, staged):
    root = staged["root"] + "/x"
    t = Tables(spark, staged["odd"])
    actions = t.actions()
    sync = F.coalesce(F.unix_date("updated_date"), F.lit(0)).cast("double")
    _land(actions, sync, f"{root}/landing", parts=3)
    as_of = jobs.latest_sync_date(spark, staged["odd"])
    got = streams.x_reach_stream(spark, f"{root}/landing", t.sequences(), as_of,
                                 f"{root}/result", f"{root}/_ckpt", files_per_trigger=1)
    want = jobs.x_weekly_series(spark, staged["odd"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
