"""Declared schemas, validation reasons and quality summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from leadpulse.operators import quality as qual
from leadpulse.sources import schemas
from leadpulse.sources.tables import SchemaMismatch, conform

from tests import builders


def test_conform_fails_on_missing_or_retyped_columns(spark):
    ok = spark.createDataFrame([], schemas.SEQUENCES)
    assert conform(ok, schemas.SEQUENCES).columns == schemas.SEQUENCES.fieldNames()
    missing = ok.drop("account_id")
    with pytest.raises(SchemaMismatch, match="missing column account_id"):
        conform(missing, schemas.SEQUENCES)
    retyped = ok.withColumn("account_id", ok["account_id"].cast("string"))
    with pytest.raises(SchemaMismatch, match="account_id is string"):
        conform(retyped, schemas.SEQUENCES)
    extra = ok.withColumn("note", ok["uuid"])
    assert conform(extra, schemas.SEQUENCES).columns == schemas.SEQUENCES.fieldNames()


def test_quarantine_lists_every_reason_in_order(spark):
    # Made-up dirty rows.
    rows = [(1, None, None, None, None),
            (2, "2024-13-45 25:61:00", "emailsSent", " a@x.test", "Web3"),
            (3, "2024-09-30 10:00:00", "emailsSnt", "b@x.test", "Web3"),
            (4, "2024-09-30 10:00:00", "emailsSent", "c@x.test", "Web3")]
    df = builders.activities(spark, rows)
    got = {r.activity_id: r.reasons for r in qual.activities_quarantine(df).collect()}
    assert got == {
        1: ["created_at_null", "activity_type_null", "email_null", "campaign_name_null"],
        2: ["created_at_invalid", "email_untrimmed"],
        3: ["activity_type_unknown"],
    }
    report = {r.check_name: (r.failing_rows, r.total_rows)
              for r in qual.activity_quality_report(df.unionByName(df.limit(1))).collect()}
    assert report["repeated_row"] == (1, 5)
    assert report["created_at_invalid"] == (1, 5)
    assert len(report) == 7


def test_email_variants_and_name_audit(spark):
    rows = [(1, "2024-09-30 10:00:00", "emailsSent", "Ann@x.test", "web3 Studio"),
            (2, "2024-09-30 10:00:00", "emailsSent", "ann@x.test ", "Web 2 Labs"),
            (3, "2024-09-30 10:00:00", "emailsSent", "ann@x.test ", "Web3 Studio"),
            (4, "2024-09-30 10:00:00", "emailsSent", "bob@x.test", None)]
    df = builders.activities(spark, rows)
    variants = [tuple(r) for r in qual.email_identity_variants(df).collect()]
    assert variants == [("ann@x.test", 2, 3)]
    audit = {r.campaign_name: (r.rows, r.matches, r.near_miss) for r in qual.campaign_name_audit(df).collect()}
    assert audit == {"web3 Studio": (1, False, True), "Web 2 Labs": (1, False, True),
                     "Web3 Studio": (1, True, False), None: (1, False, False)}


def test_declared_typed_schema_parses_created_at():
    assert schemas.ACTIVITIES["created_at"].dataType == T.TimestampNTZType()
    assert schemas.ACTIVITIES.fieldNames() == schemas.RAW_ACTIVITIES.fieldNames()


def test_command_line_lists_every_job():
    from leadpulse.__main__ import job_names

    names = job_names()
    assert "daily_report" in names and "report_backfill" in names
    assert "latest_sync_date" not in names and "store_path" not in names


def test_jdbc_connection_comes_from_configuration(spark):
    from leadpulse.sources import jdbc

    # Made-up connection settings for the test; no database is contacted.
    prefix = "spark.leadpulse.testjdbc"
    with pytest.raises(ValueError, match="url is not set"):
        jdbc.connection(spark, prefix)
    spark.conf.set(f"{prefix}.url", "jdbc:example://db.invalid/app")
    spark.conf.set(f"{prefix}.user", "report_reader")
    try:
        url, props = jdbc.connection(spark, prefix)
    finally:
        spark.conf.unset(f"{prefix}.url")
        spark.conf.unset(f"{prefix}.user")
    assert url == "jdbc:example://db.invalid/app"
    assert props == {"user": "report_reader"}


def test_scan_writes_typed_table_and_quarantine(spark, odd_dir):
    from pyspark.sql import functions as F

    from leadpulse import jobs
    from leadpulse.functions.time import parse_wall_time
    from leadpulse.session import job_dir

    root = job_dir(spark, "tests", "scan", unique=True)
    scanned = jobs.scan_campaign_activities(spark, odd_dir, f"{root}/typed", f"{root}/quarantine")
    raw = jobs.Tables(spark, odd_dir).raw_activities()
    assert scanned.count() == raw.count()
    typed = spark.read.parquet(f"{root}/typed")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    invalid = raw.filter(parse_wall_time("created_at").isNull())
    assert typed.count() + quarantine.count() == raw.count()
    assert quarantine.select(*raw.columns).exceptAll(invalid).count() == 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) == {
        "created_at_null", "created_at_invalid"}
    assert "ingest_day" in quarantine.columns and "event_date" in typed.columns
    assert typed.filter(F.to_date("created_at") != F.col("event_date")).count() == 0
