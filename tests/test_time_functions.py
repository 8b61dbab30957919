"""Wall-time parsing, weekdays, week endings and zone conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadpulse.functions.time import (
    add_days,
    day_of_week,
    is_midnight,
    parse_wall_time,
    to_utc,
    week_ending,
    week_ending_of,
    week_start_of,
)


def test_parse_accepts_two_shapes_and_rejects_everything_else(spark):
    cases = [
        ("2024-10-02 09:30:00", dt.datetime(2024, 10, 2, 9, 30)),
        ("2024-10-02T09:30:00.125", dt.datetime(2024, 10, 2, 9, 30, 0, 125000)),
        (None, None), ("", None), ("N/A", None), ("yesterday", None),
        ("0000-00-00 00:00:00", None), ("2024-13-45 25:61:00", None),
        ("2024-02-30 10:00:00", None), ("2024-01-01 10:00:60", None),
        ("0000-01-01 00:00:00", None), ("2024-10-02", None),
        ("2024-10-02T09:30:00", None), ("2024-10-02 09:30:00.125", None),
        ("2024-10-02 09:30:00\n", None), ("2024-10-02 09:30:00Z", None), (" 2024-10-02 09:30:00", None),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_wall_time("t")).collect()]
    assert got == [want for _, want in cases]


def test_week_ending_is_saturday_on_or_after_for_1500_days(spark):
    df = spark.range(1500).select(F.date_add(F.lit(dt.date(2022, 12, 25)), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", week_ending("d").alias("w"), F.next_day(F.date_sub("d", 1), "Sat").alias("ref"),
                     day_of_week("d").alias("dow")).collect()
    for r in rows:
        assert r.w == r.ref == week_ending_of(r.d)
        assert r.dow == r.d.isoweekday() % 7
        assert week_start_of(r.d) == r.w - dt.timedelta(days=6)


def test_add_days_keeps_time_and_midnight(spark):
    df = spark.createDataFrame([("2024-12-29 10:15:00",), ("2024-12-28 00:00:00",),
                                ("2024-09-30T00:00:00.001",)], "t string")
    ts = parse_wall_time("t")
    rows = df.select(add_days(ts).alias("e"), is_midnight(ts).alias("m")).collect()
    assert rows[0].e == dt.datetime(2025, 1, 4, 10, 15)
    assert rows[1].e == dt.datetime(2024, 12, 28, 0, 0)
    assert [r.m for r in rows] == [False, True, False]


def test_to_utc_daylight_saving_edges(spark):
    df = spark.createDataFrame([("2024-07-01 12:00:00",), ("2024-01-15 12:00:00",),
                                ("2024-03-10 02:30:00",), ("2024-11-03 01:30:00",)], "t string")
    got = [r[0] for r in df.select(to_utc(parse_wall_time("t"))).collect()]
    assert got == [dt.datetime(2024, 7, 1, 19), dt.datetime(2024, 1, 15, 20),
                   dt.datetime(2024, 3, 10, 10, 30), dt.datetime(2024, 11, 3, 8, 30)]


def test_zone_free_of_session_time_zone(spark):
    df = spark.createDataFrame([("2024-10-02 23:30:00",)], "t string")
    before = df.select(week_ending(parse_wall_time("t")), to_utc(parse_wall_time("t"))).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(week_ending(parse_wall_time("t")), to_utc(parse_wall_time("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
