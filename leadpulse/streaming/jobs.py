"""Streaming jobs: typed ingestion and continuously maintained weekly metrics.

Every job runs its queries with an available-now trigger: it processes what
has landed, commits, and stops, so a scheduler can run it as often as wanted
and each run resumes from its checkpoint. All paths are arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse import settings
from leadpulse.functions.time import as_date, campaign_matches, week_ending, week_ending_of
from leadpulse.operators.filters import filter_accounts, reply, successful_dm
from leadpulse.operators.sequences import dm_flag, reply_flag
from leadpulse.plans.history import DAILY_SCHEMA, read_history, write_partitions
from leadpulse.plans.reports import as_daily, date_range, dates_frame, one_row
from leadpulse.plans.series import week_close
from leadpulse.plans.state import BatchTable, VersionedTable
from leadpulse.sources import schemas
from leadpulse.sources.ingest import invalid_time_rows, typed_with_event_date
from leadpulse.streaming.core import (
    action_stream,
    activity_stream,
    add_counts,
    batch_sink,
    multi_sink,
    replace_keys,
    run_available,
    state_partitions,
    use_rocksdb_state,
)

WEEK_COUNTS = T.StructType([
    T.StructField("week_ending", T.DateType()),
    T.StructField("emails_sent", T.LongType()),
    T.StructField("replies", T.LongType()),
    T.StructField("li_requests_sent", T.LongType()),
    T.StructField("li_messages_sent", T.LongType()),
])
CUTOFF_COUNTS = T.StructType(WEEK_COUNTS.fields + [T.StructField("dropped_rows", T.LongType())])
FIRST_SENDS = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("first_sent_at", T.TimestampNTZType()),
])
X_REACH = T.StructType([
    T.StructField("updated_date", T.DateType()),
    T.StructField("week_ending", T.DateType()),
    T.StructField("unique_x_dms", T.LongType()),
    T.StructField("x_responses", T.LongType()),
])
SYNCED_LEADS = T.StructType([
    T.StructField("updated_date", T.DateType()),
    T.StructField("lead_id", T.LongType()),
    T.StructField("messaged", T.IntegerType()),
    T.StructField("replied", T.IntegerType()),
])


def _type_counts(kept=None):
    cond = (lambda t: F.col("activity_type") == t) if kept is None else (
        lambda t: kept & (F.col("activity_type") == t))
    return [F.count_if(cond(t)).alias(name) for name, t in settings.COUNTED_TYPES.items()]


def ingest_activity_stream(spark: SparkSession, landing_dir: str, table_path: str,
                           quarantine_path: str, checkpoint_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Land export files into the typed table (by event_date) and the quarantine.

    Both sinks are Spark's file sink, which commits each micro-batch through
    its own log: after a stop and restart every input row is in exactly one
    of the two outputs exactly once. Returns the typed table.
    """
    raw = activity_stream(spark, landing_dir, files_per_trigger)
    typed = typed_with_event_date(raw).filter(F.col("created_at").isNotNull())
    q1 = (typed.writeStream.format("parquet").partitionBy("event_date")
          .option("checkpointLocation", f"{checkpoint_dir}/typed")
          .trigger(availableNow=True).start(table_path))
    q2 = (invalid_time_rows(raw).writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
          .trigger(availableNow=True).start(quarantine_path))
    run_available(q1)
    run_available(q2)
    return spark.read.parquet(table_path).select(*schemas.ACTIVITIES.fieldNames(), "event_date")


def _in_scope(raw: DataFrame, patterns: Iterable[str]) -> DataFrame:
    typed = typed_with_event_date(raw)
    return (typed.filter(F.col("created_at").isNotNull() & campaign_matches("campaign_name", patterns))
            .withColumn("week_ending", week_ending("created_at")))


def weekly_counts_stream(spark: SparkSession, landing_dir: str, result_path: str,
                         checkpoint_dir: str, patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                         files_per_trigger: int | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Weekly counts of the four counted types, updated as rows land, late rows included.

    The streaming aggregation keeps one state row per week; each micro-batch
    emits the weeks it changed and they replace their rows in the result table.
    """
    use_rocksdb_state(spark)
    rows = _in_scope(activity_stream(spark, landing_dir, files_per_trigger), patterns)
    counts = rows.groupBy("week_ending").agg(*_type_counts())
    table = VersionedTable(spark, result_path, WEEK_COUNTS)
    with state_partitions(spark, partitions):
        query = (counts.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(batch_sink(table, replace_keys(["week_ending"])))
                 .trigger(availableNow=True).start())
    run_available(query)
    return table.read()


def weekly_counts_with_cutoff_stream(spark: SparkSession, landing_dir: str, result_path: str,
                                     checkpoint_dir: str, grace_hours: int = 48,
                                     patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                                     files_per_trigger: int | None = None,
                                     partitions: int | None = None) -> DataFrame:
    """Weekly counts where a week closes ``grace_hours`` after it ends.

    A row ingested after its week's deadline is dropped and only counted in
    dropped_rows. The row's own ingestion time decides, not when it is read, so the
    result is the same for any order of files.
    """
    use_rocksdb_state(spark)
    rows = _in_scope(activity_stream(spark, landing_dir, files_per_trigger), patterns)
    deadline = week_close("week_ending") + F.expr(f"INTERVAL {int(grace_hours)} HOURS")
    kept = F.col("ingested_at") <= deadline
    counts = rows.groupBy("week_ending").agg(*_type_counts(kept), F.count_if(~kept).alias("dropped_rows"))
    table = VersionedTable(spark, result_path, CUTOFF_COUNTS)
    with state_partitions(spark, partitions):
        query = (counts.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(batch_sink(table, replace_keys(["week_ending"])))
                 .trigger(availableNow=True).start())
    run_available(query)
    return table.read()


def _earliest_sends(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> BatchTable:
    """A table of the earliest send per key; a micro-batch writes only its own keys."""
    return BatchTable(spark, path, schema,
                      lambda rows: rows.groupBy(*keys).agg(F.min("first_sent_at").alias("first_sent_at")))


def first_sends_stream(spark: SparkSession, landing_dir: str, result_path: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each address's first send, corrected when an earlier send lands late.

    Each micro-batch adds its earliest send per address to the result table, whose
    readers keep the earliest of all batches; the table is the state.
    """
    typed = typed_with_event_date(activity_stream(spark, landing_dir, files_per_trigger))
    sends = (typed.filter((F.col("activity_type") == settings.EMAIL_SENT)
                          & F.col("email").isNotNull() & F.col("created_at").isNotNull())
             .select("email", F.col("created_at").alias("first_sent_at")))
    table = _earliest_sends(spark, result_path, ["email"], FIRST_SENDS)
    query = (sends.writeStream.option("checkpointLocation", checkpoint_dir)
             .foreachBatch(batch_sink(table, table.merge))
             .trigger(availableNow=True).start())
    run_available(query)
    return table.read()


def x_reach_stream(spark: SparkSession, landing_dir: str, sequences: DataFrame,
                   as_of: dt.date | str, result_path: str, checkpoint_dir: str,
                   accounts: Iterable[int] = settings.TRACKED_ACCOUNTS,
                   files_per_trigger: int | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Weekly distinct X leads messaged and replying in tracked sequences, as actions land.

    Streaming de-duplication keeps each (sync, week, lead, kind) once, checkpointed
    in the state store, so a micro-batch only carries first sightings and the
    result table adds them up; repeated rows never raise a count. Counts are kept for
    every sync date, so the same folder serves any ``as_of`` whose rows have landed.
    """
    use_rocksdb_state(spark)
    as_of = as_date(as_of)
    tracked = filter_accounts(sequences, accounts).select("uuid", F.col("updated_date").alias("_seen")).distinct()
    acts = action_stream(spark, landing_dir, files_per_trigger).filter(successful_dm() | reply())
    acts = acts.join(tracked, (F.col("sequence_id") == F.col("uuid")) & (F.col("updated_date") == F.col("_seen")),
                     "left_semi")
    kinds = F.array_compact(F.array(F.when(successful_dm(), F.lit("dm")),
                                     F.when(reply(), F.lit("reply"))))
    firsts = (acts.select("updated_date", week_ending("created_at").alias("week_ending"), "lead_id",
                          F.explode(kinds).alias("kind"))
              .dropDuplicates(["updated_date", "week_ending", "lead_id", "kind"]))
    table = VersionedTable(spark, result_path, X_REACH)

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        known = F.col("lead_id").isNotNull()
        counts = batch.groupBy("updated_date", "week_ending").agg(
            F.count_if(known & (F.col("kind") == "dm")).alias("unique_x_dms"),
            F.count_if(known & (F.col("kind") == "reply")).alias("x_responses"))
        return add_counts(["updated_date", "week_ending"], ["unique_x_dms", "x_responses"])(current, counts)

    with state_partitions(spark, partitions):
        query = (firsts.writeStream.outputMode("append")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(batch_sink(table, merge))
                 .trigger(availableNow=True).start())
    run_available(query)
    return table.read().filter(F.col("updated_date") == F.lit(as_of)).drop("updated_date")


def report_tables_stream(spark: SparkSession, activity_landing: str, work_dir: str,
                         patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                         files_per_trigger: int | None = None) -> tuple[VersionedTable, BatchTable, BatchTable]:
    """The tables behind the campaign metrics, brought up to date with all landed activities.

    One stream maintains counts of every week, each week's earliest send per address,
    and first sends over all history. Counts are additive because each landed row
    reaches exactly one batch.
    """
    raw = activity_stream(spark, activity_landing, files_per_trigger)
    typed = typed_with_event_date(raw).filter(F.col("created_at").isNotNull())
    rows = typed.select(
        "email", "created_at", "activity_type",
        F.when(campaign_matches("campaign_name", patterns), week_ending("created_at")).alias("week_ending"))
    sends = F.col("activity_type") == settings.EMAIL_SENT
    week_sends_schema = T.StructType([T.StructField("week_ending", T.DateType())] + FIRST_SENDS.fields)
    counts_table = VersionedTable(spark, f"{work_dir}/week_counts", WEEK_COUNTS)
    sends_table = _earliest_sends(spark, f"{work_dir}/week_sends", ["week_ending", "email"], week_sends_schema)
    firsts_table = _earliest_sends(spark, f"{work_dir}/first_sends", ["email"], FIRST_SENDS)

    def week_counts(batch: DataFrame) -> DataFrame:
        return batch.filter("week_ending is not null").groupBy("week_ending").agg(*_type_counts())

    def first_sends(batch: DataFrame) -> DataFrame:
        return batch.filter(sends & F.col("email").isNotNull()).withColumnRenamed("created_at", "first_sent_at")

    def week_sends(batch: DataFrame) -> DataFrame:
        return first_sends(batch).filter("week_ending is not null")

    query = (rows.writeStream.option("checkpointLocation", f"{work_dir}/_checkpoints/activities")
             .foreachBatch(multi_sink([
                 (counts_table, week_counts, add_counts(["week_ending"], list(settings.COUNTED_TYPES))),
                 (sends_table, week_sends, sends_table.merge),
                 (firsts_table, first_sends, firsts_table.merge),
             ]))
             .trigger(availableNow=True).start())
    run_available(query)
    return counts_table, sends_table, firsts_table


def daily_report_stream(spark: SparkSession, activity_landing: str, action_landing: str,
                        sequences: DataFrame, as_of: dt.date | str, work_dir: str,
                        patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                        files_per_trigger: int | None = None,
                        partitions: int | None = None) -> DataFrame:
    """The daily report for ``as_of`` kept current while activities and actions land.

    The report row is assembled from the tables of :func:`report_tables_stream` and the
    X reach, with the batch report's NULL and zero rules. They hold all weeks and syncs,
    so the same folder serves the next days' reports.
    """
    as_of = as_date(as_of)
    week = week_ending_of(as_of)
    counted = list(settings.COUNTED_TYPES)
    counts_table, sends_table, firsts_table = report_tables_stream(spark, activity_landing, work_dir, patterns,
                                                                   files_per_trigger)
    reach = x_reach_stream(spark, action_landing, sequences, as_of, f"{work_dir}/x_reach",
                           f"{work_dir}/_checkpoints/x_reach", files_per_trigger=files_per_trigger,
                           partitions=partitions)
    firsts = firsts_table.read()
    this_week = F.col("week_ending") == F.lit(week)
    counts = counts_table.read().filter(this_week).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in counted])
    leads = (sends_table.read().filter(this_week).alias("w")
             .join(firsts.alias("f"), "email")
             .filter(F.col("w.first_sent_at") == F.col("f.first_sent_at"))
             .agg(F.count(F.lit(1)).alias("new_leads")))
    week_reach = reach.filter(this_week).agg(F.max("unique_x_dms").alias("unique_x_dms"),
                                             F.max("x_responses").alias("x_responses"))
    row = one_row(counts, leads, week_reach)
    present = F.col("_rows") > 0
    zero = F.lit(0).cast("bigint")
    return row.select(
        F.lit(as_of).alias("as_of"),
        F.col("emails_sent").alias("total_emails_sent"),
        F.col("replies").alias("total_replies"),
        F.when(present, F.col("new_leads")).alias("total_unique_leads"),
        F.col("li_requests_sent").alias("total_li_requests_sent"),
        F.col("li_messages_sent").alias("total_li_messages_sent"),
        F.coalesce("unique_x_dms", zero).alias("total_unique_x_dms"),
        F.coalesce("x_responses", zero).alias("total_x_responses"))


def synced_leads_stream(spark: SparkSession, landing_dir: str, sequences: DataFrame, work_dir: str,
                        accounts: Iterable[int] = settings.TRACKED_ACCOUNTS,
                        files_per_trigger: int | None = None) -> BatchTable:
    """Per sync date, the X leads that its report counts, as messaged or as having replied.

    These are the leads of tracked sequences with a message or reply in the week of the
    sync. The table itself is the state: a lead that lands again changes nothing, and a
    sync that no report asks for any more is never read.
    """
    tracked = filter_accounts(sequences, accounts).select("uuid", F.col("updated_date").alias("_seen")).distinct()
    acts = (action_stream(spark, landing_dir, files_per_trigger)
            .filter(F.col("lead_id").isNotNull() & (successful_dm() | reply())
                    & (week_ending("created_at") == week_ending("updated_date"))))
    acts = acts.join(tracked, (F.col("sequence_id") == F.col("uuid")) & (F.col("updated_date") == F.col("_seen")),
                     "left_semi")
    leads = acts.select("updated_date", "lead_id", dm_flag().alias("messaged"), reply_flag().alias("replied"))
    table = BatchTable(spark, f"{work_dir}/synced_leads", SYNCED_LEADS, lambda rows: rows.groupBy("updated_date", "lead_id").agg(
        F.max("messaged").alias("messaged"), F.max("replied").alias("replied")))
    query = (leads.writeStream.option("checkpointLocation", f"{work_dir}/_checkpoints/synced_leads")
             .foreachBatch(batch_sink(table, table.merge)).trigger(availableNow=True).start())
    run_available(query)
    return table


def report_history_stream(spark: SparkSession, activity_landing: str, action_landing: str, sequences: DataFrame,
                          start: dt.date | str, end: dt.date | str | None, work_dir: str, history_path: str,
                          patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS,
                          accounts: Iterable[int] = settings.TRACKED_ACCOUNTS,
                          files_per_trigger: int | None = None) -> DataFrame:
    """The daily report of every date from ``start`` to ``end``, kept right while rows land in any order.

    Every run takes in what has landed and then compares the reports with the history:
    a late row, such as an earlier first send, thereby corrects all dates it touches, and
    only those are written. Without ``end`` the history moves on by itself to the latest
    sync that has landed. One folder serves all dates. A run that stopped at any
    point is completed by the next one. Returns the history of the range.
    """
    counts_table, sends_table, firsts_table = report_tables_stream(spark, activity_landing, work_dir, patterns,
                                                                   files_per_trigger)
    leads = synced_leads_stream(spark, action_landing, sequences, work_dir, accounts, files_per_trigger).read()
    start = as_date(start)
    end = as_date(end) if end is not None else leads.agg(F.max("updated_date")).first()[0] or start
    days = date_range(start, end)
    in_range = F.col("week_ending").between(F.lit(week_ending_of(start)), F.lit(week_ending_of(end)))
    new_leads = (sends_table.read().filter(in_range).join(firsts_table.read(), ["email", "first_sent_at"])
                 .groupBy("week_ending").agg(F.count("*").alias("new_leads")))
    reach = (leads.filter(F.col("updated_date").between(F.lit(start), F.lit(end)))
             .groupBy(F.col("updated_date").alias("as_of"))
             .agg(F.sum("messaged").alias("unique_x_dms"), F.sum("replied").alias("x_responses")))
    present, zero = F.col("emails_sent").isNotNull(), F.lit(0).cast("bigint")
    reports = as_daily(dates_frame(spark, days)
                       .join(counts_table.read().filter(in_range), "week_ending", "left")
                       .join(new_leads, "week_ending", "left").join(reach, "as_of", "left")
                       .withColumn("new_leads", F.when(present, F.coalesce("new_leads", zero)))
                       .withColumns({c: F.coalesce(c, zero) for c in ("unique_x_dms", "x_responses")}))
    # One row a date, so both sides are small.
    stored = {row.as_of: row for row in read_history(spark, history_path, DAILY_SCHEMA)
              .filter(F.col("as_of").between(F.lit(start), F.lit(end))).collect()}
    current = reports.collect()
    changed = [row for row in current if stored.get(row.as_of) != row]
    if changed:
        write_partitions(spark.createDataFrame(changed, DAILY_SCHEMA), history_path)
    return spark.createDataFrame(current, DAILY_SCHEMA)
