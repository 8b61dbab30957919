"""Data quality of the replicated tables: validation, repeats and audits.

Each check is one pass (or one aggregation) over the table; nothing collects
rows on the driver. Repeated deliveries share an ``activity_id`` and are
identical in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadpulse import settings
from leadpulse.functions.time import campaign_matches, parse_wall_time

# Leading or trailing white space in a stored value.
UNTRIMMED = r"^\s|\s$"

# Lower-case spellings that suggest a followed campaign whose tag is mistyped.
NEAR_MISS_TAGS = ("web3", "web2", "web 3", "web 2")

QUALITY_CHECKS = (
    "created_at_null",
    "created_at_invalid",
    "activity_type_null",
    "activity_type_unknown",
    "email_null",
    "email_untrimmed",
    "campaign_name_null",
)


def _check_conditions(raw: DataFrame) -> dict[str, Column]:
    created = F.col("created_at")
    kind = F.col("activity_type")
    email = F.col("email")
    return {
        "created_at_null": created.isNull(),
        "created_at_invalid": created.isNotNull() & parse_wall_time(created).isNull(),
        "activity_type_null": kind.isNull(),
        "activity_type_unknown": kind.isNotNull() & ~kind.isin(list(settings.DOCUMENTED_ACTIVITY_TYPES)),
        "email_null": email.isNull(),
        "email_untrimmed": F.coalesce(email.rlike(UNTRIMMED), F.lit(False)),
        "campaign_name_null": F.col("campaign_name").isNull(),
    }


def activities_quarantine(raw: DataFrame) -> DataFrame:
    """(activity_id, created_at, reasons): rows failing a check, every reason in check order."""
    checks = _check_conditions(raw)
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return (raw.select("activity_id", "created_at", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def activity_quality_report(raw: DataFrame) -> DataFrame:
    """(check_name, failing_rows, total_rows) for the seven documented checks.

    One aggregation computes every count; the repeated-row count is the row
    count minus the distinct ids (ids are never null).
    """
    checks = _check_conditions(raw)
    listed = [(n, c) for n, c in checks.items() if n != "campaign_name_null"]
    aggs = [F.count_if(c).alias(n) for n, c in listed]
    aggs += [F.count(F.lit(1)).alias("_total"), F.count_distinct("activity_id").alias("_ids")]
    summary = raw.agg(*aggs).withColumn("repeated_row", F.col("_total") - F.col("_ids"))
    names = [n for n, _ in listed] + ["repeated_row"]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return summary.selectExpr(f"stack({len(names)}, {stack}) AS (check_name, failing_rows)",
                              "_total AS total_rows")


def activities_dedup(raw: DataFrame) -> DataFrame:
    """One row per activity_id.

    Rows sharing an id are copies identical in every column, so a whole-row
    ``distinct`` gives one row per id. It plans as a hash aggregation keyed on
    the row, with copies collapsed map-side; ``dropDuplicates`` on the id alone
    would need ``first`` over every wide text column, which forces a
    sort-based aggregation.
    """
    return raw.distinct()


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """(activity_id, copies) for ids loaded more than once."""
    return (raw.groupBy("activity_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def normalized_email(email: Column | str = "email") -> Column:
    """Surrounding white space removed, then lower-cased."""
    col = F.col(email) if isinstance(email, str) else email
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def email_identity_variants(activities: DataFrame) -> DataFrame:
    """(normalized_email, spellings, rows) for addresses stored under several spellings.

    Rows are first counted per raw spelling, so a hot address reaches the
    second aggregation as one row per spelling.
    """
    per_spelling = (activities.filter(F.col("email").isNotNull())
                    .groupBy("email").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_spelling
            .groupBy(normalized_email("email").alias("normalized_email"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"))
            .filter(F.col("spellings") >= 2))


def campaign_name_audit(activities: DataFrame) -> DataFrame:
    """(campaign_name, rows, matches, near_miss) per stored campaign name."""
    lowered = F.lower(F.col("campaign_name"))
    near = None
    for tag in NEAR_MISS_TAGS:
        c = lowered.contains(tag)
        near = c if near is None else (near | c)
    matches = F.coalesce(campaign_matches("campaign_name"), F.lit(False))
    return (activities.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("rows"))
            .select("campaign_name", "rows", matches.alias("matches"),
                    (~matches & F.coalesce(near, F.lit(False))).alias("near_miss")))


def stale_sequence_report(actions: DataFrame, sequences: DataFrame) -> DataFrame:
    """(table_name, updated_date, rows, keys) per sync date of each replica table."""
    seqs = (sequences.groupBy("updated_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("uuid").alias("keys"))
            .select(F.lit("outreach_sequences").alias("table_name"), "updated_date", "rows", "keys"))
    acts = (actions.groupBy("updated_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("action_id").alias("keys"))
            .select(F.lit("sequence_actions").alias("table_name"), "updated_date", "rows", "keys"))
    return seqs.unionByName(acts)


def unknown_sequence_actions(actions: DataFrame, sequences: DataFrame) -> DataFrame:
    """(action_id, sequence_id, reason): actions no sequence metric can count.

    Unknown ids come from an anti join against every uuid, any date or account.
    """
    uuids = sequences.select("uuid").filter(F.col("uuid").isNotNull())
    nulls = (actions.filter(F.col("sequence_id").isNull())
             .select("action_id", "sequence_id", F.lit("null").alias("reason")))
    unknown = (actions.filter(F.col("sequence_id").isNotNull())
               .join(uuids, F.col("sequence_id") == uuids["uuid"], "left_anti")
               .select("action_id", "sequence_id", F.lit("unknown").alias("reason")))
    return nulls.unionByName(unknown)
