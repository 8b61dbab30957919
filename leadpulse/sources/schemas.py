"""Declared schemas of the outreach tables.

Readers check every file against these before any job runs, so a renamed or
retyped upstream column fails loudly instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The campaign tool's activity export as it lands: event time is text.
RAW_ACTIVITIES = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("sequence_step", T.IntegerType()),
    T.StructField("email_subject", T.StringType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The typed activity table: created_at parsed to a zone-less wall time.
ACTIVITIES = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name == "created_at" else f.dataType)
    for f in RAW_ACTIVITIES.fields
])

# The X sequence engine's action history replica.
SEQUENCE_ACTIONS = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("lead_id", T.LongType()),
    T.StructField("sequence_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("trigger_type", T.StringType()),
    T.StructField("updated_date", T.DateType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

# The replicated sequence definitions.
SEQUENCES = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("account_id", T.IntegerType()),
    T.StructField("sequence_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_date", T.DateType()),
])

# The campaign tool's campaign list.
CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("sender_email", T.StringType()),
    T.StructField("daily_limit", T.IntegerType()),
])

# Table names in a tables folder (one Parquet dataset each) and their schemas.
TABLES: dict[str, T.StructType] = {
    "campaign_activities": RAW_ACTIVITIES,
    "sequence_actions": SEQUENCE_ACTIONS,
    "outreach_sequences": SEQUENCES,
    "campaigns": CAMPAIGNS,
}
