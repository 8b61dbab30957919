"""Small hand-built tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from leadpulse.sources import schemas

UTC = dt.timezone.utc
INGESTED = dt.datetime(2024, 10, 3, 12, 0, tzinfo=UTC)


def activities(spark, rows):
    """rows: (activity_id, created_at text, activity_type, email, campaign_name[, campaign_id, ingested_at])."""
    full = []
    for r in rows:
        aid, created, kind, email, name = r[:5]
        cid = r[5] if len(r) > 5 else "c-" + (name or "none")
        ingested = r[6] if len(r) > 6 else INGESTED
        full.append((aid, created, kind, email, cid, name, 1, None, None, ingested))
    return spark.createDataFrame(full, schemas.RAW_ACTIVITIES)


def actions(spark, rows):
    """rows: (action_id, lead_id, sequence_id, created_at, action_type, status, trigger_type, updated_date)."""
    full = [(*r, None, None) for r in rows]
    return spark.createDataFrame(full, schemas.SEQUENCE_ACTIONS)


def sequences(spark, rows):
    """rows: (uuid, account_id, updated_date)."""
    full = [(u, a, "seq", "ACTIVE", dt.datetime(2024, 1, 1), d) for u, a, d in rows]
    return spark.createDataFrame(full, schemas.SEQUENCES)
