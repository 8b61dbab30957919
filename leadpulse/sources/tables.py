"""Readers for the outreach tables.

Each reader checks the stored schema against the declared one (names and
types; extra stored columns are dropped) and returns the declared columns in
declared order. Only the file footers are read for the check. Filters and
column selections applied later still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.functions.time import parse_wall_time
from leadpulse.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, declared: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and select the declared columns in order."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, declared: T.StructType,
               table: str | None = None) -> DataFrame:
    """Read a Parquet path, or a catalog table when ``source`` has no '/'."""
    if "/" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return conform(df, declared, table or source)


def read_raw_activities(spark: SparkSession, source: str) -> DataFrame:
    """The activity export as it lands, created_at still text."""
    return read_table(spark, source, schemas.RAW_ACTIVITIES, "campaign_activities")


def type_activities(raw: DataFrame) -> DataFrame:
    """Parse created_at into a wall time; invalid text becomes null.

    Text columns pass through untouched: no trimming, case change or
    normalisation, because lead identity is the address exactly as stored.
    """
    return raw.withColumn("created_at", parse_wall_time("created_at"))


def read_activities(spark: SparkSession, source: str) -> DataFrame:
    """The typed activity table.

    ``source`` may be the raw export (created_at as text, parsed here) or a
    typed table written by :func:`leadpulse.sources.ingest.write_typed_activities`,
    whose ``event_date`` partition column is kept for partition pruning.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    created = {f.name: f.dataType for f in df.schema.fields}.get("created_at")
    if isinstance(created, T.TimestampNTZType):
        typed = conform(df, schemas.ACTIVITIES, "campaign_activities")
        if "event_date" in df.columns:
            typed = df.select(*schemas.ACTIVITIES.fieldNames(), "event_date")
        return typed
    return type_activities(conform(df, schemas.RAW_ACTIVITIES, "campaign_activities"))


def read_sequence_actions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, schemas.SEQUENCE_ACTIONS, "sequence_actions")


def read_sequences(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, schemas.SEQUENCES, "outreach_sequences")


def read_campaigns(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, schemas.CAMPAIGNS, "campaigns")


class Tables:
    """The outreach tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def raw_activities(self) -> DataFrame:
        return read_raw_activities(self.spark, self.path("campaign_activities"))

    def activities(self) -> DataFrame:
        return read_activities(self.spark, self.path("campaign_activities"))

    def actions(self) -> DataFrame:
        return read_sequence_actions(self.spark, self.path("sequence_actions"))

    def sequences(self) -> DataFrame:
        return read_sequences(self.spark, self.path("outreach_sequences"))

    def campaigns(self) -> DataFrame:
        return read_campaigns(self.spark, self.path("campaigns"))
