"""Parallel reads of a table in the application's SQL database.

Connection details come from Spark configuration, never from code:

    spark.leadpulse.jdbc.url, spark.leadpulse.jdbc.user,
    spark.leadpulse.jdbc.password, spark.leadpulse.jdbc.driver

The read is split into ``num_partitions`` ranges of ``partition_column``.
Spark's JDBC reader leaves the first and last range open-ended and adds the
null values to the first one, so every row is read exactly once whatever the
bounds. When bounds are not given they are read from the database with one
aggregate query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadpulse.sources import schemas
from leadpulse.sources.tables import conform

CONF_PREFIX = "spark.leadpulse.jdbc"


def connection(spark: SparkSession, prefix: str = CONF_PREFIX) -> tuple[str, dict[str, str]]:
    """(url, properties) from Spark configuration."""
    url = spark.conf.get(f"{prefix}.url", None)
    if not url:
        raise ValueError(f"{prefix}.url is not set")
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"{prefix}.{key}", None)
        if value:
            props[key] = value
    return url, props


def read_jdbc(spark: SparkSession, table: str, partition_column: str | None = None,
              num_partitions: int = 8, lower=None, upper=None,
              prefix: str = CONF_PREFIX) -> DataFrame:
    """Read ``table`` through Spark's partitioned JDBC reader."""
    url, props = connection(spark, prefix)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in props.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.load()
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .options(**props)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                   f"MAX({partition_column}) AS hi FROM {table}")
                  .load().first())
        if bounds is None or bounds[0] is None:
            return reader.load()
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower == upper:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions)).load())


def read_sequences_jdbc(spark: SparkSession, table: str = "outreach_sequences",
                        partition_column: str = "account_id", num_partitions: int = 8,
                        lower=None, upper=None) -> DataFrame:
    """The sequence definitions from the database, checked against the declared schema."""
    df = read_jdbc(spark, table, partition_column, num_partitions, lower, upper)
    renamed = df.toDF(*[c.lower() for c in df.columns])
    typed = renamed.select(*[renamed[f.name].cast(f.dataType).alias(f.name)
                             if not isinstance(f.dataType, T.StringType) else renamed[f.name]
                             for f in schemas.SEQUENCES.fields])
    return conform(typed, schemas.SEQUENCES, table)
