"""leadpulse: weekly sales-outreach metrics as Spark DataFrame jobs.

The library turns two event logs (an email/LinkedIn campaign tool's activity
export and an X sequence engine's action history) plus their dimension tables
into the weekly outreach report: emails sent, replies, first-contact leads,
LinkedIn requests and messages, and distinct X leads messaged or replying.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so the same plan runs on a laptop or on a cluster.

Subpackages:

- ``functions``: column expressions (wall-time parsing, week arithmetic, time zones).
- ``sources``: declared schemas and table readers (Parquet, catalog, JDBC).
- ``operators``: filters, joins and aggregations the metrics are built from.
- ``plans``: metrics, reports, report histories and backfills.
- ``streaming``: Structured Streaming versions of ingestion and metrics.
- ``jobs``: one entry point per job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
