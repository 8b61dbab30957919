"""Structured Streaming versions of ingestion and the weekly metrics.

Sources are folders where export files land (Parquet, declared schemas).
Results go to versioned tables (:class:`leadpulse.plans.state.VersionedTable`)
written from ``foreachBatch``. Each micro-batch id is recorded in the table's
log, so a batch replayed after a restart is skipped, and the query checkpoint
holds the source offsets and operator state. A stop at any point followed by a
restart therefore ends with the same tables as one uninterrupted run.
"""
