"""Stream sources, run helpers and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadpulse.plans.state import VersionedTable
from leadpulse.sources import schemas

# State of streaming aggregations and de-duplication grows with the keys seen;
# RocksDB keeps it off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, landing_dir: str, schema,
                files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def activity_stream(spark: SparkSession, landing_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Raw activity export files as they land (created_at as text)."""
    return file_stream(spark, landing_dir, schemas.RAW_ACTIVITIES, files_per_trigger)


def action_stream(spark: SparkSession, landing_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.SEQUENCE_ACTIONS, files_per_trigger)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query fixes its state partitioning from the session's shuffle
    partitions when it first starts (later restarts keep it), so the setting
    is applied only while the query starts. Size it to the state, not to batch
    shuffles.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source; surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def batch_sink(table: VersionedTable,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler folding each micro-batch into ``table`` exactly once.

    Micro-batch ids only grow, so a batch replayed after a restart is one whose
    id is not above the last committed one; it is skipped. Only the newest
    commit record is read per batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = table.latest()
        if latest is not None and latest.stream_batch is not None and batch_id <= latest.stream_batch:
            return
        batch.persist()
        try:
            table.fold(batch, merge, f"batch-{batch_id}", batch_id)
        finally:
            batch.unpersist()
    return handle


def multi_sink(targets: list[tuple[VersionedTable, Callable[[DataFrame], DataFrame],
                                    Callable[[DataFrame, DataFrame], DataFrame]]]
               ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that folds one micro-batch into several tables.

    Each target is (table, prepare, merge): ``prepare`` turns the batch into
    the table's new rows, ``merge`` folds them in. Every table records the last
    batch it committed, so after a stop between two commits the replayed batch
    only reaches the tables that have not seen it. The data is read once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        pending = []
        for table, prepare, merge in targets:
            latest = table.latest()
            if latest is None or latest.stream_batch is None or batch_id > latest.stream_batch:
                pending.append((table, prepare, merge))
        if not pending:
            return
        batch.persist()
        try:
            for table, prepare, merge in pending:
                table.fold(prepare(batch), merge, f"batch-{batch_id}", batch_id)
        finally:
            batch.unpersist()
    return handle


def replace_keys(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that replaces the rows of keys present in the batch."""
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        cols = current.columns
        kept = current.join(batch.select(*keys), keys, "left_anti")
        return kept.unionByName(batch.select(*cols))
    return merge


def add_counts(keys: list[str], counts: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that adds the batch's counts to the current counts per key."""
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.unionByName(batch.select(*current.columns))
        return both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    return merge
