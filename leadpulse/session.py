"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale; all are standard Spark options.
SCALE_CONF: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and switch a join to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wall times carry no zone; the session zone only affects ingested_at display.
    "spark.sql.session.timeZone": "UTC",
    # Overwrite only the partitions a report run writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Target about 128 MB per shuffle partition after coalescing, and split
    # any partition five times the median and above 256 MB (a hot lead,
    # campaign or sequence) across several tasks in joins.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Scans read only a few narrow columns of wide export rows.
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "leadpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are planned for.

    On a cluster leave ``master`` unset so the launcher's value is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their state, histories and lineage cuts below it. It must be a
    shared file system on a cluster; a missing setting is an error rather than
    a silent fall-back to a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder for one job under :func:`shared_dir`; ``unique`` adds a run id."""
    path = "/".join([shared_dir(spark), "leadpulse", *parts])
    if unique:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when only the conf names it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/leadpulse/lineage")
