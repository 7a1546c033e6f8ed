"""Spark session settings and the shared working folder.

The engine relies on adaptive query execution for shuffle sizing and skewed
joins, on ANSI SQL semantics, and on a zone-free UTC session so that
timestamp arithmetic never depends on the machine's time zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every ledgerlake job expects; they are applied to an existing
# session only where they change query results or robustness.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # MIN / MAX / COUNT over Parquet answered from file footers; the next id
    # of an ever-growing log then costs no scan.
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[*]``. The Spark UI is off: jobs are observed through ``explain``
    and event logs, never through a web server.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Independent writes run as concurrent jobs; fair scheduling shares
        # the executors between them.
        .config("spark.scheduler.mode", "FAIR")
    )
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to a live session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session. Only when no folder is configured (a local
    session, as in tests) is a fresh one created and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    current = spark.sparkContext.getCheckpointDir() or configured
    return current.removeprefix("file:")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder.

    ``spark.ledgerlake.workRoot`` overrides the location (for example a
    warehouse bucket); every run gets its own subfolder so concurrent or
    repeated runs never overwrite each other.
    """
    root = spark.conf.get("spark.ledgerlake.workRoot", None) or os.path.join(
        checkpoint_dir(spark), "ledgerlake"
    )
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end in this block leave no shuffle files behind.

    Spark otherwise keeps them until the garbage collector finds their query, so a job
    of many steps would fill the disk. For results that are stored and read from there.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df):
    """Compute ``df`` now and cut its lineage with a reliable checkpoint.

    Needed before writing to a table the plan itself reads: evaluated
    later, the plan would see its own writes. The checkpoint lives in the
    shared checkpoint folder, so it survives the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
