"""Session helpers shared by every job."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All business dates are decoded from epoch milliseconds at UTC midnight and
    all report strings (months, refresh times) are UTC, so every job runs in a
    UTC session whatever the cluster default is.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Most bytes of a raw table that one task reads.
SPLIT_BYTES = 16 << 20


def limit_splits(spark: SparkSession) -> None:
    """Let a task read at most ``SPLIT_BYTES`` of a file; a smaller setting stays.

    Tasks sort the rows they read, to keep the best of each key before a shuffle.
    Unpacked rows take many times their size in Parquet: those of larger splits
    do not fit in a task's memory, and all of them would be written to disk.
    """
    size, unit = re.match(r"(\d+)\s*([kmgtp]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()).groups()
    if int(size) << 10 * " kmgtp".index(unit or " ") > SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``. Only when that setting is
    absent in a local session (a test, a notebook) a private folder is created
    and registered as the checkpoint directory, so ``DataFrame.checkpoint``
    works either way. A cluster session without the setting is refused: a
    folder on the driver's disk is invisible to executors and lost with them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="carelake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def build_session(
    master: str | None = None,
    app: str = "carelake",
    shuffle_partitions: int = 2000,
    partition_bytes: str = "256m",
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Shuffles start wide (``shuffle_partitions``) and adaptive execution
    coalesces them to about ``partition_bytes`` each, so one setting fits a
    daily increment and a multi-terabyte backfill; skewed join partitions are
    split at run time; file splits match the shuffle partition size so tasks
    fit in executor memory; ``limit_splits`` lowers those of raw tables. The UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()
