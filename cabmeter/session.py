"""Session helpers: a local session for tests and tools, and the shared folder.

Jobs that cut lineage or write tables do so under the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session configured the way the library expects."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName("cabmeter")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session with neither gets a new temporary folder, which is then
    also set as the context's checkpoint folder.  A cluster session without the
    setting is an error: a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cabmeter-")
    sc.setCheckpointDir(folder)
    return os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def output_path(spark: SparkSession, kind: str, *keys: str) -> str:
    """A stable folder under the shared folder for one job over one input.

    A stream keeps its checkpoint and output here, so running it again resumes
    instead of starting over; batch runs write new folders inside it
    (``run_path``).
    """
    digest = hashlib.sha1("\x00".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/cabmeter/{kind}-{digest}"


def run_path(spark: SparkSession, kind: str, *keys: str) -> str:
    """A new folder for one run's output, inside the job's stable folder.

    Each run writes a complete table of its own and nothing is overwritten,
    so a rerun after a stop never mixes with, or deletes, an earlier run.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_path(spark, kind, *keys)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def use_utc(spark: SparkSession) -> None:
    """Trip times are wall-clock texts with no zone; read and compute them in UTC.

    UTC has no daylight-saving jumps, so differences of parsed times are the
    wall-clock durations.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
