"""Session construction and shared scratch locations.

Jobs that write intermediate tables (streams, exports, quality logs) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and only set here when
it is missing, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "vialflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect. The
    master and the number of shuffle partitions stay what the cluster or the
    running session has, unless they are given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if LISTING_PARALLELISM not in conf:
        # Reading an explicit list of files (every micro-batch of a file
        # stream) lists them in a Spark job with one task per file, up to
        # 10,000. One task per core lists the same files with far less
        # scheduling.
        spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    return spark


READ_SIZE = "spark.sql.files.maxPartitionBytes"


def read_in_small_parts(spark: SparkSession) -> None:
    """Let a task read 16 MB of a table's files at most, unless the session says
    otherwise. Landed text takes 20 to 30 times its stored size in memory, so a task that
    sorts what it reads would need gigabytes for the 128 MB that Spark gives it."""
    if spark.conf.get(READ_SIZE, None) is None:
        spark.conf.set(READ_SIZE, "16m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise, in
    local mode only, makes a fresh local folder and registers it with the
    session. A cluster without the setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        # Executors on other machines cannot reach a folder on this one.
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="vialflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/vialflow/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The POSIX path behind a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path or ":" in path.split("/")[0]:
        return None
    return os.path.abspath(path)
