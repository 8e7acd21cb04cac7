"""Session helpers: building a local session and locating shared storage.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the jobs
read it from the running session. Only a local-mode session without that
setting gets a fresh private folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
RELEASE_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "frostline") -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, no UI).

    ``shuffle_partitions`` replaces Spark's default, for small local runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Uses the session's checkpoint directory. A local-mode session without one
    gets a new private folder; any other session without one is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="frostline-"))
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Stable folder for the tables a job derives from ``data_dir``.

    The same input folder always maps to the same output folder, so a job
    that replaces its tables leaves the same tables when it runs again.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/frostline/tables-{digest}"


def run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job (streams, resumable loads)."""
    return f"{shared_dir(spark)}/frostline/runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of every action when it ends.

    For jobs of several steps that store what each step found. Otherwise the
    files stay until the driver happens to collect garbage. It holds for frames
    made inside; the session's own setting is put back afterwards.
    """
    before = spark.conf.get(RELEASE_CONF)
    spark.conf.set(RELEASE_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_CONF, before)
