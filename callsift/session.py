"""Session defaults and shared storage locations."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Neighbour ranking keeps up to k rows per point; let the partial
    # top-k optimisation cover the k values the evaluation grid uses.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
}


def build_session(app_name: str = "callsift", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory)
    when the cluster names one.  Only when neither is set, as in a local
    run, a private temporary folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="callsift-ckpt-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return local


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/callsift-runs/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes within this block drop their shuffle files once they are done.

    Otherwise these stay until the driver collects its garbage, so that a
    job of many steps holds those of all its steps on disk.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def store(df: DataFrame, folder: str, mode: str = "error", by: str | None = None) -> DataFrame:
    """Write a table, laid out by a column if one is given, and read it back, which cuts its lineage."""
    spark = df.sparkSession
    with shuffles_dropped(spark):
        writer = df.write.mode(mode).option("compression", "zstd")
        (writer.partitionBy(by) if by else writer).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a result reused by several consumers to the shared folder and read it back."""
    return store(df, fresh_output_dir(df.sparkSession, "kept"))


class Scratch:
    """Tables that the steps of one computation hand on; each is removed once no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Store a table under a name; one that had this name before is removed afterwards."""
        folder = fresh_output_dir(self.spark, "scratch")
        kept = store(df, folder)
        self.drop(name)
        self.folders[name] = folder
        return kept

    def drop(self, *names: str) -> None:
        for name in names:
            if folder := self.folders.pop(name, None):
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
