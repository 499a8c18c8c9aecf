"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution coalesces small shuffles and
# splits skewed join partitions at run time; dates are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "storelens") -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("STORELENS_DRIVER_MEMORY", "8g"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs expect (safe on a running session)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be shared storage named by spark.checkpoint.dir;
    a machine-local temporary folder would not survive the loss of an executor.
    """
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storelens jobs")
    folder = tempfile.mkdtemp(prefix="storelens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/storelens/{purpose}/{new_run_id()}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write `df` once to a fresh folder under the shared checkpoint folder and read it
    back: one job, and the result no longer depends on the tables it came from (so
    those may be overwritten, and a lost executor never recomputes it)."""
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


_kept: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Keep a small intermediate that several actions reuse (memory, then disk).

    Lost blocks are recomputed from the lineage, so this is safe on executor loss."""
    _kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return df


def release_kept() -> None:
    """Free the intermediates of earlier jobs; a result that still needs one computes it again."""
    while _kept:
        df = _kept.pop()
        if df.sparkSession.sparkContext._jsc is not None:  # its session hasn't been stopped
            df.unpersist()


class Scratch:
    """Intermediate tables of one run of a job, under the shared checkpoint folder.

    `store` writes a table once and reads it back, so later steps neither recompute it
    nor depend on its inputs; `drop` removes tables that no later step reads."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        """Where the table `name` of this run lies."""
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as the table `name` and return the stored rows."""
        self._made.add(name)
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables that this run stored; other names are ignored."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in self._made.intersection(names):
            folder = jvm.org.apache.hadoop.fs.Path(self.path(name))
            folder.getFileSystem(conf).delete(folder, True)
            self._made.discard(name)
