"""Session settings the jobs rely on, and where they keep intermediate output."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that `materialize` wrote, by the table that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: timestamps in the data carry no zone and
    every calendar part in the reports is a UTC part."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    On a cluster it must be set. A local session without one gets a fresh
    folder in the machine's temporary directory, which is shared by its tasks.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="cardwatch-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder; only when none is set, use `default`."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set(CHECKPOINT_CONF, default)
        spark.sparkContext.setCheckpointDir(default)
        root = default
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardwatch/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str = "stored") -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    Reused results are computed once, each reader takes only the columns it needs,
    row-to-partition labels stay as they were written, and a lost executor costs a
    re-read instead of a recomputation.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    # The plan runs once, so its shuffle files can go as soon as the result is written.
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    stored = spark.read.schema(df.schema).parquet(folder)
    _written[stored] = folder
    return stored


def stored_table(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """A Parquet table that may not exist yet; then it is empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    there = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)
    return spark.read.schema(columns).parquet(folder) if there else spark.createDataFrame([], columns)


def discard(*stored: DataFrame) -> None:
    """Delete results of `materialize` that no later step reads."""
    for table in stored:
        jvm = table.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
