"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove reliable-checkpoint files once their data frames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "litspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stores, stream checkpoints and lineage cuts there so that every
    executor can reach them.  The setting must come from the cluster; only
    tests set it themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/litspark/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used between iterations of a loop: unlike ``checkpoint()``, which keeps the
    original logical plan for statistics, the re-read frame starts a fresh
    plan, so plans stay the same size however many iterations run.  The files go when
    the driver program ends, since results that are still to be computed may need them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    _remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system client delete a folder that this process wrote when the driver program ends."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jpath)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote (through the cluster's file system client)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


class IterationFolders:
    """Per-iteration tables of one loop under the shared checkpoint folder.

    Each ``write`` materialises a frame (see :func:`materialize`) in a new
    folder and removes the folder written two iterations earlier, which no
    plan reads any more; ``close`` removes what is left except the final frame's.
    """

    def __init__(self, spark: SparkSession, purpose: str, keep: int = 2):
        self.spark = spark
        self.purpose = purpose
        self.keep = keep
        self.paths: list[str] = []

    def write(self, df):
        path = scratch_path(self.spark, self.purpose)
        df.write.parquet(path)
        _remove_at_exit(self.spark, path)
        self.paths.append(path)
        while len(self.paths) > self.keep:
            _remove(self.spark, self.paths.pop(0))
        return self.spark.read.parquet(path)

    def close(self) -> None:
        while len(self.paths) > 1:
            _remove(self.spark, self.paths.pop(0))
