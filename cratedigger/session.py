"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for a cluster session: adaptive execution re-plans joins and shuffle partition counts from
# runtime sizes, splits skewed join partitions, and the session clock is UTC so producer times and
# minute windows do not shift with the executor's zone.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "cratedigger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; every job writes below it.

    On a cluster this is a shared file system (HDFS, S3, ...), so written tables, checkpoints and
    streaming state survive the loss of any executor, and the setting must be present. A local-mode
    session without it (a laptop, a test) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        import tempfile
        folder = tempfile.mkdtemp(prefix="cratedigger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back: cuts a long lineage so that lost
    executors recompute from the written copy, and lets several consumers share one computation."""
    work_root(df.sparkSession)
    return df.checkpoint()


_run_dirs: list[str] = []


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work root."""
    _run_dirs.append(f"{work_root(spark)}/cratedigger/{job}-{uuid.uuid4().hex}")
    return _run_dirs[-1]


def discard_run_dirs(spark: SparkSession) -> int:
    """Delete the folders that jobs of this process wrote, and return how many there were.

    Results are read from these folders, so write those to keep elsewhere first. Folders of other
    processes stay, whatever they hold.
    """
    deleted = 0
    while _run_dirs:
        path = spark._jvm.org.apache.hadoop.fs.Path(_run_dirs.pop())
        deleted += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return deleted
