"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package assumes: UTC wall clock for the
# timestamp_ntz columns, ANSI casts, and adaptive execution so that joins with
# small dimensions become broadcasts only after their real size is known.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "retail_marts", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Stored tables are read a few times at most, so their size counts more than the time to unpack them.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure checkpoints have a folder and return it.

    Uses the folder the session already has, else the one named by
    ``spark.checkpoint.dir``.  Only a local-mode session with neither gets a
    fresh folder under the system temporary directory; a cluster session
    without a shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        import tempfile

        conf = tempfile.mkdtemp(prefix="retail-marts-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's checkpoint folder for one job's tables.

    Raises when the session names no checkpoint folder: intermediate tables must
    live on storage every executor can reach.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``; the more rows it has, the more tasks share them.

    A task that sorts its rows holds them in memory.  With a fixed number of tasks that
    memory would grow with the table.
    """
    tasks = df.count() // ROWS_PER_TASK + 1
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read back.

    Used where several steps read the same rows: they are computed once, also when an
    executor is lost later, and the optimizer knows their size.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
