"""Spark session settings and the shared work folder.

Jobs that write tables or cut lineage use the folder named by the session's
``spark.checkpoint.dir`` (a shared file system on a cluster).  A local session
without one gets a fresh folder under the system temporary directory; a
cluster session without one is refused, since executor-local folders do not
survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shoplens",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect (AQE on, UTC, UI off).

    In local mode the driver JVM runs every task, so its heap is the memory of
    the whole "cluster"; ``driver_memory`` (default ``$SHOPLENS_DRIVER_MEMORY``
    or 8g) sizes it.
    """
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory or os.environ.get("SHOPLENS_DRIVER_MEMORY", "8g"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
        path = tempfile.mkdtemp(prefix="shoplens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    return path
