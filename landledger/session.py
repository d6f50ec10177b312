"""Session helpers: a local session for development and the shared work folder.

Jobs that must cut lineage or keep state write into the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "landledger", max_split_bytes: str = "2m") -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and benchmarks.

    Input splits are kept small so that the few-megabyte test tables still
    spread over all local cores; a cluster keeps its own (larger) setting.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.files.maxPartitionBytes", max_split_bytes)
        .config("spark.sql.files.openCostInBytes", "256k")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh private folder, which becomes the context's checkpoint
    folder; a cluster session without it is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="landledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder under the work root for one job over one input location.

    The input location is hashed into the name so that the same job over two
    different inputs never shares state.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for the results of one call, so that those of earlier calls stay readable."""
    return f"{job_folder(spark, job, source)}/{uuid.uuid4().hex}"
