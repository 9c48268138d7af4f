"""Spark session settings and the shared work location.

Jobs that write intermediate or published data (staging, checkpoints, tables)
put it under the folder that `spark.checkpoint.dir` names, which on a cluster
is a shared file system every executor can reach. A local session without that
setting gets a fresh temporary folder; a cluster session without it is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Generated methods above 8000 bytes of bytecode are never JIT-compiled by the JVM and
    # run interpreted; with this limit Spark falls back to per-operator code for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "skyledger") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, set up when a local session lacks one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get(CHECKPOINT_KEY, None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write data")
            configured = tempfile.mkdtemp(prefix="skyledger-")
        # Spark adds a folder of its own under the given one; that folder is the root from now on.
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.removeprefix("file:")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, under the work root."""
    return os.path.join(work_root(spark), "runs", job, uuid.uuid4().hex)
