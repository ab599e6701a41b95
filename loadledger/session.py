"""Session helpers: a local session for tests and scripts, and the shared folder.

Jobs that cut lineage or publish tables write under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session.  Only a local session without the setting gets a fresh folder of its
own; on a cluster a missing setting is an error, because a machine-local
folder would not be visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "loadledger", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution and the Spark UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LOADLEDGER_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        sc_dir = spark.sparkContext.getCheckpointDir()
        path = sc_dir if sc_dir else None
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs that write tables need a folder "
                "that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="loadledger-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared folder.

    ``fresh=True`` gives a new, unique folder (for stream checkpoints of a
    run that must start from the beginning).
    """
    root = shared_root(spark)
    if fresh:
        return f"{root}/loadledger/{job}/{uuid.uuid4().hex}"
    return f"{root}/loadledger/{job}"
