"""Session helpers: a configured SparkSession and a shared work area.

Jobs never assume the session time zone: every time expression in the library
is zone independent. The work area (model folders, stream checkpoints, keyed
tables written by streaming jobs) lives under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "reelstream",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with adaptive execution and the UI switched off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    When neither is set and Spark runs in local mode, a fresh folder under the
    system temp dir is created and registered; on a cluster an unset folder is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    path = tempfile.mkdtemp(prefix="reelstream-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def lasting_dir(spark: SparkSession, *names: str) -> str:
    """A folder under the shared checkpoint folder that is the same in every session.

    Spark gives each session a folder of its own below the configured one.
    """
    root = checkpoint_root(spark)
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(root), "reelstream", *names)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "reelstream", job, uuid.uuid4().hex)


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of models and tables that nothing refers to any more.

    Spark does so when the JVM of the driver collects garbage, which a job of many fits may fill
    the disks before.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
