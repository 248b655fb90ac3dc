"""Session construction and the shared working folder.

Jobs that checkpoint, stream or export need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``; it is read from the
session and only filled in with a local folder when the session has none
(single-machine runs and tests).
"""

from __future__ import annotations

import logging
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(master: str | None = None, app_name: str = "ridgeline", shuffle_partitions: int | None = None,
                  **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew-join
    splitting, no web UI. ``master`` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ridgeline-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (single-machine runs only)", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_folder(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared checkpoint folder, one new leaf per call when ``unique``."""
    root = checkpoint_root(spark)
    leaf = list(parts) + ([uuid.uuid4().hex] if unique else [])
    return os.path.join(root, *leaf)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote in this run, wherever Spark can write."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def export_folder(spark: SparkSession, job: str) -> str:
    """The fixed folder of a job's exports, in the session's warehouse."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "exports", job)


def model_folder(spark: SparkSession, name: str) -> str:
    """The fixed folder of a fitted model, in the session's warehouse."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "models", name)


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str):
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(base, name))
