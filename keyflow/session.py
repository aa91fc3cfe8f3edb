"""Session helpers and the shared working folder.

Jobs that write intermediate tables, output logs or streaming checkpoints put
them under the folder named by ``spark.checkpoint.dir``: on a cluster that is
shared storage every executor can reach.  The setting is read from the
session; only when it is unset (a local run) is one chosen here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def create_session(master: str | None = None, app_name: str = "keyflow",
                   shuffle_partitions: int | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Timestamps are handled in UTC, adaptive execution is on so that shuffle
    partitions coalesce and skewed join partitions split at run time, Parquet
    footers answer the minimum/maximum/count statistics the ordered scans use
    for chunking, and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    When the session names none, a ``_keyflow_work`` folder inside the
    session's warehouse directory is registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_keyflow_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/keyflow/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"
