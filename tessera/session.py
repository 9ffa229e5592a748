"""Spark session settings and the shared work folder.

Jobs that must write before they can return a result (round trips, streams, table
changes) write below the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.  :func:`ensure_checkpoint_dir` fills the
setting in on a single machine only.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UTC session zone."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    It comes from ``setCheckpointDir`` or the setting ``spark.checkpoint.dir``.  Where neither is set, a
    session on one machine gets a fresh local folder, and a cluster an error: its executors would each
    write to a disk of their own."""
    context = spark.sparkContext
    if found := context.getCheckpointDir():
        return found
    found = context.getConf().get("spark.checkpoint.dir")
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        found = tempfile.mkdtemp(prefix="tessera-ckpt-")
    context.setCheckpointDir(found)
    return context.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "tessera-work", f"{name}-{uuid.uuid4().hex}")
