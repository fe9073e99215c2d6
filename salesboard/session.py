"""Spark session settings the reports are designed for.

Library functions never change session settings; this helper is for command
line runs and tests.  Adaptive execution re-plans joins at runtime
(broadcasting the roster while it is small, splitting skewed partitions when
one seller dominates) and coalesces small shuffle partitions.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "salesboard",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; a checkpoint folder is set
    only when the cluster names none."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: ``spark.checkpoint.dir``.

    When the session names none, a fresh local folder is used, which is only
    allowed in local mode; on a cluster the setting is required."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job on a cluster")
    path = tempfile.mkdtemp(prefix="salesboard-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path
