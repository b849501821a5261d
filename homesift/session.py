"""Session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job expects: times are read and printed in UTC,
# a record with a repeated key keeps its last value (as JSON parsers commonly
# do), and adaptive execution re-plans joins and splits skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "homesift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**REQUIRED_CONF, **RECOMMENDED_CONF, "spark.ui.enabled": "false",
            "spark.driver.memory": "8g"}
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``; every executor must be
    able to reach it. Where none is named, a local session gets a new folder of
    its own, as all its tasks share one disk; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="homesift-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df, name: str):
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used to cut a long lineage that several later steps read: the result is
    computed once, survives lost executors, and is never a machine-local path.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/work/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
