"""Jobs that write raw records as daily snapshots and rejects as a quarantine log.

Each job writes under a fresh folder in the shared folder and returns what it
wrote, read back, so a caller can check the written data directly.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.operators.merge import routed_batch
from homesift.plans.quarantine import reject_rows
from homesift.session import shared_dir
from homesift.sources.sinks import append_rejects, read_snapshot_json, write_snapshot_csv, write_snapshot_json
from homesift.sources.tables import read_table


def _fresh(spark: SparkSession, kind: str) -> str:
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def sink_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every raw record as JSON snapshots per site and day; return the written rows."""
    root = _fresh(spark, "snapshots")
    records = read_table(spark, tables_dir, "raw_records")
    if not write_snapshot_json(records, root):
        return records.select("site_name", "snapshot_date", "pos", "record").limit(0)
    return read_snapshot_json(spark, root)


def sink_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each site's daily snapshots as CSV; return the number of rows written for each."""
    root = _fresh(spark, "snapshots_csv")
    write_snapshot_csv(read_table(spark, tables_dir, "raw_records"), root)
    # Headers differ from day to day, so only the first column is read, which is all that counting needs.
    back = spark.read.schema("first string, site_name string, snapshot_date date, block long").option("basePath", root) \
        .options(header=True, multiLine=True, escape='"').csv(root)
    return back.groupBy("site_name", "snapshot_date").agg(F.count("*").alias("rows"))


def sink_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every rejected raw record to a daily reject log; return the log read back."""
    root = _fresh(spark, "rejects")
    rows = reject_rows(routed_batch(spark, tables_dir), datetime.now(timezone.utc))
    append_rejects(rows, root)
    return spark.read.json(root)
