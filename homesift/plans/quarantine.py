"""Rejected records as quarantine log rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.operators.normalize import LISTING_FIELDS


def reject_rows(routed: DataFrame, run_time: datetime) -> DataFrame:
    """One log row per rejected record: time, day, site, reason, normalized row and redacted raw row."""
    rejected = routed.where("reason IS NOT NULL")
    normalized = F.to_json(F.struct(*[F.col(c) for c in LISTING_FIELDS if c in routed.columns]))
    return rejected.select(
        F.lit(run_time).cast("timestamp").alias("rejected_at"),
        F.to_date(F.lit(run_time).cast("timestamp")).alias("rejected_date"),
        "site_name", "snapshot_date", "pos", "reason",
        normalized.alias("normalized"), F.col("raw_data").alias("raw"))
