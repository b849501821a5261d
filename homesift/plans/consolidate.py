"""End-to-end consolidation: snapshots to the stored listing table.

One run reads every raw snapshot record, redacts, normalizes, applies the
locality gate and validation, appends the rejects to a daily quarantine log,
merges the valid rows into a new version of the stored table and reports
per site. The routed batch is computed once and written to the shared
folder, so the quarantine write, the merge and the report all read it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from homesift.operators.merge import routed_batch, summarize_run, upsert_routed
from homesift.plans.quarantine import reject_rows
from homesift.session import shared_dir
from homesift.sources.sinks import append_rejects


def consolidate(spark: SparkSession, tables_dir: str, out_root: str,
                run_time: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Run one consolidation into ``out_root``; return (merged table, per-site report)."""
    run_time = run_time or datetime.now(timezone.utc)
    routed = routed_batch(spark, tables_dir)
    append_rejects(reject_rows(routed, run_time), f"{out_root}/rejects")
    merged = upsert_routed(spark, tables_dir, routed, run_time)
    return merged, summarize_run(routed)


def consolidate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate every snapshot record and return the per-site run report.

    The report has one row per site plus a total row (``site_name`` NULL):
    records read, valid, upserted, rejected and valid-but-keyless, and the
    number of listings per site in the new stored table.
    """
    import uuid
    from pyspark.sql import functions as F
    out_root = f"{shared_dir(spark)}/consolidation/{uuid.uuid4().hex}"
    merged, report = consolidate(spark, tables_dir, out_root)
    stored = merged.groupBy(F.col("source_site").alias("site_name")).agg(F.count(F.lit(1)).alias("stored"))
    return report.join(stored, "site_name", "left")
