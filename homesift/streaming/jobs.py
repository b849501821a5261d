"""Structured Streaming jobs over the record, page and yield-log tables.

Every job reads its table as a file stream and processes micro-batches with
``foreachBatch``. Each batch's output is written under a folder named by the
batch id, overwriting it, so a batch replayed after a failure or restart
replaces its own earlier output instead of duplicating it; the stream's
checkpoint (under the shared folder) records which batches are done, so a
restarted job resumes where it stopped. Final results are read from what the
batches wrote, so they equal the batch jobs over the same input.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.operators.merge import latest_version, merge_batch, route_records, summarize_run, \
    valid_batch, write_version
from homesift.operators.monitor import with_silent_days
from homesift.plans.extract_pages import records_from_pages
from homesift.plans.quarantine import reject_rows
from homesift.session import shared_dir
from homesift.sources.sinks import write_snapshot_json
from homesift.sources.tables import read_table, table_path
from homesift.streaming.alerts import latest_alerts, yield_alerts

LATE_DAYS = 7  # that a record may arrive after its day's snapshot was taken


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a file stream (a folder of files or a single file)."""
    path = table_path(tables_dir, name)
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: stream its folder, restricted to that file's name.
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def run_stream(stream: DataFrame, handle_batch, checkpoint: str, once: bool = True, mode: str = "append"):
    """Run ``handle_batch(batch_df, batch_id)`` over the stream; with ``once``, drain what is there and stop."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def job_root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or f"{shared_dir(spark)}/streams/{name}/{uuid.uuid4().hex}"


# ------------------------------------------------------------------ site yields

def daily_yields(records: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Records per site and event-time day of a record stream; copies count once.

    Spark keeps the keys and counts of recent days as state. A record of a day
    that ended more than ``late_days`` before the newest day of earlier batches
    is too late: its day is closed, and it no longer counts.
    """
    day = F.col("snapshot_date").cast("timestamp")
    return records.select("site_name", "pos", day.alias("day")).withWatermark("day", f"{late_days} days") \
        .dropDuplicates(["site_name", "day", "pos"]).groupBy("site_name", F.window("day", "1 day")).count() \
        .select("site_name", F.col("window.start").cast("date").alias("snapshot_date"), F.col("count").alias("records"))


def stream_site_yields(spark: SparkSession, tables_dir: str, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Records per site and day counted from the raw record stream, 0 for silent sites.

    Each batch gives the new counts of the days it touched; the last one of a day counts.
    """
    root = job_root(spark, "site_yields", root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    run_stream(daily_yields(table_stream(spark, tables_dir, "raw_records", files_per_batch)), handle, f"{root}/checkpoint", mode="update")
    counts = spark.read.parquet(f"{root}/counts").groupBy("site_name", "snapshot_date").agg(F.max_by("records", "batch").alias("records"))
    return with_silent_days(counts, read_table(spark, tables_dir, "portal_sites"))


# ------------------------------------------------------------------ yield alerts

def stream_yield_alerts(spark: SparkSession, tables_dir: str, root: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Yield checks classified as they arrive, with each site's history and streaks kept as state."""
    root = job_root(spark, "yield_alerts", root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")

    run_stream(yield_alerts(table_stream(spark, tables_dir, "yield_log", files_per_batch)), handle, f"{root}/checkpoint", mode="update")
    return latest_alerts(spark.read.parquet(f"{root}/alerts"))


# ------------------------------------------------------------------ consolidation

def stream_consolidate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consolidate raw records batch by batch into versions of the stored table.

    Each batch is routed (redact, normalize, gate, validate), its rejects are
    written to the quarantine log, and its valid rows are merged into the
    newest complete version of the stored table (at first, the given table),
    giving a new version named by the batch id. Returns the per-site report
    of every batch.
    """
    root = job_root(spark, "consolidate", root)
    sites = read_table(spark, tables_dir, "portal_sites").cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_time = datetime.now(timezone.utc)
        routed_path = f"{root}/routed/batch={batch_id}"
        route_records(batch, sites).write.mode("overwrite").parquet(routed_path)
        routed = spark.read.parquet(routed_path)
        reject_rows(routed, run_time).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        version = f"{batch_id:012d}"
        prior = latest_version(spark, f"{root}/listings", before=version)
        stored = spark.read.parquet(prior) if prior else read_table(spark, tables_dir, "stored_listings")
        write_version(merge_batch(stored, valid_batch(routed), run_time), f"{root}/listings", version, replace=True)

    run_stream(table_stream(spark, tables_dir, "raw_records"), handle, f"{root}/checkpoint")
    sites.unpersist()
    return summarize_run(spark.read.parquet(f"{root}/routed").drop("batch"))


# ------------------------------------------------------------------ page extraction

def stream_extract_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Extract records from fetched pages as they arrive and append them to daily snapshots.

    A batch's records are positioned after the records already in the same
    site's day (the running counts are kept per batch as a small table) and
    written to that day's snapshot folder. Returns the snapshots read back.
    """
    root = job_root(spark, "extract_pages", root)
    sites = read_table(spark, tables_dir, "portal_sites").cache()
    selectors = read_table(spark, tables_dir, "site_selectors")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = records_from_pages(batch, sites, selectors)
        version = f"{batch_id:012d}"
        prior = latest_version(spark, f"{root}/positions", before=version)
        if prior:
            offsets = spark.read.parquet(prior)
            records = records.join(offsets, ["site_name", "snapshot_date"], "left") \
                .withColumn("pos", F.col("pos") + F.coalesce("next_pos", F.lit(0))).drop("next_pos")
        landed_path = f"{root}/landed/batch={batch_id}"
        records.write.mode("overwrite").parquet(landed_path)
        landed = spark.read.parquet(landed_path)
        write_snapshot_json(landed, f"{root}/snapshots/batch={batch_id}")
        counts = landed.groupBy("site_name", "snapshot_date").agg((F.max("pos") + 1).alias("next_pos"))
        if prior:
            counts = counts.unionByName(spark.read.parquet(prior)).groupBy("site_name", "snapshot_date") \
                .agg(F.max("next_pos").alias("next_pos"))
        write_version(counts, f"{root}/positions", version, replace=True)

    run_stream(table_stream(spark, tables_dir, "fetched_pages"), handle, f"{root}/checkpoint")
    sites.unpersist()
    return spark.read.parquet(f"{root}/landed").drop("batch")
