"""Read the project's tables from a folder of Parquet files.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside
the folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.session import prepare

TABLES = (
    "portal_sites", "fetched_pages", "raw_records", "stored_listings",
    "fetch_runs", "yield_log", "feed_searches",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it produced fewer splits than cores.

    Large inputs arrive as many files and splits, and this is a no-op for them.
    A small input stored as one row group is read by a single task; the
    per-record parsing that follows is CPU-heavy, so such a scan is
    redistributed round-robin first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_records_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of raw text (records or pages) for per-row parsing."""
    return spread(read_table(spark, tables_dir, name))
