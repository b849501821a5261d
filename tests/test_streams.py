"""Streams give what the batch jobs give, in one batch or several, and after a stop. Checks here are made up for the tests."""

import random
from datetime import datetime

import pytest
from homesift.streaming.alerts import merged
from homesift.streaming.jobs import stream_site_yields, stream_yield_alerts

START = datetime(2026, 10, 1)


def in_files(spark, data_dir, path, table, order):
    """A copy of the small tables with one of them in four files, ordered by a column."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").orderBy(order).toPandas()
    for k in range(4):
        part = rows.iloc[len(rows) * k // 4:len(rows) * (k + 1) // 4]
        spark.createDataFrame(part, spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").schema).coalesce(1) \
            .write.mode("append").parquet(f"{path}/{table}.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/portal_sites.parquet").write.parquet(f"{path}/portal_sites.parquet")
    return str(path)


def test_late_checks_are_marked():
    _, rows = merged(None, [(1, 50, 9), (2, 10, 9), (3, 60, 9)])
    assert {at: late for at, *_, late, _ in rows} == {1: True, 2: False, 3: False}
