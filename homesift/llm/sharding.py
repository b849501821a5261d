"""A reproducible shuffle of all rows into shards, without sorting by a random number.

A Feistel network permutes the row numbers 0 to n-1, and the permuted number
gives shard and slot. So anyone who knows n and the key can compute where a row
went, or which row a slot holds, without reading the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import mix
from homesift.operators.sequence import with_global_row_number
from homesift.sources.tables import read_table

SHARDS = 24
KEY = 20_240_611
ROUNDS = 6


def _rounds(left: np.ndarray, right: np.ndarray, side: int, key: int, back: bool) -> tuple[np.ndarray, np.ndarray]:
    for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
        seed = mix(np.array([key * ROUNDS + k + 1], np.uint64))
        if back:
            left, right = (right + side - (mix(left.astype(np.uint64) ^ seed) % np.uint64(side)).astype(np.int64)) % side, left
        else:
            left, right = right, (left + (mix(right.astype(np.uint64) ^ seed) % np.uint64(side)).astype(np.int64)) % side
    return left, right


def permuted(rows: np.ndarray, n: int, key: int = KEY, back: bool = False) -> np.ndarray:
    """Where each row number goes in a permutation of 0 to n-1; ``back`` gives the row at a place.

    The network permutes the smallest square number of values that holds n.
    A value that lands beyond n is sent on until it falls below (cycle walking).
    """
    side = int(np.ceil(np.sqrt(n)))
    side += side * side < n
    out = np.asarray(rows, np.int64).copy()
    beyond = np.ones(len(out), bool)
    while beyond.any():
        left, right = _rounds(out[beyond] // side, out[beyond] % side, side, key, back)
        out[beyond] = left * side + right
        beyond = out >= n
    return out


def shard(rows: DataFrame, order: list[str], shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    Rows are numbered by ``order``, so the result doesn't depend on files or
    partitions. Rows that are equal in ``order`` share out their places among
    themselves. Nulls sort first. An empty table stays empty.
    """
    numbered = with_global_row_number(rows, order, "__row")
    n = numbered.count()
    places = F.pandas_udf(lambda row: pd.Series(permuted(row.to_numpy() - 1, n, key)), "long")
    return numbered.withColumn("__place", places("__row")) \
        .withColumn("shard", (F.col("__place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("__place") / shards)).drop("__row", "__place")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 24 shards by rows: each shard gets an equal number."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard(docs, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
