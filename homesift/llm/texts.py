"""What the text jobs share: reading documents and hashing spans of their bytes.

Spans are hashed with running sums over a whole batch of texts, so that the
hash of any span (a word, a run of characters, a window) costs the same few
array operations, however long the span is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.sources.tables import read_table

BATCH_ROWS = 128
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64


def bounded_batches(spark: SparkSession) -> None:
    """Keep the batches that go to Python small, since single texts can be long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def clean(docs: DataFrame) -> DataFrame:
    """The id and text of each document; a null text is empty, rows without an id are left out."""
    bounded_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(read_table(spark, tables_dir, "documents"))


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """One fixed random number for each byte value."""
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


_powers: list[np.ndarray] = []


def span_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept for the next batch."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16) * 5 // 4
        _powers.clear()
        for factor in (BASE, pow(BASE, -1, 2**64)):
            powers = np.full(size, factor, np.uint64)
            powers[0] = 1
            _powers.append(np.cumprod(powers, dtype=np.uint64))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each number over all of its bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct numbers, ascending; by sorting, which is faster here than by hashing."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


class SpanHashes:
    """Hashes of spans of one byte array; equal bytes give equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        power, self.undo = span_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(_codes()[data] * power[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.undo[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        with np.errstate(over="ignore"):
            return mix((self.sums[width:] - self.sums[:n]) * self.undo[:n])


def joined(texts: list[bytes], gap: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a gap after each, and where each text starts (one more at the end)."""
    data = np.frombuffer(gap.join([*texts, b""]), np.uint8)
    sizes = np.fromiter((len(t) + len(gap) for t in texts), np.int64, len(texts))
    return data, np.concatenate([[0], np.cumsum(sizes)])


LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that aren't ASCII white space."""
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    return edge[::2], edge[1::2]
