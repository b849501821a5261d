"""Remove passages that also stand earlier in the corpus, byte for byte.

The suffixes of all texts are too many to sort: a suffix array takes several
times the space of the text. Instead, passages are sampled and grouped by hash,
and no suffix is sorted. A place is sampled where its first bytes hash lowest among the windows
around it, so equal passages have their samples in equal places. A sample
carries the span of text whose windows it stands for. Equal spans are settled as
a whole: all but the first are repeated. Where spans differ but agree for long
enough on one side of the sample, the windows of one span of each kind are
grouped by hash in a second level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import SpanHashes, clean, documents
from homesift.session import materialize

WIDTH = 100
CORE = 32  # bytes by which samples are chosen and compared first
SAMPLE = ["core", "span", "left", "right", "start", "windows", "several"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the lowest of each ``width`` consecutive values stands; values are distinct in practice."""
    low, step = values, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    rest = width - step
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def sampled(text: bytes, width: int) -> list[np.ndarray]:
    """A text's runs of windows with the same sampled suffix, as the columns of ``SAMPLE``.

    ``start`` and ``windows`` place a run, ``core`` is the hash of its sample and
    ``span`` that of all its bytes. A window with the sample has at least half of
    its other bytes on one side: ``left`` and ``right`` hash the sample with as
    many (0 where the text is too short). ``several`` says that the sample stands
    more than once in the run, so that its place is not certain.
    """
    hashes, reach = SpanHashes(np.frombuffer(text, np.uint8)), width - CORE
    cores = hashes.windows(CORE)
    low = _lowest(cores, reach + 1)
    start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    end = np.concatenate([start[1:], [len(low)]])
    # A suffix is a sample if its hash is the lowest of a window around it; runs and their samples come in the same order.
    at = np.flatnonzero(~_lowest(~np.pad(low, reach), reach + 1) == cores)
    first = np.flatnonzero(np.concatenate([[True], cores[at[1:]] != cores[at[:-1]]]))
    several, at, half = np.diff(np.concatenate([first, [len(at)]])) > 1, at[first], (reach + 1) // 2
    left = np.where(at >= half, hashes.of(np.maximum(at - half, 0), at + CORE), 0)
    right = np.where(at + CORE + half <= len(text), hashes.of(at, np.minimum(at + CORE + half, len(text))), 0)
    return [low[start].view(np.int64), hashes.of(start, end + width - 1).view(np.int64), left.astype(np.uint64).view(np.int64),
            right.astype(np.uint64).view(np.int64), start, end - start, several]


def _table(found: list[tuple[int, list[np.ndarray]]], names: list[str]) -> pd.DataFrame:
    """The columns found in each document as one table, with its ``doc_id``."""
    sizes = [len(columns[0]) for _, columns in found]
    table = {name: np.concatenate(parts) for name, parts in zip(names, zip(*(columns for _, columns in found), strict=True), strict=True)}
    return pd.DataFrame(table | {"doc_id": np.repeat([doc_id for doc_id, _ in found], sizes)})


def _comparable(kinds: DataFrame) -> DataFrame:
    """The kinds of span that may share a window with another kind, or have one twice."""
    sides = kinds.select("core", "span", F.explode(F.array("left", "right")).alias("side")).where("side <> 0")
    alike = sides.groupBy("core", "side").agg(F.min("span").alias("least"), F.max("span").alias("most")).where("least <> most")
    unsure = kinds.where("several").select("core").distinct()
    return sides.join(alike, ["core", "side"], "left_semi").select("core", "span") \
        .union(kinds.join(unsure, "core", "left_semi").select("core", "span")).distinct()


def repeats(docs: DataFrame, width: int) -> DataFrame:
    """Windows whose bytes also stand earlier: ``doc_id``, and runs of ``windows`` from ``start`` on."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(doc_id, sampled(data, width)) for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True)
                     if len(data := text.encode()) >= width]
            if found:
                yield _table(found, SAMPLE)

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc_id, text, start, n in zip(*(rows[c] for c in ("doc_id", "text", "start", "windows")), strict=True):
                hashes = SpanHashes(np.frombuffer(text.encode(), np.uint8)).windows(width)
                at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)  # the windows of each run
                at = at[at < len(hashes)]
                found.append((doc_id, [hashes[at].view(np.int64), at]))
            if found:
                yield _table(found, ["window", "start"])

    samples = docs.mapInPandas(sample, "core long, span long, left long, right long, start int, windows int, several boolean, doc_id long")
    shared = samples.groupBy("core").agg(F.count("*").alias("n"), F.max("several").alias("any")).where("n > 1 OR any").select("core")
    samples = materialize(samples.join(shared, "core", "left_semi"), "samples")
    place = F.struct("doc_id", "start")
    kinds = materialize(samples.groupBy("core", "span").agg(
        F.min(place).alias("first"), *[F.first(name).alias(name) for name in ("windows", "left", "right")],
        F.max("several").alias("several"), F.count("*").alias("n")), "kinds")
    whole = samples.join(kinds.where("n > 1").select("core", "span", "first"), ["core", "span"]) \
        .where(place > F.col("first")).select("doc_id", "start", "windows")
    # Spans that differ but share their sample may still share windows: look at the first span of each kind.
    runs = kinds.join(_comparable(kinds), ["core", "span"], "left_semi").groupBy(F.col("first.doc_id").alias("doc_id")) \
        .agg(F.collect_list(F.struct(F.col("first.start").alias("start"), "windows")).alias("runs"))
    windows = materialize(docs.join(runs, "doc_id").select("doc_id", "text", "runs.start", "runs.windows").mapInPandas(opened, "window long, start int, doc_id long"), "windows")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(firsts, "window").where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))
    return whole.union(single)


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each document without the bytes covered by strings of ``width`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the bytes that are left). ``docs`` has ``doc_id`` and
    ``text``; further columns are ignored. A null or short text is kept whole,
    rows without a doc_id are left out, and an empty table gives no rows.
    Documents are told apart by their ids: rows with the same id are taken for one.
    """
    docs = clean(docs)
    found = repeats(docs, width).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, start, windows in zip(*(rows[c] for c in ("doc_id", "text", "start", "windows")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = np.zeros(len(data), bool)
                if start is not None:
                    begun, ended = (np.bincount(np.minimum(at, len(data)), minlength=len(data) + 1)
                                    for at in (start, start + windows + width - 1))
                    gone = np.cumsum(begun - ended)[:-1] > 0
                edges = np.count_nonzero(np.diff(np.concatenate([[False], gone])) & gone) if len(data) else 0
                out.append((doc_id, len(data), int(gone.sum()), int(edges), data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(found, "doc_id", "left").select("doc_id", "text", "runs.start", "runs.windows").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of at least 100 bytes from all documents."""
    return without_repeats(documents(spark, tables_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
