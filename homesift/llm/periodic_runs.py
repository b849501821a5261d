"""Runs of words that repeat with a period, such as a line said over and over.

Short periods are found by comparing the text with itself, shifted by each. Long
ones are found by string synchronising sets, one for each doubling of the scale:
places picked by the hashes around them, so that equal surroundings have them at
equal places. Where a run repeats, such a place repeats one period later, and two
places with equal surroundings propose the distance between them as a period.
Regions whose own period is short for the scale have no such places; they are
runs themselves, found at a smaller scale. Proposals are confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.texts import SpanHashes, clean, mix, span_powers

REPEATS = 3  # whole periods that a run has at least
LEAST_WORDS = 24
SHORT = 16  # periods below are found by shifting; larger ones at scales from a quarter of this on

Runs = np.ndarray  # rows of start, end, period


class WordHashes(SpanHashes):
    """Hashes of spans of words, given as numbers."""

    def __init__(self, words: np.ndarray):
        power, self.undo = span_powers(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        with np.errstate(over="ignore"):
            codes = mix((words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            np.cumsum(codes * power[:len(words)], out=self.sums[1:])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def shifted_runs(words: np.ndarray, period: int) -> Runs:
    """All runs of one period, by comparing the words with those ``period`` later."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words[period:] == words[:-period], [False]])))
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= REPEATS * period
    return np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1)


def own_periods(runs: Runs) -> Runs:
    """Each stretch with its smallest period, by start and period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    same = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[np.concatenate([[True], ~same])] if len(runs) else runs


def synchronised(hashes: WordHashes, scale: int, runs: Runs) -> np.ndarray:
    """Places that their next ``2 * scale`` words pick, wherever these stand.

    A place is picked if the first or the last of the windows of ``scale`` words
    from it on has the lowest hash of them. Windows with a period of up to a third
    of the scale don't count.
    """
    windows = hashes.windows(scale)
    steady = runs[(REPEATS * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.bincount(steady[:, 0], minlength=len(windows) + 1)[:len(windows) + 1] \
        - np.bincount(steady[:, 1] - scale + 1, minlength=len(windows) + 1)[:len(windows) + 1]
    steadily = np.cumsum(inside)[:-1] > 0
    ranks = np.where(steadily, ~np.uint64(0), windows)
    low = lowest(ranks, scale + 1)
    return np.flatnonzero((low != ~np.uint64(0)) & ((ranks[:len(low)] == low) | (ranks[scale:] == low)))


def proposed(hashes: WordHashes, scale: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from 4 to 8 times the scale at which the text repeats itself at once.

    Places with equal surroundings are more than a third of the scale apart, so
    each has at most 24 partners that are near enough.
    """
    around = hashes.of(places, places + 2 * scale)
    order = np.lexsort((places, around))
    places, around = places[order], around[order]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in count(1):
        apart = places[step:] - places[:-step]
        near = (around[step:] == around[:-step]) & (apart < 8 * scale)
        if not near.any():
            break
        near &= apart >= 4 * scale
        found.append((places[:-step][near], apart[near]))
    at, period = map(np.concatenate, zip(*found, strict=True))
    inside = at + 2 * period < len(hashes.sums)
    at, period = at[inside], period[inside]
    twice = hashes.of(at, at + period) == hashes.of(at + period, at + 2 * period)
    return at[twice], period[twice]


def extended(words: np.ndarray, hashes: WordHashes, at: np.ndarray, period: np.ndarray) -> Runs:
    """The runs around places where the text repeats itself, as far as they go on both sides."""
    left, right = np.zeros_like(at), np.zeros_like(at)
    for step in (1 << k for k in reversed(range(len(words).bit_length()))):
        for side, limit in ((left, at), (right, len(words) - at - period)):
            more = side + step <= limit
            begin = (at - side - step if side is left else at + side)[more]
            shift = begin + period[more]
            equal = hashes.of(begin, begin + step) == hashes.of(shift, shift + step)
            side[np.flatnonzero(more)[equal]] += step
    runs = np.unique(np.stack([at - left, at + right + period, period], axis=1), axis=0)
    runs = runs[runs[:, 1] - runs[:, 0] >= REPEATS * runs[:, 2]]
    exact = [(words[a + p:b] == words[a:b - p]).all() for a, b, p in runs]
    for a, b, p in runs[~np.array(exact, bool)]:  # the hashes were wrong: look at all words between
        around = shifted_runs(words[a:b], p) + [a, a, 0]
        runs = np.concatenate([runs, around])
    return runs[np.concatenate([np.array(exact, bool), np.ones(len(runs) - len(exact), bool)])]


def runs_of(words: np.ndarray, sizes: np.ndarray) -> Runs:
    """All runs of at least ``REPEATS`` periods in texts that stand one after the other.

    Texts are given by the numbers of their words; ``sizes`` counts them, with
    one further number after each text that occurs nowhere else.
    """
    found = own_periods(np.concatenate([shifted_runs(words, p) for p in range(1, min(SHORT, len(words)))] or [np.zeros((0, 3), np.int64)]))
    scale = SHORT // 4
    while (long := sizes > 4 * scale * REPEATS).any():
        # Texts too short for the scale are left out.
        kept = np.repeat(long, sizes)
        moved = np.cumsum(kept) - kept
        own = found[kept[found[:, 0]]]
        own[:, :2] -= (own[:, 0] - moved[own[:, 0]])[:, None]
        part = words[kept]
        hashes = WordHashes(part)
        places = synchronised(hashes, scale, own)
        more = extended(part, hashes, *proposed(hashes, scale, places[places + 2 * scale < len(part)]))
        back = np.flatnonzero(kept)
        more[:, :2] += (back[more[:, 0]] - more[:, 0])[:, None]
        found = own_periods(np.concatenate([found, more]))
        scale *= 2
    return found[found[:, 1] - found[:, 0] >= LEAST_WORDS]


def find_runs(docs: DataFrame) -> DataFrame:
    """Find every stretch of words that repeats at least three times in a row, and say each only once.

    Returns ``doc_id``, ``runs`` (``start`` and ``length`` in words, and the
    smallest ``period``, by start and period) and ``collapsed``: the text's words
    without those that only repeat a run's first period, joined by spaces. Words
    are runs of characters other than ASCII white space. Runs have 24 words or
    more, and no neighbouring word goes on with the period.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null or
    blank text has no words and no runs, rows without a doc_id are left out,
    repeated rows each get a result, and no rows give none.
    """
    span = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.encode().split() for text in batch["text"].to_pylist()]
            numbers: dict[bytes | int, int] = {}
            # Each text ends with its own number as a word, which no text has.
            words = np.array([numbers.setdefault(word, len(numbers)) for k, text in enumerate(texts) for word in (*text, k)], np.int64)
            sizes = np.array([len(text) + 1 for text in texts], np.int64)
            starts = np.cumsum(sizes) - sizes
            runs = runs_of(words, sizes)
            gone = np.cumsum(np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1)
                             - np.bincount(runs[:, 1], minlength=len(words) + 1)) > 0
            first = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
            collapsed = []
            for text, start, a, b in zip(texts, starts, first, first[1:]):
                kept = text if a == b else [word for word, drop in zip(text, gone[start:]) if not drop]
                collapsed.append(b" ".join(kept).decode())
            own = np.searchsorted(starts, runs[:, 0], "right") - 1
            columns = [runs[:, 0] - starts[own], runs[:, 1] - runs[:, 0], runs[:, 2]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.ListArray.from_arrays(first.astype(np.int32), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(span))),
                pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return clean(docs).mapInArrow(found, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarised(found: DataFrame) -> DataFrame:
    """The number of runs, the one with most repeats, and checksums of all runs and of the collapsed text."""
    # Ratios are compared as products, so that near ones aren't taken for equal.
    best = F.expr("""aggregate(runs, get(runs, 0), (best, run) ->
        IF(CAST(run.length AS DECIMAL(19)) * best.period > CAST(best.length AS DECIMAL(19)) * run.period, run, best))""")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
