"""Toxicity scores from a linear classifier over runs of characters.

The features are the runs of 4, 6 and 8 bytes that a text contains, each scaled by
the naive Bayes log-count ratio of its frequency in toxic and other texts. The
weights come from logistic regression on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import SpanHashes, bounded_batches, clean, distinct, documents, joined
from homesift.session import materialize
from homesift.sources.tables import read_table

RUNS = (4, 6, 8)
BITS = 20  # of a feature's number
SAMPLE = 1500  # labelled documents of either kind
THRESHOLD = 0.7


def _features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, as the text's place in the batch and the feature's number.

    Every text stands between spaces of its own, so its neighbours don't matter.
    """
    gap = b" " * max(RUNS)
    data, starts = joined([b" " + t.lower().encode() for t in texts], gap)
    ends = starts[1:] - len(gap)
    hashes, found = SpanHashes(data), []
    for width in RUNS:
        numbers = (hashes.windows(width) >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.arange(len(numbers)) if wanted is None else np.flatnonzero(wanted[numbers])
        text = np.searchsorted(starts, at, "right") - 1
        inside = at < ends[text]  # the others begin behind their text and reach into the next
        found.append((text[inside] << BITS) | numbers[at[inside]])
    keys = distinct(np.concatenate(found))
    return keys >> BITS, keys & (1 << BITS) - 1


def _telling(good: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """Which features stand in toxic texts clearly more or less often than their share of all texts."""
    count = good + bad
    surprise = (bad - count * share) / np.sqrt(count * share * (1 - share) + 1e-9)
    return (count >= 4) & (np.abs(surprise) > 4)


@dataclass
class Classifier:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, toxic: np.ndarray, features: list[np.ndarray], totals: tuple[int, int] | None = None, steps: int = 300) -> Classifier:
        """``toxic`` has 0 or 1 for each text, ``features`` the numbers of its distinct features.

        Where ``features`` lacks those that tell nothing, ``totals`` says how many
        features the other and the toxic texts have in all.
        """
        size, share = 1 << BITS, (toxic.sum() + 1) / (len(toxic) + 2)
        good, bad = np.zeros(size), np.zeros(size)
        for is_toxic, own in zip(toxic, features, strict=True):
            (bad if is_toxic else good)[own] += 1
        chosen = np.flatnonzero(_telling(good, bad, share))
        all_good, all_bad = totals or (good.sum(), bad.sum())
        ratio = np.log((bad + 1) / (all_bad + 1)) - np.log((good + 1) / (all_good + 1))
        place = np.full(size, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        used = [columns[columns >= 0] for columns in (place[own] for own in features)]
        texts = np.repeat(np.arange(len(toxic)), [len(columns) for columns in used])
        columns = np.concatenate([*used, np.zeros(0, np.int32)])
        values = ratio[chosen][columns]
        weights, bias = np.zeros(len(chosen)), np.log(share / (1 - share))
        seen, seen_bias = np.full(len(chosen), 1e-8), 1e-8
        for _ in range(steps):  # steps shrink where the gradients so far were large
            score = bias + np.bincount(texts, weights[columns] * values, len(toxic))
            miss = 1 / (1 + np.exp(-score)) - toxic
            slope = np.bincount(columns, miss[texts] * values, len(chosen)) + 0.1 * weights
            seen += slope**2
            seen_bias += miss.sum() ** 2
            weights -= 0.1 * slope / np.sqrt(seen)
            bias -= 0.1 * miss.sum() / np.sqrt(seen_bias)
        return cls(chosen, weights * ratio[chosen], float(bias))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Every feature's weight, and whether it has one."""
        weights, wanted = np.zeros(1 << BITS), np.zeros(1 << BITS, bool)
        weights[self.features], wanted[self.features] = self.weights, True
        return weights, wanted

    def scores(self, texts: list[str], weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        places, features = _features(texts, wanted)
        total = self.bias + np.bincount(places, weights[features], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

        ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null
        text counts as empty and gets the score of a text without features. Rows
        without a doc_id are left out; repeated rows get equal scores.
        """
        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights, wanted = self.tables()
            for rows in batches:
                yield pd.DataFrame({"doc_id": rows["doc_id"], "score": self.scores(rows["text"].tolist(), weights, wanted)})

        return clean(docs).mapInPandas(scored, "doc_id long, score double")

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """The rows of ``docs``, with all their columns, whose text scores below the threshold."""
        bounded_batches(docs.sparkSession)

        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, wanted = self.tables()
            for rows in batches:
                scores = self.scores([text or "" for text in rows["text"].to_pylist()], weights, wanted)
                yield rows.filter(pa.array(scores < threshold))

        return docs.mapInArrow(passed, docs.schema)


def held_out(doc_id="doc_id"):
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on at most ``sample`` toxic and as many other documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels and held-out
    documents are left aside. Without labelled documents every text scores 0.5.
    """
    known = labels.select("doc_id", "toxic").where("toxic IS NOT NULL").where(~held_out())
    some = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(sample) for kind in (0, 1)]
    good, bad = known.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts, features = _features(rows["text"].tolist())
            at = np.searchsorted(texts, np.arange(len(rows) + 1))
            yield pd.DataFrame({"toxic": rows["toxic"], "features": [
                features[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for rows in batches:
            for toxic, features in zip(rows["toxic"], rows["features"], strict=True):
                counts[int(toxic), np.frombuffer(features, "<u4")] += 1
        feature = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"feature": feature, "good": counts[0, feature], "bad": counts[1, feature]})

    # ``sample`` bounds both the broadcast ids and the rows that are written.
    texts = materialize(clean(docs).join(F.broadcast(some[0].union(some[1])), "doc_id").mapInPandas(featured, "toxic double, features binary"), "labelled")
    n, toxic, *totals = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0)), *[
        F.coalesce(F.sum(F.when(F.col("toxic") == kind, F.length("features") / 4)), F.lit(0.0)) for kind in (0, 1)]).first()
    share = (toxic + 1) / (n + 2)

    def telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.loc[_telling(rows["good"].to_numpy(), rows["bad"].to_numpy(), share), ["feature"]]

    # Only features that tell something come back, which are few.
    counts = texts.mapInPandas(counted, "feature long, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    wanted = np.zeros(1 << BITS, bool)
    wanted[counts.mapInPandas(telling, "feature long").toPandas()["feature"].to_numpy(np.int64)] = True

    def thinned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.frombuffer(features, "<u4") for features in rows["features"]]
            yield rows.assign(features=[features[wanted[features]].tobytes() for features in found])

    rows = texts.mapInPandas(thinned, texts.schema).collect()
    classifier = Classifier.fit(np.array([row["toxic"] for row in rows], float), [np.frombuffer(row["features"], "<u4") for row in rows], tuple(totals))
    # The sample has more toxic texts than the labels as a whole.
    classifier.bias += np.log((bad + 1) / (good + 1)) - np.log((min(bad, sample) + 1) / (min(good, sample) + 1))
    return classifier


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, with a classifier learned from the labelled ones that aren't held out."""
    docs = documents(spark, tables_dir)
    classifier = train(docs, read_table(spark, tables_dir, "labels"))
    return classifier.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
