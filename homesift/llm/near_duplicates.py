"""Near-duplicate documents by the overlap of their word shingles.

An LSH forest proposes the pairs: documents are sorted by several signatures of
minimum hashes, and in each order a document's neighbours are those with which
it shares the longest prefix. So dense regions are searched to a greater depth
than sparse ones, and no region yields more than a few pairs for each row. Those
that a short sketch of both finds alike are confirmed on the full sets of shingles.

That joins most documents, large groups above all, at little cost, but can miss
links. An exact search then finds those left between groups: near duplicates
must share one of the shingles that are rarest in the corpus, so documents are
joined on these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.llm.texts import LOWER, SpanHashes, clean, distinct, documents, joined, mix, word_spans
from homesift.operators.components import components
from homesift.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80
TREES = 12
DEPTH = 8  # minimum hashes in a signature
SHARED = 3  # that two documents must share to be compared
SKETCH = 64  # minimum hashes of which four bits are kept to compare neighbours by
LIKENESS = 0.65  # of two sketches; true duplicates below it are left to the exact search
PARTNERS = 8  # that a document is compared with in full; further links are left to the exact search too
SAMPLE = 8  # one in so many documents is counted to tell common shingles
HOT_ROWS = 1000  # documents of one shingle that are joined in one piece
_SEEDS = np.random.default_rng(11).integers(1, 2**32, (2, TREES * DEPTH), dtype=np.uint32) | np.uint32(1)


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a batch of texts, and where each text's begin (one more at the end).

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer words than ``size`` is one shingle, one without words none.
    """
    data, starts = joined([t.encode().translate(LOWER) for t in texts])
    begin, end = word_spans(data)
    words = SpanHashes(data).of(begin, end)
    first = np.searchsorted(begin, starts)
    counts = np.diff(first)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], sizes)
    last = np.repeat(first[1:], sizes)
    total = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            inside = at + k < last
            total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[np.minimum(at + k, len(words) - 1)] if len(words) else 0, 1)
    return mix(total), out


def _signed(size: int):
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, at = shingles(rows["text"].tolist(), size)
            sets = [distinct(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            full = [k for k, s in enumerate(sets) if len(s)]
            keys: list[list[bytes] | None] = [None] * len(sets)
            same, sketch = [None] * len(sets), [None] * len(sets)
            if full:
                short = (np.concatenate([sets[k] for k in full]) >> np.uint64(32)).astype(np.uint32)
                begin = np.concatenate([[0], np.cumsum([len(sets[k]) for k in full])[:-1]])
                least = np.stack([np.minimum.reduceat((short ^ x) * y, begin) for x, y in _SEEDS.T], axis=1)
                signature = np.ascontiguousarray(mix(least.astype(np.uint64)).astype("<u2"))
                bits = (signature[:, :SKETCH] & 15).astype(np.uint8)
                bits = bits[:, ::2] << 4 | bits[:, 1::2]
                for k, row, own in zip(full, signature, bits, strict=True):
                    keys[k] = [bytes([n]) + tree.tobytes() for n, tree in enumerate(row.reshape(TREES, DEPTH))]
                    sketch[k] = own.tobytes()
                    same[k] = sets[k].sum(dtype=np.uint64).tobytes() + mix(sets[k]).sum(dtype=np.uint64).tobytes()
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets], "same": same, "keys": keys, "sketch": sketch,
                                "counts": [counted(own) for own in sets]})

    return signed


def _neighbours(percent: int):
    """Pairs of neighbours in a signature order that share enough of it, and are of like size and sketch."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the last two rows of the batch before
        for batch in batches:
            rows = [np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for name in ("key", "sketch")]
            rows += [batch[name].to_numpy() for name in ("node", "n_shingles")]
            if before:
                rows = [np.concatenate(both) for both in zip(before, rows, strict=True)]
            before = [column[-2:] for column in rows]
            found = []
            for step in (1, 2):
                (key, key2), (sketch, sketch2), (node, node2), (n, n2) = ((column[:-step], column[step:]) for column in rows)
                near = (key[:, :1 + 2 * SHARED] == key2[:, :1 + 2 * SHARED]).all(axis=1) & (100 * np.minimum(n, n2) >= percent * np.maximum(n, n2))
                differ = sketch[near] ^ sketch2[near]
                equal = np.count_nonzero(differ & 15 == 0, axis=1) + np.count_nonzero(differ >> 4 == 0, axis=1)
                found.append(np.stack([node[near], node2[near]])[:, equal >= LIKENESS * SKETCH])
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([np.minimum(a, b), np.maximum(a, b)], ["a", "b"])

    return paired


def _proposed(trees: DataFrame, percent: int) -> DataFrame:
    """Each document with those of its neighbours that come before it and are such in most signature orders."""
    parts = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = trees.repartitionByRange(parts, "key", "node").sortWithinPartitions("key", "node") \
        .mapInArrow(_neighbours(percent), "a long, b long").groupBy("a", "b").count()
    # At most two neighbours on either side in each order, so the lists are short.
    most = F.slice(F.sort_array(F.collect_list(F.struct("count", "a")), asc=False), 1, PARTNERS)
    return found.groupBy("b").agg(most.alias("most")).select(F.explode("most.a").alias("a"), "b")


def _rarest(size: int, percent: int, common: np.ndarray, counts: np.ndarray):
    """The shingles that a near duplicate of at most the same size must share one of.

    Shingles are ordered by their count in the corpus, then by hash. Any fixed
    order gives all pairs; this one gives few others.
    """
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, at = shingles(rows["text"].tolist(), size)
            sets = [distinct(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            first = []
            for own in sets:
                if len(common):
                    k = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    own = own[np.argsort(np.where(common[k] == own, counts[k], 0), kind="stable")]
                first.append(own[:len(own) - -(-percent * len(own) // 100) + 1].view(np.int64))
            yield pd.DataFrame({"node": rows["doc_id"], "n": [len(s) for s in sets], "first": first})

    return listed


def _between_groups(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of different components that can be near duplicates, by a join on their rarest shingles.

    Of two near duplicates, the smaller one has a shared shingle among even
    fewer of its own (``few``) than the larger one, since they agree in more of it.
    """
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    least = max(4, sample.count() // 10_000)  # bounds the list, whatever the number of documents
    common = sample.mapInPandas(_sets(size), "node long, shingles array<long>").select(F.explode("shingles").alias("shingle")) \
        .groupBy("shingle").count().where(F.col("count") >= least).toArrow()
    hashes = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    rarest = _rarest(size, percent, hashes[order], common["count"].to_numpy()[order])
    rows = materialize(docs.mapInPandas(rarest, "node long, n long, first array<long>"), "rarest") \
        .join(nodes.select("node", "component"), "node").select("node", "n", "component", F.posexplode("first").alias("place", "shingle"))
    shared = materialize(rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows")) \
        .where("low < high").select("shingle", F.ceil(F.col("rows") / HOT_ROWS).cast("int").alias("pieces")), "frequent")
    # Only shingles that other groups have too can be common: ``earlier`` counts those before each.
    earlier = F.row_number().over(Window.partitionBy("node").orderBy("place")) - 1
    rows = materialize(rows.join(shared, "shingle").withColumn("earlier", earlier), "shared")
    few = F.col("n") - F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent)) + 1
    x = rows.where(F.col("place") < few).withColumn("piece", F.pmod(F.xxhash64("node"), "pieces").cast("int")) \
        .select("shingle", "piece", *(F.col(c).alias(f"{c}_x") for c in ("node", "n", "component", "place", "earlier")))
    y = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    # What two sets can have in common at most, given the places of one shared shingle in both.
    most = F.least("earlier", "earlier_x") + F.least(F.col("n") - F.col("place"), F.col("n_x") - F.col("place_x"))
    pairs = x.join(y, ["shingle", "piece"]).where(
        (F.col("component") != F.col("component_x")) & (F.struct("n_x", "node_x") < F.struct("n", "node"))
        & (100 * F.col("n_x") >= percent * F.col("n")) & ((100 + percent) * most >= percent * (F.col("n") + F.col("n_x"))))
    # Before the first shared shingle they have nothing in common, as both are in the same order.
    first = pairs.groupBy("node_x", "node", "n_x", "n").agg(F.min(F.struct("place_x", "place")).alias("first"))
    behind = F.least(F.col("n") - F.col("first.place"), F.col("n_x") - F.col("first.place_x"))
    return first.where((100 + percent) * behind >= percent * (F.col("n") + F.col("n_x"))) \
        .select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b"))


def counted(own: np.ndarray) -> bytes:
    """A set's shingles counted by the last bits of their hashes, in about as many counts as it has shingles."""
    bits = (1 << len(own).bit_length()) - 1
    return np.minimum(np.bincount((own & np.uint64(bits)).astype(np.int64), minlength=bits + 1), 255).astype(np.uint8).tobytes()


def most_common(x: np.ndarray, y: np.ndarray) -> int:
    """How many shingles two documents have in common at most, by their counts."""
    while len(x) != len(y):  # the longer one is folded, as the last bits of a hash include those of fewer
        x, y = sorted((x, y), key=len)
        y = y[:len(y) // 2] + y[len(y) // 2:]
    return int(np.minimum(x, y).sum())


def _possible(percent: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for pair in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True):
                x, y = (np.frombuffer(counts, np.uint8).astype(np.int64) for counts in pair)
                near.append((100 + percent) * most_common(x, y) >= percent * int(x.sum() + y.sum()))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return kept


def _confirmed(pairs: DataFrame, docs: DataFrame, counts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets agree, written to the shared folder.

    Sets are large, and each goes to all pairs that it is in. So pairs are first
    tested with ``counts``, which are much smaller and never rule out a duplicate.
    """
    near = materialize(pairs.join(counts.toDF("a", "x"), "a").join(counts.toDF("b", "y"), "b").select("a", "b", "x", "y")
                       .mapInArrow(_possible(percent), "a long, b long"), "possible")
    # Written first, so that Spark knows its size before it moves any texts.
    ends = materialize(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ends")
    sets = materialize(docs.join(ends, "doc_id", "left_semi").mapInPandas(_sets(size), "node long, shingles array<long>"), "sets")
    common = F.size(F.array_intersect("x", "y"))
    return materialize(near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                       .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if their sets of distinct shingles have at least
    ``percent`` of their union in common; ``component_id`` is the smallest
    doc_id reachable over links, and ``kept`` marks that document.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null,
    empty or blank text has no shingles and is linked with nothing. Rows
    without a doc_id are left out. Repeated rows each get a result, and an
    empty table gives none.
    """
    docs = clean(docs)
    signed = materialize(docs.mapInPandas(
        _signed(shingle_words), "doc_id long, n_shingles long, same binary, keys array<binary>, sketch binary, counts binary"), "signed")
    # Documents with equal sets are searched for as one.
    alike = materialize(signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("node"), *[F.first(name).alias(name) for name in ("keys", "sketch", "n_shingles")]), "alike")
    pairs = materialize(_proposed(alike.select("node", "n_shingles", "sketch", F.explode("keys").alias("key")), percent), "pairs")
    counts = signed.select("doc_id", "counts")
    links = _confirmed(pairs, docs, counts, shingle_words, percent)
    labels = components(links)
    nodes = alike.select("node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    missed = _confirmed(materialize(_between_groups(docs, nodes, shingle_words, percent), "left"), docs, counts, shingle_words, percent)
    if not missed.isEmpty():
        labels = components(links.union(missed))
    classes = alike.select("same", "node").join(labels, "node", "left")
    return signed.select("doc_id", "n_shingles", "same").join(classes, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _sets(size: int):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, at = shingles(rows["text"].tolist(), size)
            yield pd.DataFrame({"node": rows["doc_id"], "shingles": [
                distinct(found[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]})

    return listed


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by four-word shingles of which four fifths agree."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=4)
