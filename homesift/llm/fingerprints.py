"""Document fingerprints: hash trees whose roots test equality and whose branches locate edits.

The leaves are short runs of words, cut where a word's own hash says so, so an
insertion moves no later cut. Leaves make up paragraphs (lines), paragraphs
make up sections, and sections the document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import SpanHashes, clean, distinct, documents, joined, word_spans

LEAF_WORDS = 4  # on average; a power of two
SECTION_PARAGRAPHS = 8  # on average; a power of two
LEAF_BITS = 24  # of each leaf's digest in a fingerprint


@dataclass
class Trees:
    """Digests of a batch of documents; ``*_of`` has where each parent's children start, and one more."""

    leaves: np.ndarray
    paragraphs: np.ndarray
    sections: np.ndarray
    leaf_ends: np.ndarray  # in bytes of the batch
    paragraph_of: np.ndarray
    section_of: np.ndarray
    document_of: np.ndarray  # by sections
    leaves_of: np.ndarray  # of documents, by leaves
    roots: list[str]


def _parents(children: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A digest for each run of children, from their digests."""
    return SpanHashes(children.view(np.uint8)).of(starts[:-1] * 8, starts[1:] * 8)


def hash_trees(texts: list[bytes]) -> Trees:
    data, starts = joined(texts)
    word_starts, word_ends = word_spans(data)
    hashes = SpanHashes(data)
    line_ends = np.flatnonzero(data == 10) + 1  # the gap after each text ends its last line
    cut = word_ends[hashes.of(word_starts, word_ends) % np.uint64(LEAF_WORDS) == 0]
    ends = distinct(np.concatenate([cut, line_ends]))
    leaves = hashes.of(np.concatenate([[0], ends[:-1]]), ends)
    zero = np.zeros(1, np.int64)
    paragraph_of = np.concatenate([zero, np.searchsorted(ends, line_ends) + 1])
    paragraphs = _parents(leaves, paragraph_of)
    last = np.searchsorted(line_ends, starts[1:])
    ends_section = paragraphs % np.uint64(SECTION_PARAGRAPHS) == 0
    ends_section[last] = True
    section_of = np.concatenate([zero, np.flatnonzero(ends_section) + 1])
    sections = _parents(paragraphs, section_of)
    document_of = np.concatenate([zero, np.searchsorted(section_of[1:], last + 1) + 1])
    roots = [hashlib.blake2b(sections[a:b].tobytes() + zlib.crc32(text).to_bytes(4, "little"), digest_size=16).hexdigest()
             for text, a, b in zip(texts, document_of[:-1], document_of[1:], strict=True)]
    leaves_of = np.concatenate([zero, np.searchsorted(ends, starts[1:]) + 1])
    return Trees(leaves, paragraphs, sections, ends, paragraph_of, section_of, document_of, leaves_of, roots)


def as_strings(trees: Trees) -> list[str]:
    """Root, then the first digits of all leaves in order: what a document's fingerprint is compared by."""
    digits = np.ascontiguousarray(trees.leaves.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LEAF_BITS // 8]).tobytes().hex()
    at = (trees.leaves_of * LEAF_BITS // 4).tolist()
    return [f"{root}:{digits[a:b]}" for root, a, b in zip(trees.roots, at[:-1], at[1:], strict=True)]


def likeness(a: Trees, b: Trees) -> np.ndarray:
    """For each pair of documents in the same place, the share of leaves that both have (1 for equal roots)."""
    def keyed(trees: Trees) -> np.ndarray:
        doc = np.repeat(np.arange(len(trees.roots), dtype=np.uint64), np.diff(trees.leaves_of))
        return distinct(doc << np.uint64(LEAF_BITS) | trees.leaves & np.uint64((1 << 4 * LEAF_BITS // 4) - 1))

    n, ka, kb = len(a.roots), keyed(a), keyed(b)
    count = lambda keys: np.bincount((keys >> np.uint64(LEAF_BITS)).astype(np.int64), minlength=n)
    shared = count(np.intersect1d(ka, kb, assume_unique=True))
    equal = np.array([x == y for x, y in zip(a.roots, b.roots, strict=True)], bool)
    return np.where(equal, 1.0, 2 * shared / (count(ka) + count(kb)))


def after_each_other(docs: DataFrame) -> DataFrame:
    """Lay out documents by ascending doc_id, in blocks of consecutive ids.

    Every block begins with a copy of the row before it (``lead``); the first
    begins with the last row of all. Only the block borders, one number for
    each block, pass through the driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = np.unique(docs.approxQuantile("doc_id", [k / (2 * parts) for k in range(1, 2 * parts)], 0.1 / parts)).astype(np.int64)
    block = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(borders, ids, "right")), "long")
    last = docs.select("doc_id").groupBy(block("doc_id").alias("block")).agg(F.max("doc_id").alias("last")).orderBy("block").collect()
    leads: dict[int, list[int]] = {}
    for before, row in zip(last[-1:] + last[:-1], last, strict=True):
        leads.setdefault(before["last"], []).append(row["block"])
    blocks = F.pandas_udf(lambda ids: pd.Series(
        [[b, *leads.get(i, ())] for i, b in zip(ids, np.searchsorted(borders, ids, "right"), strict=True)]), "array<long>")
    return docs.select("*", F.posexplode(blocks("doc_id")).alias("copy", "block")) \
        .withColumn("lead", F.col("copy") > 0).drop("copy").repartition(parts, "block") \
        .sortWithinPartitions("block", F.desc("lead"), "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare them and the neighbour's.

    The edited copy has its second half replaced by the beginning of the next
    text in descending doc_id order (the last is followed by the first).
    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null
    text counts as empty, whose fingerprint has no words but is defined. Rows
    without a doc_id are left out, repeated rows follow each other in the order
    of their texts, and an empty table gives no rows.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
        "near_edited double, near_next double"

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = ""
        for rows in batches:
            texts = rows["text"].tolist()
            following = [before, *texts[:-1]]
            edited = [(t[:len(t) - len(t) // 2] + f[:len(t) // 2]).encode() for t, f in zip(texts, following, strict=True)]
            own, other, changed = hash_trees([t.encode() for t in texts]), hash_trees([f.encode() for f in following]), hash_trees(edited)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "n_chars": [len(t) for t in texts],
                "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
                "fingerprint": as_strings(own), "edited_fingerprint": as_strings(changed),
                "near_edited": likeness(own, changed), "near_next": likeness(own, other)})[~rows["lead"].to_numpy(bool)]
            before = texts[-1]

    return after_each_other(clean(docs)).mapInPandas(compared, schema)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and measure how fingerprints follow an edit."""
    return compare_with_edits(documents(spark, tables_dir))
