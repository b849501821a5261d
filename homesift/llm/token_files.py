"""Token-id files: documents' ids one after the other, with compact boundaries.

A token file set is a folder of Parquet files that any Spark reader can open.
A row is a segment: the ids of consecutive documents as one binary array, and
the documents' ids and end positions in Elias-Fano coding. ``part`` and
``segment`` order the segments as ``doc_id`` orders the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.llm.elias_fano import Ascending
from homesift.llm.texts import clean, documents
from homesift.llm.tokens import encoder, tokenizer_path
from homesift.session import shared_dir

END_ID = 2
SEGMENT_IDS = 1 << 20
_CODED = [f"{what}_{field}" for what in ("docs", "ends") for field in ("bits", "low", "high", "marks")]
SEGMENTS = "part long, segment long, before long, n_docs long, n_ids long, first_doc long, width long, ids binary, " \
    + ", ".join(f"{name} {'long' if name.endswith('bits') else 'binary'}" for name in _CODED)
_SCHEMA = pa.schema([(n, pa.int64() if t == "long" else pa.binary()) for n, t in map(str.split, SEGMENTS.split(", "))])


def _segment(place: dict, doc_ids: list[int], ids: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(x) // 4 for x in ids])
    flat = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(flat) or flat.max() < 1 << 16 else 4
    row = place | {"n_docs": len(ids), "n_ids": len(flat), "first_doc": doc_ids[0], "width": width,
                   "ids": flat.astype(f"<u{width}").tobytes()}
    shifted = np.array(doc_ids, np.int64).view(np.uint64) - np.array(doc_ids[:1], np.int64).view(np.uint64)
    for what, coded in (("docs", Ascending.of(shifted)), ("ends", Ascending.of(ends))):
        row |= {f"{what}_bits": coded.low_bits, f"{what}_low": coded.low, f"{what}_high": coded.high, f"{what}_marks": coded.marks}
    return pa.RecordBatch.from_pylist([row], _SCHEMA)


def boundaries(row: dict, what: str) -> Ascending:
    """A segment's document ids ("docs", less the first) or end positions ("ends")."""
    return Ascending(row["n_docs"], *(row[f"{what}_{field}"] for field in ("bits", "low", "high", "marks")))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write all in ascending doc_id order.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null
    or empty text is just the end id. Rows without a doc_id are left out and
    repeated rows are written one by one. An empty table gives no segments.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = end_id.to_bytes(4, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        place = {"part": TaskContext.get().partitionId(), "segment": 0, "before": 0}
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(place, doc_ids, ids)
                    place |= {"segment": place["segment"] + 1, "before": place["before"] + size}
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield _segment(place, doc_ids, ids)

    clean(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(encoded, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file set: doc_id, start in the whole id array, n_tokens and ids."""
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part that was written: bounded by their number.
    offsets = F.broadcast(sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
            ends = boundaries(row, "ends").all().astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            doc_ids = (boundaries(row, "docs").all() + np.array([row["first_doc"]]).view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids, "start": starts + row["offset"] + row["before"], "n_tokens": ends - starts,
                "ids": [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]}, schema)

    return segments.join(offsets, "part").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and list what the files hold."""
    import uuid

    path = f"{shared_dir(spark)}/work/tokens/{uuid.uuid4().hex}"
    write_token_files(documents(spark, tables_dir), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
