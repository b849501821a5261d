"""Pack tokenized documents into training sequences of a fixed capacity.

Harmonic packing: a document is of class k if k such documents fit into a
sequence, but not k + 1. A sequence takes k documents of class k, and the start
of one further document fills the room that they leave. The rest of that one goes
on as a document of its own. So most documents stay whole and nothing is padded.
Every task fills its own sequences, which needs no shuffle and no count of the
whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import clean, documents
from homesift.llm.tokens import encoder, tokenizer_path

CAPACITY = 1024
END_ID = 0
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_FIELDS = [part.split()[0] for part in PIECES.split(", ")]


Piece = tuple[int, int, int, int, bytes]  # doc_id, start, length, the document's length, its ids


def shares(n_tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of sequences that hold so many tokens: full ones, then ever smaller powers of two."""
    full, rest = divmod(n_tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(capacity.bit_length())) if rest >> b & 1]


class Sequences:
    """Fills sequences with documents; ``done`` has the pieces of full ones, with sequence and offset."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.classes: dict[int, list[Piece]] = {}
        self.filling: list[Piece] = []  # a sequence with all documents of its class, and the room left in it
        self.room = 0
        self.done: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, length, doc_tokens, ids in pieces:
            self.done.append((doc_id, start, length, ids[4 * start:4 * (start + length)], doc_tokens, self.next_id, offset))
            offset += length
        self.next_id += 1

    def fill(self, piece: Piece) -> Piece | None:
        """Put the start of a piece into the room that is left; gives the rest of it."""
        doc_id, start, length, doc_tokens, ids = piece
        taken = min(length, self.room)
        self.filling.append((doc_id, start, taken, doc_tokens, ids))
        self.room -= taken
        if not self.room:
            self.close(self.filling)
            self.filling = []
        return (doc_id, start + taken, length - taken, doc_tokens, ids) if taken < length else None

    def add(self, doc_id: int, ids: bytes) -> None:
        piece = (doc_id, 0, len(ids) // 4, len(ids) // 4, ids)
        while piece:
            if not self.room and piece[2] >= self.capacity:
                self.room = self.capacity
            if self.room:
                piece = self.fill(piece)
                continue
            count = self.capacity // piece[2]
            waiting = self.classes.setdefault(count, [])
            waiting.append(piece)
            if len(waiting) == count:
                self.filling, self.room = self.classes.pop(count), self.capacity - sum(p[2] for p in waiting)
                if not self.room:
                    self.close(self.filling)
                    self.filling = []
            piece = None

    def finish(self) -> None:
        """Put what waits in unfilled sequences one after the other."""
        left = [piece for waiting in (self.filling, *self.classes.values()) for piece in waiting]
        rooms = iter(shares(sum(piece[2] for piece in left), self.capacity))
        self.filling, self.room = [], 0
        for piece in left:
            while piece:
                self.room = self.room or next(rooms)
                piece = self.fill(piece)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their token ids, sequence and place in it.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null
    or empty text is just the end id. Rows without a doc_id are left out,
    repeated rows are packed one by one, and no rows give no pieces. The
    capacity is a power of two; a sequence's length is the capacity or a
    smaller power of two. ``ids`` holds little-endian 32-bit numbers.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        sequences = Sequences(TaskContext.get().partitionId() << 33, capacity)
        schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in _FIELDS])

        def table() -> pa.RecordBatch:
            columns = zip(*sequences.done, strict=True) if sequences.done else [()] * len(schema)
            found = pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)], schema=schema)
            sequences.done = []
            return found

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                sequences.add(doc_id, encode(text) + end)
            yield table()
        sequences.finish()
        yield table()

    return clean(docs).mapInArrow(packed, PIECES)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 1024 tokens."""
    return with_checksums(pack(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json")))
