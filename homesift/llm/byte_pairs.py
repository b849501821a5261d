"""Byte-level BPE: texts to token ids and back, from a file of byte strings and their ranks.

The tokenizers library does the encoding. It works on characters, so every byte
is shown to it as one printable character. Decoding looks ids up in a table of
the tokens' bytes. Tokens may begin or end inside a character: offsets then name
the whole character, and a token's text holds the characters that it completes.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import clean, documents
from homesift.llm.tokens import PieceIds, TextEncoder, tokenizer_path

# Where the rank files' tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def token_bytes(path: str) -> tuple[bytes, ...]:
    """The bytes of every token of a rank file, by id; ids that the file leaves out are empty."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranks.get(k, b"") for k in range(max(ranks) + 1))


class RankEncoder(TextEncoder):
    """Encodes texts by a rank file, as if each match of ``SPLIT`` were encoded on its own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        shown, tokens = byte_characters(), token_bytes(path)
        names = {token: "".join(shown[b] for b in token) for token in tokens if token}
        # Any two tokens that make up a third may merge into it, and lower ranks go first.
        merges = [(names[token[:k]], names[token[k:]]) for token in tokens for k in range(1, len(token))
                  if token[:k] in names and token[k:] in names]
        tokenizer = Tokenizer(models.BPE({names[token]: k for k, token in enumerate(tokens) if token}, merges))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.first, self.later, self.drops_space = PieceIds(tokenizer, ""), PieceIds(tokenizer, " "), False


@lru_cache(maxsize=4)
def rank_encoder(path: str) -> RankEncoder:
    """This worker's encoder for the file, with the pieces seen so far."""
    return RankEncoder(path)


def character_spans(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token of a text; ``sizes`` are the tokens' lengths in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # that each byte belongs to
    ends = np.cumsum(sizes)
    return character[ends - sizes], character[ends - 1] + 1


def token_texts(ids: list[int], tokens: tuple[bytes, ...]) -> list[str]:
    """What each token adds to the text; a character split over several tokens comes with the last of them.

    Bytes that are no part of a whole character, as at the ends of a cut
    sequence, become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return [decoder.decode(tokens[k], final=n == len(ids)) for n, k in enumerate(ids, 1)]


def encode(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """The token ids of every text: ``doc_id``, ``ids``.

    With ``offsets``, ``starts`` and ``ends`` give each token's place in the
    text, in characters. ``docs`` has ``doc_id`` and ``text``; further columns
    are ignored. A null or empty text has no tokens, rows without a doc_id are
    left out, repeated rows each get a result, and no rows give none.
    """
    fields = ["doc_id long", "ids array<int>", *(["starts array<int>", "ends array<int>"] if offsets else [])]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        lengths = np.fromiter(map(len, token_bytes(ranks)), np.int64)
        for batch in batches:
            texts = batch["text"].to_pylist()
            columns = [[np.frombuffer(encoder.ids(text), np.int32) for text in texts]]
            if offsets:
                columns += map(list, zip(*(character_spans(text, lengths[ids]) for text, ids in zip(texts, columns[0], strict=True))))
            lists = [pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum([len(own) for own in column])]).astype(np.int32),
                np.concatenate([np.zeros(0, np.int32), *column]).astype(np.int32)) for column in columns]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], [field.split()[0] for field in fields])

    return clean(docs).mapInArrow(encoded, ", ".join(fields))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``: the bytes that each row's ``ids`` stand for, which may begin or end inside a character."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = token_bytes(ranks).__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(found, ids)) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(joined, f"{types}, decoded binary")


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and give checksums of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    return decode(encode(documents(spark, tables_dir), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
