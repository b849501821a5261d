"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""

import base64
import random

import pytest
import tiktoken

from homesift.llm.byte_pairs import SPLIT, decode, encode, rank_encoder, token_bytes, token_texts
from homesift.llm.tokens import tokenizer_path

PARTS = [" ", "  ", "\n", "\r\n", "\x1c", "\x85", "　", ".", ",", "a", "B", "ness", "é", "'s", "'S", "!", "1", "٣", "²", "中", "👩‍💻", "́", "\x00"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as lines:
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=found, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    choose = random.Random(2)
    texts = ["".join(choose.choices(PARTS, k=choose.randint(0, 12))) for _ in range(20_000)]
    texts += ["".join(choose.choices("abeinorst", k=choose.randint(1, 40))) for _ in range(20_000)] + ["a" * 3000, " " * 999 + "x"]
    for text in texts:
        assert memoryview(rank_encoder(ranks).ids(text)).cast("I").tolist() == library.encode_ordinary(text), repr(text)


def test_round_trip_with_offsets(spark, ranks, library):
    texts = {1: None, 2: "", 3: "Plain words, twice. Plain words.", 4: "é 👩‍💻 中文\n\n  x", 5: "long " * 50_000}
    rows = [(k, text, "clash") for k, text in texts.items()] + [(3, texts[3], "again"), (None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)
    found = decode(encode(docs, ranks, offsets=True), ranks).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 3, 4, 5]
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]).decode() == text
        assert "".join(token_texts(row["ids"], token_bytes(ranks))) == text
        whole = [text[a:b].encode() for a, b in zip(row["starts"], row["ends"])]
        assert all(token_bytes(ranks)[k] in part for k, part in zip(row["ids"], whole, strict=True))


def test_split_characters(ranks, library):
    ids = library.encode_ordinary("👩")
    assert len(ids) > 1  # one character in several tokens
    assert token_texts(ids, token_bytes(ranks)) == [""] * (len(ids) - 1) + ["👩"]
    assert token_texts(ids[:-1], token_bytes(ranks))[-1] == "�"


def test_no_documents(spark, ranks):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []
