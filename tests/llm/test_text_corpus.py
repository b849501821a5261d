"""Text-corpus jobs against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from homesift.llm import contamination, fingerprints, near_duplicates, packing, page_text, personal_data, repeated_text, sharding, token_files, toxicity
from homesift.llm.elias_fano import Ascending
from homesift.llm.tokens import TextEncoder, tokenizer_path

random.seed(5)
WORDS = ["".join(random.choices("abcdeghilmnorstu", k=random.randint(2, 8))) for _ in range(400)]
BASE = [" ".join(random.choices(WORDS, k=60)) for _ in range(12)]
CHANGED = [re.sub(r"^(\S+ ){%d}" % k, "new ", text) for k, text in enumerate(BASE)]
TEXTS = [None, "", " \n ", "One", "two words", *BASE, *CHANGED, BASE[0], BASE[1].upper(), "x" * 5000, "é ß 中 " * 300, "ab" * 300 + BASE[2]]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that clash with names the jobs use themselves.
    rows = [(10 * k - 50, text, "en", k, 0.5) for k, text in enumerate(TEXTS)] + [(None, "no id", "en", 1, 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, component long, score double").repartition(3)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def texts():
    return [(10 * k - 50, text or "") for k, text in enumerate(TEXTS)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_whole_texts_do(name):
    own, whole = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    parts = [" ", "  ", "\n", ".", ",", "a", "B", "é", "'s", "!", "1", "\xa0", "́", "İ", "中"]
    for text in [t or "" for t in TEXTS] + ["".join(random.choices(parts, k=7)) for _ in range(3000)]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_ascending_numbers_round_trip():
    for values in ([], [0], [5, 5, 5], np.sort(np.random.default_rng(1).integers(0, 2**40, 1000))):
        coded = Ascending.of(np.array(values, np.uint64))
        assert coded.all().tolist() == list(values)
        assert [coded.select(k) for k in range(len(values))] == list(values)


def test_token_files_give_back_all_ids(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    found, start = by_id(token_files.read_token_files(spark, path)), 0
    whole = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in texts():
        ids = whole.encode(text, add_special_tokens=False).ids + [2]
        assert (found[doc_id]["start"], np.frombuffer(found[doc_id]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_covers_every_id_without_padding(docs):
    rows = packing.pack(docs, tokenizer_path("byte_bpe_50k.json")).toPandas()
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in texts():
        own = rows[rows.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids + [0]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() in [1 << k for k in range(11)]


def test_packing_keeps_most_documents_whole():
    lengths = [random.choice([3, 40, 300, 700, 1000, 1024, 5000]) for _ in range(3000)]
    sequences = packing.Sequences(0, 1024)
    for k, length in enumerate(lengths):
        sequences.add(k, bytes(4 * length))
    sequences.finish()
    pieces = [row[0] for row in sequences.done]
    assert sum(row[2] for row in sequences.done) == sum(lengths)
    assert len(pieces) < len(lengths) + 2 * (sequences.next_id + 1)


def test_near_duplicates_equal_comparing_all_pairs(docs):
    sets = {}
    for doc_id, text in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(str.maketrans(contamination.UPPER, contamination.LOWER)))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == \
        {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_counts_never_rule_out_what_is_common():
    numbers = np.random.default_rng(3)
    for n, m, both in [(1, 1, 1), (300, 310, 280), (127, 128, 120), (5000, 4100, 4000), (60, 50, 0)]:
        shared = numbers.integers(0, 2**62, both)
        x, y = (np.concatenate([shared, numbers.integers(0, 2**62, size - both)]) for size in (n, m))
        counts = [np.bincount(own & (1 << size.bit_length()) - 1, minlength=1 << size.bit_length()) for own, size in ((x, n), (y, m))]
        assert both <= near_duplicates.most_common(*counts) <= min(n, m)


def test_near_duplicates_among_documents_that_share_most_of_their_text(spark):
    # All share 200 words (likeness 0.77), and two at a time 6 more (likeness 0.81).
    own = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    rows = [(k, f"{own('all', 200)} {own(f'pair{k // 2}', 6)} {own(f'one{k}', 23)}") for k in range(3000)]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)))
    assert {k: r["component_id"] for k, r in found.items()} == {k: k - k % 2 for k in range(3000)}


def test_repeated_text_equals_a_byte_by_byte_search(docs):
    seen, found = set(), by_id(repeated_text.without_repeats(docs))
    for doc_id, text in texts():
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\x01" * 100
            seen.add(data[k:k + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (bytes(found[doc_id]["kept"]), found[doc_id]["n_removed"]) == (kept, sum(gone)), doc_id


def test_fingerprints_follow_edits(docs):
    found, rows = by_id(fingerprints.compare_with_edits(docs)), texts()
    for k, (doc_id, text) in enumerate(rows):
        edited = text[:len(text) - len(text) // 2] + rows[k - 1][1][:len(text) // 2]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id]["near_edited"] == 1) == (edited == text) or len(set(text)) < 3
    assert len({r["fingerprint"] for r in found.values()}) == len({text for _, text in rows})


def test_contamination_counts_hit_words(spark, docs):
    items = [(1, " ".join(BASE[3].split()[20:40]).upper()), (2, "two words"), (None, None), (3, ""), (1, BASE[4])]
    found = by_id(contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    row = found[10 * TEXTS.index(BASE[3]) - 50]
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (60, 20, ["1"], True)
    assert found[10 * TEXTS.index("two words") - 50]["items"] == ["2"]
    assert found[-50]["n_hit"] == 0 and not found[-50]["contaminated"] and len(found) == len(TEXTS)


def test_personal_data_by_format_and_by_context(spark):
    # Invented people and numbers.
    rows = [(k, f"my contact: anna{k}@mail.example.org and so on") for k in range(40)]
    rows += [(100, "my contact: bert(at)mail2.example.org ok"), (101, "call +1 (234) 555-0100 or 4111 1111 1111 1111, at 10.0.0.256 and 10.0.0.1"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in personal_data.personal_data(docs).select("doc_id", personal_data.as_text("spans").alias("s")).collect()}
    assert found[3] == "email:12:34" and found[100].startswith("email:12:") and found[102] == ""
    assert found[101] == "ip:65:73,card:26:45,phone:5:22"
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[101] == "call [PHONE] or [CARD], at 10.0.0.256 and [IP]" and clean[102] is None and len(clean) == len(rows)


def test_personal_data_by_context_marks_whole_spaced_numbers(spark):
    # Invented numbers.
    rows = [(k, f"please call +1 (743) 555-{1000 + k} today, or call again") for k in range(40)]
    rows += [(100, "please call 743 555 3824 today"), (101, "they call 3 times, about order 12345678 today")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[7] == "please call [PHONE] today, or call again"
    assert clean[100] == "please call [PHONE] today" and clean[101] == rows[-1][1]


def test_shuffle_is_a_permutation_that_can_be_undone(docs):
    for n in (1, 2, 3, 10, 1000):
        there = sharding.permuted(np.arange(n), n)
        assert sorted(there) == list(range(n)) and sharding.permuted(there, n, back=True).tolist() == list(range(n))
    rows = sharding.shard(docs.select("doc_id"), ["doc_id"], shards=4).toPandas()
    assert np.ptp(rows.groupby("shard").size()) <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in rows.groupby("shard"))


def test_page_text_is_the_article():
    page = """<html><title>t</title><body><nav>menu</nav><script>"</p>"</script><article><h1>Head</h1><p>a &amp; b<b>old</b><br>next
        <div class="comments"><div>no</div></div><aside>no</aside><!-- <p>no --></article><footer>no</footer>"""
    assert page_text.main_text(page) == "Head a & bold next"
    assert page_text.main_text("") == "" and page_text.main_text("<div id=sidebar>x</div><p>yes") == "yes"


def test_page_text_keeps_the_article_whatever_its_surroundings_are_called():
    article = "<article><header class='entry-header'><h1>Head</h1></header><p>some text</p>{}<p>more of it</p></article>"
    whole = "Head some text more of it"
    assert page_text.main_text(f"<div class='page sidebar'>{article.format('')}<div class=related><article>no</article></div></div>") == whole
    assert page_text.main_text(f"<form>{article.format('')}</form>") == whole
    assert page_text.main_text(article.format("<p class='share'>no")) == whole
    assert page_text.main_text(article.format("<ul><li class='related'><p>no<li></ul>")) == whole
    assert page_text.main_text(article.format("<p class='share'><button>no</button>no</p>")) == whole
    assert page_text.main_text(article.format("<div><span class='ad'>no</div>")) == whole
    assert page_text.main_text(f"<div class=promo><article>{'long text ' * 9}<p class=ad>no</article></div><p>no") == ("long text " * 9).strip()


def test_toxicity_is_the_same_in_any_company():
    texts = [t or "" for t in TEXTS] + ["x", "damn", " damn"]
    texts_at, features = toxicity._features(texts)
    for k, text in enumerate(texts):
        assert features[texts_at == k].tolist() == toxicity._features([text])[1].tolist(), repr(text)


def test_toxicity_on_held_out_labels(spark, data_dir):
    rows = toxicity.score_toxicity(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet")).toPandas()
    assert (rows.held_out == [zlib.crc32(str(i).encode()) % 3 == 1 for i in rows.doc_id]).all()
    held = rows[rows.held_out].merge(labels, on="doc_id")
    ranks = held.score.rank()
    bad = held.toxic == 1
    share = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert share > 0.8  # of pairs in which the toxic text scores higher
