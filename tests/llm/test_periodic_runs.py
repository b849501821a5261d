"""Finding periodic runs, against trying every period at every place. All texts are made up for the tests."""

import random

import pytest

from homesift.llm.periodic_runs import find_runs, summarised


def by_trial(words):
    """Every run of three periods and 24 words or more: start, length, period."""
    periods = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k + period == len(words) or words[k] != words[k + period]:
                if k + period - start >= max(24, 3 * period):
                    periods.setdefault((start, k + period), period)
                start = k + 1
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def random_words(choose):
    words = [choose.choice("abcdefgh"[:choose.choice([1, 2, 8])]) for _ in range(choose.randint(0, 200))]
    for _ in range(choose.randint(0, 3)):
        period = [choose.choice("abxyzuvw") for _ in range(choose.randint(1, 70))]
        if choose.random() < 0.4:  # runs inside the period
            period = (period[:len(period) // 5 + 1] * 5)[:len(period)]
        at = choose.randint(0, len(words))
        words[at:at] = (period * 7)[:int(len(period) * choose.uniform(2.5, 6))]
    return words


def test_runs_equal_trying_everything(spark):
    choose = random.Random(4)
    texts = {k: random_words(choose) for k in range(300)}
    a, b = ["a"], ["a", "b"]
    while len(b) < 900:
        a, b = b, b + a
    texts[300] = b  # many runs of different periods that overlap
    texts[301] = [str(bin(k).count("1") % 2) for k in range(4096)] * 3  # sums of hashes can't tell its halves apart
    rows = [(k, choose.choice([" ", "\n", " \t "]).join(words), 0) for k, words in texts.items()]
    found = {r["doc_id"]: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string, period int").repartition(4)).collect()}
    assert len(found) == len(texts)
    for k, words in texts.items():
        runs = [tuple(run) for run in found[k]["runs"]]
        if k != 301:
            assert runs == by_trial(words), k
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[k]["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert (0, 12288, 4096) in [tuple(run) for run in found[301]["runs"]]


@pytest.mark.parametrize("text, best", [
    (None, None), ("", None), (" \n\t", None), ("only a few words", None), ("ha " * 23, None), ("ha " * 24, (0, 24, 1, 24000)),
    ("x " * 30 + "a b " * 15 + "y " * 30, (0, 30, 1, 30000)),  # the first of two with equal ratio
    ("one two three four five six seven eight nine " * 4, (0, 36, 9, 4000)),
])
def test_best_run(spark, text, best):
    docs = spark.createDataFrame([(7, text), (7, text), (None, text)], "doc_id long, text string")
    rows = summarised(find_runs(docs)).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert tuple(rows[0][name] for name in ("start", "length", "period", "exponent_milli")) == (best or (None,) * 4)


def test_very_long_text(spark):
    text = "start " + " ".join(str(k) for k in range(100_000)) + " " + "a long line of ten words that is said again " * 30_000
    row, = summarised(find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).collect()
    assert (row["start"], row["length"], row["period"]) == (100_001, 300_000, 10)
