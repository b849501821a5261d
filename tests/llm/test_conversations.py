"""Repairing conversations, against a search over all edits. All turns here are made up for the tests."""

import heapq
import random

from homesift.llm.conversations import cheapest_edits, repair

KINDS = [("", True, False), *((initial, False, cut_off) for initial in ("s", "u", "a", "") for cut_off in (False, True))]


def by_search(kinds):
    """The cheapest edits by Dijkstra's algorithm, in alphabetical order among equals."""
    ways, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, k, last = heapq.heappop(ways)
        if k == len(kinds) and last in ("", "a"):
            return cost, audit
        if (k, last) in done:
            continue
        done.add((k, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(ways, (cost + 3, audit + "I", k, wanted))
        if k < len(kinds):
            initial, must_go, cut_off = kinds[k]
            heapq.heappush(ways, (cost + 4, audit + "D", k + 1, last))
            if not must_go:
                heapq.heappush(ways, (cost + 3 + 3 * cut_off, audit + "R", k + 1, wanted))
                if initial == wanted or (initial, last) == ("s", ""):
                    heapq.heappush(ways, (cost + 3 * cut_off, audit + "K", k + 1, initial))


def test_cheapest_edits_equal_a_full_search():
    choose = random.Random(1)
    for _ in range(3000):
        kinds = [kind for kind in choose.choices(KINDS, k=choose.randint(0, 6)) for _ in range(choose.choice([1, 1, 2, 9]))]
        assert cheapest_edits(kinds) == by_search(kinds), kinds


def test_long_run_of_one_kind():
    cost, audit = cheapest_edits([("u", False, False)] * 1_000_000)
    assert cost == 1_500_000 and audit == "KR" * 500_000


def repaired(spark, rows):
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3))
    return {r["conv_id"]: r for r in found.collect()}


def test_faults_and_repair(spark):
    sound = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Why?", ""), (1, 2, "assistant", "So!", "")]
    faulty = [(2, 3, "user", "Hi.", ""), (2, 3, "user", "Hi.", ""), (2, 7, "assistant", " \t", ""), (2, 8, "assistant", "It breaks \n", "")]
    odd = [(3, None, None, "Who?", ""), (3, None, "user", None, ""), (None, 1, "assistant", "Alone.", ""), (4, 5, "user", "", "")]
    found = repaired(spark, sound + faulty + odd)
    counts = lambda r: tuple(r[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(found[2]) == (3, 1, 1, 1, 2, 11, "KDDK")
    assert [tuple(turn) for turn in found[2]["repaired"]] == [("user", "Hi."), ("assistant", "It breaks \n")]
    assert counts(found[3]) == (0, 1, 0, 0, 1, 8, "DD")
    assert counts(found[None]) == (0, 0, 0, 0, 0, 3, "IK")
    assert counts(found[4]) == (0, 1, 0, 0, 0, 4, "D") and found[4]["repaired"] == []


def test_no_conversations(spark):
    assert repaired(spark, []) == {}
