"""Repair conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. The cheapest edits that make one of each conversation are
found by dynamic programming over four states: what the turns so far end with.
Each kind of turn is a matrix of the costs from state to state, and a run of
turns of one kind is a power of its matrix, put together from squarings that are
kept. The edits of a run are then read back by halving it, which reuses the same
powers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # for a turn that stays though its text breaks off
START, SYSTEM, USER, ASSISTANT = range(4)  # what a conversation ends with so far
SOUND_ENDS = (START, ASSISTANT)
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 60

Costs = tuple[int, ...]  # for each state
Kind = tuple[str, bool, bool]  # a turn's role initial (empty: no known role), whether it must go, whether it is cut off

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def wanted(state: int) -> int:
    """The turn that the state asks for next: after a user's turn the assistant's, else a user's."""
    return ASSISTANT if state == USER else USER


def kept(state: int, initial: str) -> int | None:
    """The state after a turn that stays as it is; None where it can't stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return wanted(state) if initial == ("a" if state == USER else "u") else None


def inserted(costs: Costs) -> Costs:
    """The same costs where turns may first be inserted; three are enough to reach any state."""
    for _ in range(3):
        costs = tuple(min(cost, COST[INSERT] + costs[wanted(state)]) for state, cost in enumerate(costs))
    return costs


def edits(state: int, kind: Kind) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn, in the order of the letters: the edit, its cost and the state after it."""
    initial, must_go, cut_off = kind
    yield DELETE, COST[DELETE], state
    if not must_go:
        extra = CUT_OFF if cut_off else 0
        if (after := kept(state, initial)) is not None:
            yield KEEP, COST[KEEP] + extra, after
        yield REROLE, COST[REROLE] + extra, wanted(state)


@lru_cache(maxsize=None)  # a dozen kinds, and one power for each binary digit of a run's length
def power(kind: Kind, digit: int) -> tuple[Costs, ...]:
    """Costs from state to state over 2**digit turns of a kind."""
    if digit:
        half = power(kind, digit - 1)
        return tuple(tuple(min(half[a][c] + half[c][b] for c in range(4)) for b in range(4)) for a in range(4))
    unit = [inserted(tuple(min((cost for _, cost, after in edits(a, kind) if after == b), default=NEVER) for a in range(4)))
            for b in range(4)]
    return tuple(zip(*unit, strict=True))


def before(kind: Kind, length: int, after: Costs) -> Costs:
    """The least cost to the end from each state ahead of a run, given the costs behind it."""
    for digit in range(length.bit_length()):
        if length >> digit & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after, strict=True)) for row in power(kind, digit))
    return after


@lru_cache(maxsize=100_000)
def choices(kind: Kind, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of a run, the first in alphabetical order among equals, and the state behind it."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        head, state = choices(kind, half, state, relative(before(kind, length - half, after)))
        tail, state = choices(kind, length - half, state, after)
        return head + tail, state
    costs, audit = before(kind, 1, after), ""
    while True:
        ways = [(edit, next_state) for edit, cost, next_state in edits(state, kind) if cost + after[next_state] == costs[state]]
        more = COST[INSERT] + costs[wanted(state)] == costs[state]
        if ways and not (more and ways[0][0] > INSERT):
            return audit + ways[0][0], ways[0][1]
        audit, state = audit + INSERT, wanted(state)


def relative(costs: Costs) -> Costs:
    """Costs less the smallest of them, so that equal choices are recognised."""
    return tuple(cost - min(costs) for cost in costs)


def cheapest_edits(kinds: list[Kind]) -> tuple[int, str]:
    """The least total cost of repairing turns of these kinds, and the letters of the edits."""
    runs = [(kind, sum(1 for _ in run)) for kind, run in groupby(kinds)]
    ends = [inserted(tuple(0 if state in SOUND_ENDS else NEVER for state in range(4)))]
    for kind, length in reversed(runs):
        ends.append(before(kind, length, ends[-1]))
    cost, state, audit = ends.pop()[START], START, []
    for kind, length in runs:
        found, state = choices(kind, length, state, relative(ends.pop()))
        audit.append(found)
    while state not in SOUND_ENDS:
        state = wanted(state)
        audit.append(INSERT)
    return cost, "".join(audit)


def edited(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits."""
    found, state, left = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        state = kept(state, role[:1]) if edit == KEEP else wanted(state)
        found.append({"role": role if edit == KEEP else "assistant" if state == ASSISTANT else "user", "text": text})
    return found


def repaired(turns: list[tuple]) -> tuple:
    """One conversation's row of the result, from its turns in order: id, number, role, text, blank, cut off."""
    numbers = {turn for _, turn, *_ in turns} - {None}
    seen, kinds, faults = set(), [], [0, 0, 0]
    for _, _, role, text, blank, cut_off in turns:
        duplicate = not blank and (role, text) in seen
        seen.add((role, text))
        for k, fault in enumerate((blank, duplicate, cut_off and not duplicate)):
            faults[k] += fault
        must_go = blank or duplicate
        kinds.append(("" if must_go or role[:1] not in tuple("sua") else role[:1], must_go, cut_off and not must_go))
    illegal = sum(a[2][:1] + b[2][:1] not in LEGAL for a, b in pairwise(turns))
    cost, audit = cheapest_edits(kinds)
    return (turns[0][0], max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit,
            edited([(role, text) for _, _, role, text, *_ in turns], audit))


def blank(text: Column) -> Column:
    return ~text.rlike(r"[^\x20\x09-\x0D]")


def cut_off(text: Column) -> Column:
    """Whether the last character that isn't white space ends no sentence."""
    return ~blank(text) & ~F.rtrim(text, F.lit(" \t\n\x0b\f\r")).rlike(r"[.!?]\z")


def repair(conversations: DataFrame) -> DataFrame:
    """Count each conversation's faults and make it sound by the cheapest edits.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row
    for each turn; further columns are ignored. Turns are taken by number, those
    without one first, and by role and text where numbers are equal. A null role
    or text counts as empty, so a null text is blank. Rows without a conv_id are
    one conversation, and an empty table gives none.

    ``gaps`` counts missing turn numbers. A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no end of a
    sentence). ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has one letter for each edit: K keeps a turn, R gives it the role
    wanted there, D deletes it (blank and repeated turns always go), I inserts an
    empty one. A conversation's turns are read by one task, since it becomes one row.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .select("*", blank(F.col("text")).alias("blank"), cut_off(F.col("text")).alias("cut_off"))
    schema = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                       + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = (repaired(list(own)) for _, own in groupby(turns, key=itemgetter(0)))
        while some := list(islice(found, 256)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some, strict=True), schema, strict=True)],
                                             schema=schema)

    return rows.mapInArrow(read, RESULT)


def with_checksum(found: DataFrame) -> DataFrame:
    """The result with a checksum in place of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
