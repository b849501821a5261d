"""Yield checks judged as they arrive, with each site's recent checks kept as keyed state.

The state holds the last 14 days of checks with the drop streak at each, and the
streak before them, so a streak goes on however long it is. A check that arrives
late takes its place among the others, and those after it are judged again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from homesift.operators.monitor import DROP_STREAK_ALERT, DROP_THRESHOLD_PCT, HISTORY_DAYS, MEDIAN_WINDOW_DAYS, MICROS_PER_DAY

Check = tuple[int, int, int, int]  # time and arrival in microseconds, records, drop streak

STATE = "checks array<struct<at:long,logged:long,count:long,streak:int>>, streak_before int, from long"
JUDGED = ("site string, at long, count long, median double, drop_pct double, status string, drop_streak int, "
          "late boolean, sure boolean")


def judged(checks: list[Check], place: int, streak: int) -> Iterator[tuple]:
    """Each check from a place on: count, median, drop, status and streak, by the rules of the batch job."""
    first = 0
    for k in range(place, len(checks)):
        at, _, count, _ = checks[k]
        while checks[first][0] < at - MEDIAN_WINDOW_DAYS * MICROS_PER_DAY:
            first += 1
        usual = float(median(check[2] for check in checks[first:k]) if first < k else count)
        drop = max(0.0, (1 - count / usual) * 100) if usual > 0 else 100.0 if count == 0 else 0.0
        status = "OK" if usual == 0 else "ZERO" if count == 0 else "DROP" if drop > DROP_THRESHOLD_PCT else "OK"
        streak = 0 if status == "OK" else streak + (status == "DROP")
        yield count, usual, drop, status, streak


def merged(state: tuple | None, new: list[tuple[int, int, int]]) -> tuple[tuple, list[tuple]]:
    """A site's state after new checks, and the rows that they add or change.

    Copies of a check count once. A row is ``sure`` if all checks that it is
    compared with were still kept; checks that arrive more than a week late may not be.
    """
    old, before, kept_from = state or ([], 0, None)
    known = {check[0] for check in old}
    added = {at: (at, logged, count, 0) for at, logged, count in new if at not in known}
    if not added:
        return (old, before, kept_from), []
    checks = sorted([*map(tuple, old), *added.values()])
    place = bisect_left(checks, (min(added),))
    results = list(judged(checks, place, checks[place - 1][3] if place else before))
    checks[place:] = [(at, logged, count, result[4]) for (at, logged, count, _), result in zip(checks[place:], results, strict=True)]
    rows, earliest = [], None  # arrival of any check after this one
    for (at, logged, *_), result in zip(reversed(checks[place:]), reversed(results), strict=True):
        sure = kept_from is None or at - MEDIAN_WINDOW_DAYS * MICROS_PER_DAY >= kept_from
        rows.append((at, *result, earliest is not None and earliest < logged, sure))
        earliest = logged if earliest is None else min(earliest, logged)
    limit = checks[-1][0] - HISTORY_DAYS * MICROS_PER_DAY
    gone = bisect_left(checks, (limit,))
    if gone:
        before, kept_from = checks[gone - 1][3], max(limit, kept_from or limit)
    return (checks[gone:], before, kept_from), rows


def yield_alerts(stream: DataFrame) -> DataFrame:
    """Judge the checks of a stream of ``site``, ``ts``, ``count`` and ``logged_at``, which arrive in the order logged.

    A check whose row changes comes again; of its rows that are ``sure``, else of all, the last one counts.
    """
    def judge(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = [row for batch in batches for row in zip(*(batch[name].tolist() for name in ("at", "logged", "count")), strict=True)]
        kept, rows = merged(state.get if state.exists else None, new)
        state.update(kept)
        names = [part.split()[0] for part in JUDGED.split(", ")]
        yield pd.DataFrame([(key[0], *row) for row in rows], columns=names)

    return stream.select("site", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"),
                         F.unix_micros(F.col("logged_at").cast("timestamp")).alias("logged"), "count") \
        .groupBy("site").applyInPandasWithState(judge, JUDGED, STATE, "update", GroupStateTimeout.NoTimeout)


def latest_alerts(found: DataFrame) -> DataFrame:
    """The row that counts of each check, from all rows given with the number of their ``batch``."""
    columns = ["count", "median", "drop_pct", "status", "drop_streak", "late"]
    last = found.groupBy("site", "at").agg(F.max_by(F.struct(*columns), F.struct("sure", "batch")).alias("row"))
    return last.select("site", F.timestamp_micros("at").alias("ts"), "row.*") \
        .withColumn("alert", F.col("drop_streak") >= DROP_STREAK_ALERT) \
        .select("site", "ts", *columns[:-1], "alert", "late")
