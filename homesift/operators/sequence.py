"""Distributed ranking and running streaks.

A plain ``row_number()`` over a window without ``partitionBy`` (or over a
partition as large as a whole site) moves every row to one task. These
helpers compute the same numbers while keeping every task bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.session import materialize


def with_global_row_number(df: DataFrame, order: list, name: str = "row_no") -> DataFrame:
    """Add the 1-based position of each row in the order given.

    The sorted rows are written once, each with the number of its partition
    and its place in it, so that the counts and the rows come from the same
    sort. A running sum over one count per partition gives the offsets; only
    that small table is ranked in one place. Rows that are equal in ``order``
    get different numbers, in any order among themselves.
    """
    placed = materialize(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__at", 33)  # the upper bits of the id are the partition, the rest counts its rows
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row for each partition of the sort, so its size is bounded.
    return placed.withColumn("__part", part).join(F.broadcast(offsets), "__part") \
        .withColumn(name, F.col("__offset") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1) \
        .drop("__part", "__at", "__offset")


def zero_streaks(df: DataFrame, key: str, order: list, is_zero: str, block: str,
                 name: str = "zero_streak", prior_name: str | None = None, resets: str | None = None) -> DataFrame:
    """Count consecutive rows with ``is_zero`` ending at each row, per ``key``.

    Any other row starts the count again; with ``resets``, only rows that meet this do.
    ``prior_name`` adds the same count for the previous row of the key (0 for
    its first row). Rows are processed in blocks (``block`` is a column such as
    the day, ordered consistently with ``order``): a window runs within each
    (key, block) and a small per-block table carries counts across blocks, so
    no task ever holds more than one block of one key.

    With Z the running count of zero rows and L the value of Z at the key's
    latest row that starts the count again, the streak is Z - L.
    """
    w = Window.partitionBy(key, block).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    z = F.when(F.expr(is_zero), 1).otherwise(0)
    restart = F.expr(resets) if resets else F.col("__z") == 0
    rows = df.withColumn("__z", z) \
        .withColumn("__zin", F.sum("__z").over(upto)) \
        .withColumn("__lin", F.max(F.when(restart, F.col("__zin"))).over(upto)) \
        .withColumn("__lin_prev", F.max(F.when(restart, F.col("__zin"))).over(before))
    blocks = rows.groupBy(key, block).agg(
        F.sum("__z").alias("__bz"),
        F.max(F.when(restart, F.col("__zin"))).alias("__bl"))
    bw = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__off", F.coalesce(F.sum("__bz").over(bw), F.lit(0))) \
        .withColumn("__prevl", F.coalesce(F.max(F.col("__off") + F.col("__bl")).over(bw), F.lit(0)))
    out = rows.join(blocks.select(key, block, "__off", "__prevl"), [key, block])
    big_z = F.col("__off") + F.col("__zin")
    big_l = F.greatest(F.col("__prevl"), F.col("__off") + F.col("__lin"))
    out = out.withColumn(name, (big_z - F.coalesce(big_l, F.col("__prevl"))).cast("int"))
    if prior_name:
        prev_z = big_z - F.col("__z")
        prev_l = F.greatest(F.col("__prevl"), F.col("__off") + F.col("__lin_prev"))
        out = out.withColumn(prior_name, (prev_z - F.coalesce(prev_l, F.col("__prevl"))).cast("int"))
    return out.drop("__z", "__zin", "__lin", "__lin_prev", "__off", "__prevl")
