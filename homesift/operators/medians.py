"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64  # to each doubling of the value; a group has a few thousand at most


def group_medians(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Each group's number of values ``n`` and their exact median: the mean of the middle two if ``n`` is even.

    Values must be finite and above 0, and keys not null. Equal values are counted
    first. Running sums over the counts of coarse buckets tell which buckets hold
    the middle, and only the values in these are put in order. So a group that
    holds most of the rows is never sorted as a whole.
    """
    counts = df.groupBy(*keys, F.col(value).alias("__value")).agg(F.count("*").alias("__n")) \
        .withColumn("__bucket", F.floor(F.log2("__value") * BUCKETS))
    by_bucket = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*keys, "__bucket").agg(F.sum("__n").alias("__size")) \
        .withColumn("__before", F.coalesce(F.sum("__size").over(by_bucket), F.lit(0))) \
        .withColumn("n", F.sum("__size").over(Window.partitionBy(*keys)))
    # The middle two by their places from 0 on, which are one and the same if n is odd.
    low, high = F.expr("(n - 1) DIV 2"), F.expr("n DIV 2")
    middle = buckets.where((F.col("__before") <= high) & (F.col("__before") + F.col("__size") > low)).drop("__size")
    inside = Window.partitionBy(*keys, "__bucket").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(middle, [*keys, "__bucket"]).withColumn("__upto", F.col("__before") + F.sum("__n").over(inside))
    holds = lambda place: (F.col("__upto") > place) & (F.col("__upto") - F.col("__n") <= place)
    return placed.groupBy(*keys, "n").agg(
        ((F.max(F.when(holds(low), F.col("__value"))) + F.max(F.when(holds(high), F.col("__value")))) / 2).alias(name))
