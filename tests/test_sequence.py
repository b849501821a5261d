"""Row numbers over a sort that spans many partitions."""

from pyspark.sql import functions as F

from homesift.operators.sequence import with_global_row_number


def test_numbers_every_row_once_and_in_order(spark):
    rows = spark.range(0, 300_000, 1, 7).select(F.xxhash64("id").alias("key"), "id")
    numbered = with_global_row_number(rows, [F.col("key")], "n")
    got = numbered.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n"), F.countDistinct("id")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000, 300_000)
    pairs = numbered.select("key", "n").orderBy("n").toPandas()
    assert pairs["key"].is_monotonic_increasing


def test_numbers_ties_and_an_empty_table(spark):
    ties = spark.range(10).select(F.lit(1).alias("key"))
    assert sorted(r.n for r in with_global_row_number(ties, [F.col("key")], "n").collect()) == list(range(1, 11))
    assert with_global_row_number(ties.where("key = 2"), [F.col("key")], "n").count() == 0
