"""Find benchmark passages in training documents with a positional inverted index.

The index has the postings (document and word position) of the rarest words of
the benchmark. For each window of benchmark words, the lists of its two rarest
words are shifted to where the window would begin and intersected; what remains
is compared word by word. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.llm.texts import clean, documents
from homesift.session import materialize
from homesift.sources.tables import read_table

WINDOW_WORDS = 13
SHARE = 20  # a document is contaminated from one hit word in so many on
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    parts = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each window of each item: ``item``, ``window`` (its words). Short items are one window."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words("text").alias("w")).where("size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))).alias("s")
    return items.select("item", "w", starts).select("item", F.slice("w", F.col("s"), size).alias("window")).distinct()


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the terms stand: ``term``, ``doc_id``, ``at`` (word position from 0)."""
    return docs.select("doc_id", F.posexplode(words("text")).alias("at", "term")).join(terms, "term")


def occurrences(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Places where a window may occur: ``doc_id``, ``start``, ``item`` and ``window``.

    At each of them the two rarest words of the window are in place.
    """
    windows = materialize(_windows(benchmark, size).withColumn("id", F.xxhash64("item", "window")), "windows")
    placed = windows.select("id", F.posexplode("window").alias("offset", "term"))
    vocabulary = placed.select("term").distinct()
    counts = docs.select(F.explode(words("text")).alias("term")).join(vocabulary, "term").groupBy("term").count()
    rare = placed.join(counts, "term").withColumn(
        "rank", F.row_number().over(Window.partitionBy("id").orderBy("count", "term", "offset"))).where("rank <= 2")
    rare = materialize(rare.select("id", "offset", "term", "rank"), "rare")
    postings = materialize(_postings(docs, rare.select("term").distinct()), "postings")
    first = postings.join(rare.where("rank = 1"), "term").select("doc_id", "id", (F.col("at") - F.col("offset")).alias("start")).where("start >= 0")
    # A window of one word has no second list to intersect with.
    second = rare.where("rank = 2").select("id", "offset", "term")
    found = first.join(second, "id", "left").withColumn("at", F.col("start") + F.col("offset"))
    both = found.where("term IS NOT NULL").join(postings.distinct(), ["doc_id", "at", "term"], "left_semi")
    return both.select("doc_id", "id", "start").union(found.where("term IS NULL").select("doc_id", "id", "start")) \
        .join(windows, "id").select("doc_id", "start", "item", "window")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, share: int = SHARE) -> DataFrame:
    """How much of each document is made up of benchmark passages.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; further columns are ignored. A null or empty text has no words and
    is never contaminated. Rows without a doc_id are left out and repeated rows
    each get a result. Items without words match nothing; items without an id
    count as one item with an empty id. An empty benchmark hits nothing.
    """
    docs = clean(docs)
    places = occurrences(docs, benchmark, size).groupBy("doc_id").agg(F.collect_set(F.struct("start", "item", "window")).alias("places"))
    found = F.filter(F.col("places"), lambda p: F.slice(F.col("w"), p["start"] + 1, F.size(p["window"])) == p["window"])
    checked = docs.join(places, "doc_id", "left").select("doc_id", words("text").alias("w"), "places") \
        .select("doc_id", F.size("w").cast("long").alias("n_words"), F.coalesce(found, F.array()).alias("found"))
    spans = F.array_sort(F.transform("found", lambda p: F.struct(p["start"].alias("start"), (p["start"] + F.size(p["window"])).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto")),
        lambda so_far, span: F.struct(
            (so_far["hit"] + F.greatest(span["end"] - F.greatest(span["start"], so_far["upto"]), F.lit(0))).alias("hit"),
            F.greatest(so_far["upto"], span["end"]).alias("upto")), lambda so_far: so_far["hit"])
    items = F.array_sort(F.array_distinct(F.transform("found", lambda p: p["item"])))
    return checked.select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document for passages of the benchmark."""
    found = contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
