"""Find personal data: by format, and by the words that tend to stand around it.

Addresses and numbers of a known format are the seeds. The words before and
after a seed are patterns. A pattern is trusted if nearly all identifiers of
like form that stand in it, anywhere in the corpus, are known data of one kind;
the others are then taken for personal data too, and their values are looked up
elsewhere to find more patterns. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.texts import clean, documents
from homesift.session import materialize

KINDS = ["email", "ip", "card", "phone"]
# The look-behinds start a match at the first character that could begin it, so long runs are read once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9][0-9\x01]++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_GROUP = r"[+(]*+[0-9][0-9().-]*+(?![\w@])"
#: A number in groups with single spaces between them, or a word with a digit or an at sign.
IDENTIFIER = rf"(?<![^\s:=])(?:{_GROUP}(?: {_GROUP}){{1,19}}+|[^\s0-9@:=]*+[0-9@]\S*+)"
LEAST_DIGITS = 7  # of an identifier without letters; shorter numbers say nothing about a person
ROUNDS = 3
TRUST = 0.8
SUPPORT = 5  # distinct values of one kind that must stand in a pattern
SUPPORT_ALONE = 20  # the same for a pattern of one word, which may be any common word


def places(text: Column, pattern: str, context: bool = False) -> Column:
    """All matches, leftmost first: ``start`` and ``end`` in characters and ``value``.

    With ``context``, also the text ``before`` each match and the text ``past``
    the match before it; a last row without a value has the text past the last match.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast(f"array<struct<start:int,end:int,value:string{',before:string,past:string' * context}>>")
    around = lambda p: [F.substring(p["gap"], -60, 60).alias("before"), F.substring(p["gap"], 1, 60).alias("past")] if context else []
    placed = F.aggregate(
        pairs if context else F.filter(pairs, lambda p: p["value"].isNotNull()), F.struct(F.lit(0).alias("upto"), none.alias("found")),
        lambda so_far, p: F.struct(
            (so_far["upto"] + F.length(p["gap"]) + F.length(p["value"])).alias("upto"),
            F.concat(so_far["found"], F.array(F.struct(
                (so_far["upto"] + F.length(p["gap"])).alias("start"),
                (so_far["upto"] + F.length(p["gap"]) + F.length(p["value"])).alias("end"),
                p["value"].alias("value"), *around(p)))).alias("found")),
        lambda so_far: so_far["found"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right is doubled."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(numbers, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _spans_of(kind: int, found: Column) -> Column:
    return F.transform(found, lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Personal data of a known format: an array of ``kind`` (a place in KINDS), ``start`` and ``end``."""
    # Single separators between digits become one odd character, so that a number is one run.
    runs = F.regexp_replace(F.translate(text, "\x01", "\x02"), "(?<=[0-9])[ -](?=[0-9])", "\x01")
    digits = lambda p: F.regexp_replace(p["value"], "[^0-9]", "")
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)"
    fits = {
        "email": lambda p: F.lit(True),
        "ip": lambda p: p["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"),
        "card": lambda p: F.when(F.length(digits(p)).between(16, 19), _luhn(digits(p))).otherwise(False),
        "phone": lambda p: F.length(digits(p)).between(8, 15),
    }
    found = []
    for k, kind in enumerate(KINDS):
        source = F.when(text.rlike("[0-9](?:[ -]?[0-9]){15}"), runs).otherwise("") if kind == "card" else text
        kept = F.filter(places(source, FORMATS[kind]), fits[kind])
        found.append(_spans_of(k, kept))
    return F.concat(*found)


def _patterns(before: Column, past: Column) -> Column:
    """One to three words before an identifier, two after it, and one on each side."""
    words = lambda text: F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    left, right = words(before), words(past)
    found = [F.when(F.size(left) >= k, F.concat(F.array_join(F.slice(left, -k, k), " "), F.lit(" _"))) for k in (1, 2, 3)]
    found.append(F.when(F.size(right) >= 2, F.concat(F.lit("_ "), F.array_join(F.slice(right, 1, 2), " "))))
    found.append(F.when((F.size(left) >= 1) & (F.size(right) >= 1), F.concat_ws(" _ ", F.array_join(F.slice(left, -1, 1), ""), F.get(right, F.lit(0)))))
    return F.array_compact(F.array(*found))


def _learned(marked: DataFrame) -> DataFrame | None:
    """Spans that trusted patterns add: ``row``, ``kind``, ``start``, ``end``; None if no pattern is trusted."""
    near = F.transform("near", lambda n, i: F.struct(
        n["start"].alias("start"), F.regexp_replace(n["value"], r"[^\p{L}\p{N}]+$", "").alias("value"),
        n["before"].alias("before"), F.get("near", i + 1)["past"].alias("past")))
    followers = marked.select("row", "base", F.explode(near).alias("n")).where("n.value <> ''").select(
        "row", "base", "n.start", (F.col("n.start") + F.length("n.value")).alias("end"), F.lower("n.value").alias("value"),
        F.col("n.value").rlike(r"\p{L}").alias("letters"), _patterns(F.col("n.before"), F.col("n.past")).alias("patterns"))
    followers = materialize(
        followers.where(F.col("letters") | (F.length(F.regexp_replace("value", "[^0-9]", "")) >= LEAST_DIGITS)).select(
            "row", "start", "end", "value", "letters", "patterns",
            F.get(F.filter("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))), F.lit(0))["kind"].alias("kind")), "followers")
    known = followers.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("known"))
    placed = followers.select("row", "start", "end", "value", "letters", "kind", F.explode("patterns").alias("pattern"))
    trusted = None
    for _ in range(ROUNDS):
        # Scores go from values to the patterns around them, and from trusted patterns to new values.
        scored = placed.groupBy("pattern", "letters", "value").agg(F.count("*").alias("n")).join(known, "value", "left") \
            .groupBy("pattern", "letters", "known").agg(F.sum("n").alias("hits"), F.count("*").alias("values")) \
            .groupBy("pattern", "letters").agg(
                F.sum("hits").alias("all"), F.max(F.when(F.col("known").isNotNull(), F.struct("hits", "values", "known"))).alias("best"))
        support = F.when(F.size(F.split("pattern", " ")) > 2, SUPPORT).otherwise(SUPPORT_ALONE)
        trusted = materialize(scored.where((F.col("best.values") >= support) & (F.col("best.hits") >= TRUST * F.col("all")))
                              .select("pattern", "letters", F.col("best.known").alias("as")), "trusted")
        if trusted.isEmpty():
            return None
        new = placed.join(trusted, ["pattern", "letters"]).join(known, "value", "left_anti").groupBy("value").agg(F.min("as").alias("known"))
        new = materialize(new, "values")
        if new.isEmpty():
            break
        known = known.union(new)
    return placed.where("kind IS NULL").join(trusted, ["pattern", "letters"]).groupBy("row", "start", "end").agg(F.min("as").alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document: ``base`` (by format) and ``spans`` (with those learned).

    Both are sorted arrays of ``kind`` (a place in KINDS), ``start`` and ``end``
    in characters, the end excluded; ``row`` is a hash of id and text. ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null or empty text has no
    spans, rows without a doc_id are left out, repeated rows each get a result,
    and an empty table gives none.
    """
    docs = clean(docs)
    row = F.xxhash64("doc_id", "text").alias("row")  # equal rows have equal spans
    found = docs.select("doc_id", row, F.array_sort(base_spans(F.col("text"))).alias("base"), places(F.col("text"), IDENTIFIER, context=True).alias("near"))
    found = materialize(found, "spans")
    added = _learned(found.where("size(near) > 0").dropDuplicates(["row"]))
    found = found.drop("near")
    if added is None:
        return found.withColumn("spans", F.col("base"))
    more = added.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    return found.join(more, "row", "left").withColumn("spans", F.array_sort(F.array_union("base", F.coalesce("more", F.array())))).drop("more")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each run of personal data in ``text`` replaced by its kind in brackets.

    Other columns stay as they are, but for ``n_chars``, which follows the text.
    """
    found = personal_data(docs.withColumn("text", F.coalesce("text", F.lit("")))).where("size(spans) > 0") \
        .select("row", "spans").dropDuplicates(["row"])
    spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    rewritten = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit("").alias("out")),
        lambda so_far, s: F.when(s["start"] < so_far["upto"], F.struct(
            F.greatest(so_far["upto"], s["end"]).alias("upto"), so_far["out"].alias("out"))).otherwise(F.struct(
                s["end"].alias("upto"), F.concat(
                    so_far["out"], F.substring(F.col("text"), so_far["upto"] + 1, s["start"] - so_far["upto"]),
                    F.get(names, s["kind"])).alias("out"))),
        lambda so_far: F.concat(so_far["out"], F.substring(F.col("text"), so_far["upto"] + 1, F.length("text"))))
    changed = docs.withColumn("row", F.xxhash64("doc_id", "text")).join(found, "row", "left") \
        .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(rewritten))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data in every document."""
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {k})) AS BIGINT)").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return personal_data(documents(spark, tables_dir)).select(
        "doc_id", *counts, F.sha2(as_text("base").cast("binary"), 256).alias("base_sha256"), as_text("spans").alias("spans"))
