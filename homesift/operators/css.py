"""Listing records from pages of item cards, by each site's CSS selectors.

Pages become a table of elements, each with the interval of places it covers:
an element is inside another if its place lies in the other's interval. A
selector is a chain of steps. Elements are tested against all steps at once, and
joins on these intervals link the steps of a chain and put values into items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.functions.html import elements
from homesift.functions.text import py_strip
from homesift.operators.extract import PAGE, pages_of, pages_with_sites
from homesift.session import materialize
from homesift.sources.tables import read_table

ELEMENT = ("start int, end int, tag string, attributes map<string,string>, places array<string>, "
           "texts array<struct<place:int,text:string>>")
STEP = ("site_name string, field string, way int, step int, last boolean, output string, "
        "tag string, tests array<struct<name:string,how:string,value:string>>")

# One condition after the tag: .class, [name], [name='value'], [name*='value'] or a place among siblings.
_TEST = re.compile(r"""\.(?P<word>[\w-]+)
    | \[\s*(?P<name>[\w-]+)\s*(?:(?P<how>\*?=)\s*(?:'(?P<one>[^']*)'|"(?P<two>[^"]*)"|(?P<bare>[\w-]+))\s*)?\]
    | :(?P<place>first-child|last-child|first-of-type)(?![\w-])""", re.VERBOSE)
_TAG = re.compile(r"\*|[a-zA-Z][\w-]*|")
_BRACKETS = r"""\[(?:[^\]'"]|'[^']*'|"[^"]*")*\]"""
_WAY = re.compile(rf"(?:{_BRACKETS}|[^,\[])+")
_STEP = re.compile(rf"(?:{_BRACKETS}|[^\s\[])+")
_OUTPUT = re.compile(r"::(?:text|attr\(\s*([\w-]+)\s*\))\s*\Z")


def step_tests(step: str) -> tuple[str | None, list[tuple[str, str, str | None]]]:
    """The tag that a step of a selector asks for (None for any) and its tests: name, how, value."""
    tag = _TAG.match(step)
    at, tests = tag.end(), []
    while at < len(step):
        test = _TEST.match(step, at)
        if not test:
            raise ValueError(f"unsupported selector: {step!r}")
        if test["word"]:
            tests.append(("class", "word", test["word"]))
        elif test["place"]:
            tests.append((test["place"], "place", None))
        else:
            value = next((test[quote] for quote in ("one", "two", "bare") if test[quote] is not None), None)
            tests.append((test["name"].lower(), {None: "exists", "=": "equals", "*=": "contains"}[test["how"]], value))
        at = test.end()
    return tag.group().lower() if tag.group() not in ("", "*") else None, tests


def selector_steps(selector: str) -> list[tuple[str | None, list[tuple]]]:
    """The alternatives of a selector: what each gives (an attribute, or None for text) and its steps.

    Selectors have tags, classes, attributes, ``:first-child``, ``:last-child``
    and ``:first-of-type``, with spaces for 'inside'. Anything else is an error,
    since it would quietly match nothing.
    """
    found = []
    for way in _WAY.findall(selector):
        output = _OUTPUT.search(way)
        steps = _STEP.findall(way[:output.start()] if output else way)
        found.append((output and output[1], [step_tests(step) for step in steps]))
    if not found or not all(steps for _, steps in found):
        raise ValueError(f"empty selector: {selector!r}")
    return found


def step_table(sites: DataFrame, selectors: DataFrame) -> DataFrame:
    """One row for each step of each site's selectors; ``field`` is null for the selector of items.

    Both tables are site settings, a handful of rows for each site, so they are read on the driver.
    """
    rules = [(r.site_name, None, r.item_selector) for r in sites.where("extractor = 'css' AND item_selector IS NOT NULL").collect()]
    rules += [(r.site_name, r.field, r.selector) for r in selectors.select("site_name", "field", "selector").distinct().collect()
              if r.field is not None and r.selector is not None]
    rows = [(site, field, way, k, k == len(steps) - 1, output, tag, tests)
            for site, field, selector in rules for way, (output, steps) in enumerate(selector_steps(selector))
            for k, (tag, tests) in enumerate(steps)]
    return sites.sparkSession.createDataFrame(rows, STEP)


def page_elements(pages: DataFrame) -> DataFrame:
    """All elements of all pages, with the columns ``page_id`` and ``site_name`` of their page."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"start": pa.int32(), "end": pa.int32(), "tag": pa.string(), "attributes": pa.map_(pa.string(), pa.string()),
                 "places": pa.list_(pa.string()), "texts": pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())]))}
        for batch in batches:
            for page in range(batch.num_rows):
                own = batch.slice(page, 1)
                found = elements(own["html"][0].as_py())
                columns = [[e.start for e in found], [e.end for e in found], [e.tag for e in found], [list(e.attributes.items()) for e in found],
                           [sorted(e.place) for e in found], [[{"place": at, "text": text} for at, text in e.texts] for e in found]]
                repeated = own.select(["page_id", "site_name"]).take(pa.array([0] * len(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([*repeated.columns, *(pa.array(c, t) for c, t in zip(columns, types.values(), strict=True))],
                                                 ["page_id", "site_name", *types])

    return pages.where("html IS NOT NULL").select("page_id", "site_name", "html").mapInArrow(read, f"page_id long, site_name string, {ELEMENT}")


# Whether an element passes a step's tag and tests.
PASSES = """(step.tag IS NULL OR step.tag = tag) AND forall(step.tests, test -> coalesce(CASE test.how
    WHEN 'place' THEN array_contains(places, test.name)
    WHEN 'exists' THEN map_contains_key(attributes, test.name)
    WHEN 'equals' THEN try_element_at(attributes, test.name) = test.value
    WHEN 'contains' THEN test.value <> '' AND contains(try_element_at(attributes, test.name), test.value)
    WHEN 'word' THEN array_contains(split(try_element_at(attributes, test.name), '[ \\\\t\\\\n\\\\f\\\\r]+'), test.value) END, false))"""


def chained(hits: DataFrame, first: DataFrame, longest: int) -> DataFrame:
    """The hits of last steps that stand inside hits of all steps before them, beginning with ``first``."""
    found, ends = first, first.where("last")
    for step in range(1, longest):
        inner = hits.where(F.col("step") == step)
        outer = found.where(F.col("step") == step - 1).select("page_id", "field", "way", "item", F.col("start").alias("from"), F.col("end").alias("to"))
        same = (inner.page_id == outer.page_id) & inner.field.eqNullSafe(outer.field) & (inner.way == outer.way)
        found = inner.join(outer, same & (inner.start > outer["from"]) & (inner.start <= outer["to"])) \
            .select(*[inner[name] for name in hits.columns], outer.item).dropDuplicates(["page_id", "item", "field", "way", "start"])
        ends = ends.unionByName(found.where("last"))
    return ends


def css_items(pages: DataFrame, sites: DataFrame, selectors: DataFrame) -> DataFrame:
    """The items of all pages of css sites, as the Variant ``it`` of their fields, numbered within their page.

    A field holds null, the one text found, or a list of them in page order.
    Texts are trimmed and blank ones left out. A text or attribute that several
    alternatives of a selector reach counts once. Pages without html give no
    items, copies of a page count once, and an item inside another is one of its own.
    """
    pages = pages_with_sites(pages, sites, "css")
    steps = step_table(sites, selectors)
    longest = steps.agg(F.max("step")).first()[0]
    if longest is None:  # no site has selectors
        return pages.limit(0).selectExpr(*PAGE, "0 AS block_no", "0 AS item_no", "CAST(NULL AS VARIANT) AS it")
    steps = steps.select("site_name", F.struct("tag", "tests").alias("step"), F.struct("field", "way", F.col("step").alias("step"), "last", "output").alias("rule"))
    hits = materialize(page_elements(pages).join(F.broadcast(steps), "site_name").where(PASSES).select(
        "page_id", "site_name", "start", "end", "rule.*", F.expr(
            "IF(rule.last, IF(rule.output IS NULL, texts, array(named_struct('place', start, 'text', try_element_at(attributes, rule.output)))), NULL)").alias("values")), "css-hits")
    longest += 1
    whole = hits.where("field IS NULL")
    items = chained(whole, whole.where("step = 0").withColumn("item", F.lit(0)), longest).select("page_id", "site_name", "start", "end").distinct()
    part = hits.where("field IS NOT NULL")
    within = items.select(F.col("page_id").alias("page"), F.col("start").alias("item"), F.col("end").alias("item_end"))
    first = part.where("step = 0").join(within, (F.col("page_id") == F.col("page")) & F.col("start").between(F.col("item"), F.col("item_end"))) \
        .drop("page", "item_end")
    values = chained(part, first, longest).select("page_id", "item", "field", F.explode("values").alias("value")) \
        .selectExpr("page_id", "item", "field", "value.place", f"{py_strip('value.text')} AS text").where("text <> ''") \
        .dropDuplicates(["page_id", "item", "field", "place"])
    fields = values.groupBy("page_id", "item", "field").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("texts")) \
        .groupBy("page_id", "item").agg(F.map_from_entries(F.collect_list(F.struct("field", "texts.text"))).alias("found"))
    names = selectors.where("field IS NOT NULL AND selector IS NOT NULL").groupBy("site_name").agg(F.sort_array(F.collect_set("field")).alias("names"))
    order = Window.partitionBy("page_id").orderBy("start")
    return items.withColumn("item_no", F.row_number().over(order) - 1).withColumnRenamed("start", "item") \
        .join(fields, ["page_id", "item"], "left").join(names, "site_name", "left") \
        .withColumn("it", F.expr("""to_variant_object(map_from_arrays(coalesce(names, array()), transform(coalesce(names, array()), name ->
            CASE size(try_element_at(found, name)) WHEN 1 THEN CAST(found[name][0] AS VARIANT)
                WHEN -1 THEN parse_json('null') ELSE coalesce(CAST(try_element_at(found, name) AS VARIANT), parse_json('null')) END)))""")) \
        .join(pages.select("page_id", "fetched_at", "page_no"), "page_id") \
        .select(*PAGE, F.lit(0).alias("block_no"), "item_no", "it")


def extract_css_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record for each element that a site's item selector matches, with its fields as JSON."""
    items = css_items(read_table(spark, tables_dir, "fetched_pages"), read_table(spark, tables_dir, "portal_sites"),
                      read_table(spark, tables_dir, "site_selectors"))
    return items.select("page_id", "site_name", "item_no", F.to_json("it").alias("record"))
