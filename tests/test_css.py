"""Records from CSS selectors. All pages here are made up for the tests, with results worked out by hand."""

import json
from datetime import datetime

import pytest

from homesift.functions.html import elements
from homesift.operators.css import css_items, extract_css_records, selector_steps
from homesift.plans.extract_pages import extract_listing_pages

CARD = """<div class="card big" id=one><h3 class=title> Sunny &amp; warm </h3><p class="meta"><span>2 BHK</span><span> </span><span>900 sq ft</span>
  <b>new<p class="meta">unclosed<div class="price"><span class="old">50 L</span> 45 L<!-- now --> only</div>
  <a href="/first"><img src=1.jpg></a><a href="/second">more</a></div>"""


def records(spark, html, item, fields):
    pages = spark.createDataFrame([(7, "s", datetime(2026, 10, 1), 1, html)] * 2, "page_id long, site_name string, fetched_at timestamp, page_no int, html string")
    sites = spark.createDataFrame([("s", "css", item)], "site_name string, extractor string, item_selector string")
    selectors = spark.createDataFrame([("s", name, selector) for name, selector in fields.items()] + [("s", None, None), ("other", "x", "a::text")],
                                      "site_name string, field string, selector string")
    return [json.loads(r.it) for r in css_items(pages, sites, selectors).selectExpr("item_no", "to_json(it) AS it").orderBy("item_no").collect()]


SELECTORS = {
    ".title::text": "Sunny & warm",
    "h3.title::text": "Sunny & warm",
    "[id]::attr(id)": "one",  # the item itself counts
    "[id='one']::attr(class)": "card big",
    '[class*="ar"]::attr(id)': "one",
    "[class*='']::attr(id)": None,
    ".car::attr(id)": None,
    ".meta span::text": ["2 BHK", "900 sq ft"],
    ".meta span:first-child::text": "2 BHK",
    ".price span:last-child::text": "50 L",
    ".price::text": ["45 L", "only"],  # own texts only, cut by the comment
    ".old::text, .price span::text, .title::text": ["Sunny & warm", "50 L"],  # in page order, each once
    "a:first-of-type::attr(href)": "/first",
    "a img::attr(src)": "1.jpg",
    "img a::attr(href)": None,
    ".card .card::attr(id)": None,
}


def test_selectors(spark):
    assert records(spark, f"<body>{CARD}</body>", ".card", {selector: selector for selector in SELECTORS}) == [SELECTORS]


@pytest.mark.parametrize("selector", ["* > a", "a:hover::text", "a:not(.x)", "::text", ""])
def test_unsupported_selectors(selector):
    with pytest.raises(ValueError):
        selector_steps(selector)


def test_items_in_page_order_and_inside_each_other(spark):
    html = "<ul><li class=i>a<ul><li class=i>b</ul><li class=i><p>c<li>no</ul><p class=i>d"
    assert records(spark, html, "ul .i", {"t": "li::text", "p": "p::text"}) == [
        {"t": ["a", "b"], "p": None}, {"t": "b", "p": None}, {"t": None, "p": "c"}]
    assert records(spark, None, ".i", {"t": "li::text"}) == records(spark, "", ".i", {"t": "li::text"}) == []


@pytest.mark.parametrize("html, tree", [
    ("<p>a<p>b", {"p1": "", "p3": ""}),
    ("<div><p>a<b>b</div><i>c</i>", {"div1": "p2 b4", "p2": "b4", "b4": "", "i6": ""}),
    ("<div><b>x<div></b>y</div></div>", {"div1": "b2 div4", "b2": "div4", "div4": ""}),
    ("<tr><td>1<td>2<tr><td>3", {"tr1": "td2 td4", "td2": "", "td4": "", "tr6": "td7", "td7": ""}),
    ("<br><img/></p></div><a>", {"br1": "", "img2": "", "a3": ""}),
    ("<script>if (a < b) '<p>'</script><p", {"script1": ""}),
])
def test_elements_without_end_tags(html, tree):
    found = elements(html)
    inside = lambda outer: " ".join(f"{e.tag}{e.start}" for e in found if outer.start < e.start <= outer.end)
    assert {f"{e.tag}{e.start}": inside(e) for e in found} == tree


def test_both_css_sites_give_records(spark, data_dir):
    found = extract_css_records(spark, f"{data_dir}/sf0.01").collect()
    assert {r.site_name for r in found} == {"olx", "proptiger"}
    for row in found:
        record = json.loads(row.record)
        assert record["title"] and record["url"].startswith("/") and isinstance(record.get("facts", []), list)
    written = extract_listing_pages(spark, f"{data_dir}/sf0.01")
    assert {"olx", "proptiger"} < {r.site_name for r in written.select("site_name").distinct().collect()}
