"""The dashboard feed export: one display document per stored listing, newest first.

Documents overlay each stored row with its raw record, resolve the listing
link and primary image, HTML-escape the text fields, format the price and
area, build the card and carry the feed position. The export is written as
JSON lines under the shared folder and read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from homesift.functions.json import lit
from homesift.operators.feed import (
    AREA_FIELDS, ESCAPED_FIELDS, NOT_DISPLAYED, card_columns, doc_field, feed_documents, html_escape,
    price_label_expr, price_number_expr, portal_sites, stored, with_doc_fields, with_feed_url, with_image)
from homesift.operators.listings import newest_first
from homesift.session import shared_dir

TEXT_FIELDS = tuple(n for n in ESCAPED_FIELDS if n not in ("listing_url", "image_url"))


def feed(listings: DataFrame, sites: DataFrame) -> DataFrame:
    """Feed rows: id, position, site, escaped link/image/text, price label, area, card and document."""
    docs = with_image(with_feed_url(feed_documents(listings), sites))
    names = sorted(set(TEXT_FIELDS) | set(AREA_FIELDS) | {
        "price_raw", "bedrooms", "bathrooms", "floor", "total_floors", "title", "scraped_at"})
    docs = with_doc_fields(docs, names)
    dropped = ", ".join(lit(k) for k in NOT_DISPLAYED)
    text = {f"{n}_html": html_escape(doc_field(n).str) for n in TEXT_FIELDS}
    cols = {
        "listing_url": html_escape("listing_url"),
        "image_url": html_escape("image_url"),
        **text,
        "price_label": price_label_expr(price_number_expr(doc_field("price_raw"))),
        **card_columns(),
        "document": f"to_json(to_variant_object(map_filter(try_variant_get(doc, '$', 'map<string,variant>'), "
                    f"(k, v) -> NOT k IN ({dropped}))))",
    }
    rows = docs.selectExpr("id", "source_site", *[f"{v} AS {k}" for k, v in cols.items()])
    return rows.join(newest_first(listings), "id")


def build_feed(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the feed export to ``out_path`` (sorted by feed position) and read it back."""
    out = feed(stored(spark, tables_dir), portal_sites(spark, tables_dir)).orderBy("row_no")
    out.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def build_listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and export the dashboard feed from the stored listings."""
    return build_feed(spark, tables_dir, f"{shared_dir(spark)}/feed/{uuid.uuid4().hex}")
