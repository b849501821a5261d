"""Fetched result pages to raw listing records, written as daily snapshots.

Items are extracted once and written, limited by each site's page and item
limits, renamed by the site's field map, stamped with site and fetch time, and
written as one snapshot per site and UTC day of the fetch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.functions.json import lit, vget
from homesift.operators.css import css_items
from homesift.operators.extract import limited, page_items, walked, with_ordinal
from homesift.plans.site_fields import ITEM_FIELDS
from homesift.session import materialize, shared_dir
from homesift.sources.sinks import read_snapshot_json, write_snapshot_json
from homesift.sources.tables import read_records_table, read_table


def _renamed(fields: dict[str, str]) -> str:
    """SQL for a map of record fields to an item's values."""
    return "map(" + ", ".join(f"{lit(name)}, {walked('it', lit(key)) if '.' in key else vget('it', key)}"
                              for name, key in fields.items()) + ")"


def named_records(items: DataFrame) -> DataFrame:
    """Add ``record``: the item as JSON text under the record's field names, with its site and fetch time.

    Items of sites without a map of their fields have the record's names already.
    Missing fields are null, and so are typed objects (only JSON-LD has them).
    """
    by_site = " ".join(f"WHEN {lit(site)} THEN {_renamed(fields)}" for site, fields in ITEM_FIELDS.items())
    typed = vget("value", "@type")
    return items.withColumn("fields", F.expr(f"CASE site_name {by_site} ELSE try_variant_get(it, '$', 'map<string,variant>') END")).withColumn("record", F.expr(f"""
        to_json(to_variant_object(map_concat(
            map('site_name', CAST(site_name AS VARIANT), 'scraped_at', CAST(
                date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") || '+00:00' AS VARIANT)),
            transform_values(fields, (name, value) ->
                IF(value IS NULL OR {typed} IS NOT NULL, parse_json('null'), value)))))"""))


def records_from_pages(pages: DataFrame, sites: DataFrame, selectors: DataFrame) -> DataFrame:
    """``(site_name, snapshot_date, pos, record)`` for the items of ``pages`` within the site limits."""
    cards = with_ordinal(css_items(pages, sites, selectors))
    items = materialize(page_items(pages, sites).unionByName(cards), "page-items")
    return named_records(limited(items, pages.drop("html"), sites)).select(
        "site_name", F.to_date("fetched_at").alias("snapshot_date"), "pos", "record")


def extract_listing_pages(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Extract records from every fetched page, write daily snapshots and return what was written."""
    root = out_root or f"{shared_dir(spark)}/snapshots/{uuid.uuid4().hex}"
    records = records_from_pages(read_records_table(spark, tables_dir, "fetched_pages"),
                                 read_table(spark, tables_dir, "portal_sites"), read_table(spark, tables_dir, "site_selectors"))
    if not write_snapshot_json(records, root):
        return records.limit(0)
    return read_snapshot_json(spark, root)
