"""Queries over the stored listing table: counts, ordered listings and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.functions.json import lit, parse_json_text
from homesift.functions.text import (
    PII_TEXT_FIELDS, has_pii, locality_allowed, url_authority, url_scheme)
from homesift.operators.sequence import with_global_row_number
from homesift.sources.tables import read_table


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_listings")


# ------------------------------------------------------------------ counts

def counts_by_site(listings: DataFrame) -> DataFrame:
    return listings.groupBy("source_site").agg(F.count(F.lit(1)).alias("listings"))


def count_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored listings per site."""
    return counts_by_site(stored(spark, tables_dir))


COUNT_BY_SITE_SQL = """
SELECT source_site, count(*) AS listings FROM stored_listings GROUP BY source_site
"""

# ------------------------------------------------------------------ ordered listings

# The columns used for duplicate matching and listing exports.
MATCHING_COLUMNS = [
    "source_site", "listing_id", "url", "title", "price_inr", "bhk", "locality", "city",
    "property_type", "furnishing", "area_sqft", "price_per_sqft_inr", "latitude", "longitude",
]


def ordered_by_site_price(listings: DataFrame) -> DataFrame:
    return with_global_row_number(
        listings.select(*MATCHING_COLUMNS),
        [F.col("source_site").asc(), F.col("price_inr").asc_nulls_first(), F.col("listing_id").asc()])


def listings_by_site_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings with the matching columns, numbered by site, then price (NULL first)."""
    return ordered_by_site_price(stored(spark, tables_dir))


LISTINGS_BY_SITE_PRICE_SQL = """
SELECT source_site, listing_id, url, title, price_inr, bhk, locality, city, property_type,
       furnishing, area_sqft, price_per_sqft_inr, latitude, longitude,
       row_number() OVER (ORDER BY source_site, price_inr ASC NULLS FIRST, listing_id) AS row_no
FROM stored_listings
"""


def newest_first(listings: DataFrame) -> DataFrame:
    return with_global_row_number(
        listings.select("id", "scraped_at_utc", "source_site", "price_inr", "listing_id"),
        [F.col("scraped_at_utc").desc_nulls_last(), F.col("source_site").asc(),
         F.col("price_inr").asc_nulls_first(), F.col("listing_id").asc()]).select("id", "row_no")


def feed_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed order: first seen newest first, then site, then price (NULL first)."""
    return newest_first(stored(spark, tables_dir))


FEED_NEWEST_FIRST_SQL = """
SELECT id, row_number() OVER (ORDER BY scraped_at_utc DESC NULLS LAST, source_site,
                              price_inr ASC NULLS FIRST, listing_id) AS row_no
FROM stored_listings
"""

# ------------------------------------------------------------------ validation

# Field checks in field order: (field, failure condition, what is wrong).
LISTING_CHECKS = (
    ("price_inr", "NOT price_inr > 0 OR isnan(price_inr)", "price_inr || ' is no price'"),
    ("area_sqft", "NOT area_sqft > 0 OR isnan(area_sqft)", "area_sqft || ' is no area'"),
    ("bhk", "bhk NOT BETWEEN 0 AND 10", "bhk || ' bedrooms are out of range'"),
    ("title", "coalesce({title}, '') = ''", "'missing'"),
    ("url", "{scheme} NOT IN ('http', 'https')", "'no web address'"),
)


def validation_columns() -> tuple[str, str]:
    """(failed_fields, reason) SQL over the listing columns."""
    from homesift.functions.text import py_strip
    fmt = {"title": py_strip("title"), "scheme": url_scheme("url")}
    failed = "array_compact(array(" + ", ".join(
        f"CASE WHEN {cond.format(**fmt)} THEN {lit(name)} END" for name, cond, _ in LISTING_CHECKS) + "))"
    reasons = "array_compact(array(" + ", ".join(
        f"CASE WHEN {cond.format(**fmt)} THEN {lit(name + ': ')} || {msg} END"
        for name, cond, msg in LISTING_CHECKS) + "))"
    return failed, f"array_join({reasons}, '; ')"


def validated(listings: DataFrame) -> DataFrame:
    failed, reason = validation_columns()
    return listings.selectExpr("id", f"{failed} AS failed_fields", f"{reason} AS reason") \
        .selectExpr("id", "size(failed_fields) = 0 AS valid", "failed_fields", "reason")


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed listing rule per stored row, in field order."""
    return validated(stored(spark, tables_dir))


def site_domains(sites: DataFrame) -> DataFrame:
    """Each site's own domain: the authority of its first start URL."""
    return sites.selectExpr("site_name", f"nullif({url_authority('start_url')}, '') AS expected")


def domain_failures(listings: DataFrame, sites: DataFrame) -> DataFrame:
    joined = listings.where("url IS NOT NULL").select("id", "source_site", "url").join(
        site_domains(sites), F.col("source_site") == F.col("site_name"), "left")
    return joined.selectExpr("id", f"{url_authority('url')} AS url_domain", "expected") \
        .where("expected IS NOT NULL AND url_domain != '' AND url_domain != expected")


def validate_url_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings whose URL points at another domain than their site's."""
    return domain_failures(stored(spark, tables_dir), read_table(spark, tables_dir, "portal_sites"))


def allowlisted(listings: DataFrame) -> DataFrame:
    return listings.selectExpr("id", f"{locality_allowed('locality')} AS allowed")


def filter_locality_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored listing's locality lies in the metro area."""
    return allowlisted(stored(spark, tables_dir))


# ------------------------------------------------------------------ personal data audit

STORED_TEXT_COLUMNS = ("title", "locality", "seller_type")


def pii_places(listings: DataFrame) -> DataFrame:
    raw = listings.selectExpr("id", "title", "locality", "seller_type", f"{parse_json_text('raw_data')} AS v")
    raw = raw.selectExpr("*", "coalesce(startswith(schema_of_variant(v), 'OBJECT'), false) AS is_obj")
    checks = [f"CASE WHEN {has_pii(c)} THEN {lit(c)} END" for c in STORED_TEXT_COLUMNS]
    for key in PII_TEXT_FIELDS:
        value = f"try_variant_get(v, {lit('$[\"' + key + '\"]')}, 'variant')"
        as_string = f"(CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get({value}, '$', 'string') END)"
        element = "try_variant_get(e, '$', 'string')"
        in_list = (f"exists(try_variant_get({value}, '$', 'array<variant>'), "
                   f"e -> schema_of_variant(e) = 'STRING' AND {has_pii(element)})")
        checks.append(f"CASE WHEN is_obj AND (coalesce({has_pii(as_string)}, false) OR coalesce({in_list}, false)) "
                      f"THEN {lit('raw.' + key)} END")
    out = raw.selectExpr("id", "array_compact(array(" + ", ".join(checks) + ")) AS fields")
    return out.where("size(fields) > 0")


def audit_stored_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings that still hold a phone number or e-mail address, and where."""
    return pii_places(stored(spark, tables_dir))
