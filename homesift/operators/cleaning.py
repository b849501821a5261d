"""Per-field cleaning jobs over raw portal records.

Each job reads every record that is a JSON object, applies one cleaning rule
per site and returns one row per record (or per record and field), keyed by
``(site_name, snapshot_date, pos)``. The rules themselves live in
:mod:`homesift.functions.cleaning`; these jobs decide which site feeds which
rule, and :mod:`homesift.operators.normalize` combines them into one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.functions import cleaning as C
from homesift.functions.json import lit
from homesift.functions.text import PII_TEXT_FIELDS, py_strip, redact
from homesift.operators.records import RECORD_KEY, distinct_records, field, object_records, site_is
from homesift.sources.tables import read_records_table, read_table

KEY = ", ".join(RECORD_KEY)


def raw_object_records(spark: SparkSession, tables_dir: str, fields, keep_record=False) -> DataFrame:
    return object_records(read_records_table(spark, tables_dir, "raw_records"), fields, keep_record)


def portal_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portal_sites")


def case_by_site(rules: dict[str, str], default: str = "NULL") -> str:
    """CASE over site_name; ``rules`` maps a site (or comma-joined sites) to SQL."""
    whens = " ".join(f"WHEN {site_is(*site.split(','))} THEN {expr}" for site, expr in rules.items())
    return f"(CASE {whens} ELSE {default} END)"


# ------------------------------------------------------------------ redaction

def redacted_fields(records: DataFrame) -> DataFrame:
    """One row per record and free-text field holding a string, with the redacted value."""
    entries = ", ".join(
        f"named_struct('field', {lit(name)}, 'value', {redact(field(name).str)})"
        for name in PII_TEXT_FIELDS)
    out = records.selectExpr(*RECORD_KEY, f"filter(array({entries}), e -> e.value IS NOT NULL) AS entries")
    return (distinct_records(out)
            .selectExpr(*RECORD_KEY, "explode(entries) AS e")
            .selectExpr(*RECORD_KEY, "e.field AS field", "e.value AS value"))


def redact_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redacted free-text values of every raw record (phone numbers, then e-mails)."""
    return redacted_fields(raw_object_records(spark, tables_dir, PII_TEXT_FIELDS))


# ------------------------------------------------------------------ prices

def price_labels(records: DataFrame) -> DataFrame:
    label = field("price").str
    return distinct_records(records.where(f"{label} IS NOT NULL").selectExpr(
        *RECORD_KEY, f"{label} AS price_label", f"{C.price_label_to_rupees(label)} AS price_inr"))


def clean_price_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rupee values of every text price label (Cr, Lac, L, K)."""
    return price_labels(raw_object_records(spark, tables_dir, ["price"]))


def backfilled_price() -> str:
    return f"coalesce({C.number_or_zero(field('price'))}, {C.price_from_text(field('description').str)})"


def backfilled_prices(records: DataFrame) -> DataFrame:
    return distinct_records(records.where(site_is("squareyards")).selectExpr(
        *RECORD_KEY, f"{backfilled_price()} AS price_inr"))


def backfill_price_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """squareyards prices, filled from the description's first amount when missing."""
    return backfilled_prices(raw_object_records(spark, tables_dir, ["price", "description"]))


# ------------------------------------------------------------------ areas, bedrooms

def areas(records: DataFrame) -> DataFrame:
    area, details = field("area").str, field("details").str
    rule = f"CASE WHEN site_name = 'proptiger' THEN 'range' ELSE 'unit' END"
    value = (f"CASE WHEN site_name = 'proptiger' THEN {C.area_lower_end(area)} "
             f"ELSE {C.area_before_sqft(details)} END")
    kept = records.where(f"(site_name = 'proptiger' AND {area} IS NOT NULL) "
                         f"OR (site_name = 'olx' AND {details} IS NOT NULL)")
    return distinct_records(kept.selectExpr(*RECORD_KEY, f"{rule} AS rule", f"{value} AS area_sqft"))


def clean_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square-foot areas read from proptiger area ranges and olx detail text."""
    return areas(raw_object_records(spark, tables_dir, ["area", "details"]))


# Which field and rule each site's bedroom count comes from.
BEDROOM_RULES = {
    "proptiger": ("bhk", "first"),
    "99acres": ("bedrooms", "decimal"),
    "magicbricks": ("bedroom", "decimal"),
    "squareyards": ("bedrooms", "decimal"),
    "olx": ("details", "guarded"),
}
BEDROOM_FIELDS = sorted({name for name, _ in BEDROOM_RULES.values()})


def bedroom_expr(site_rules=None) -> tuple[str, str, str]:
    """(field present, rule name, bedroom count) as CASE expressions over site_name."""
    present, rule, bhk = {}, {}, {}
    for site, (name, kind) in (site_rules or BEDROOM_RULES).items():
        f = field(name)
        present[site] = f.present
        rule[site] = lit(kind)
        bhk[site] = {"first": C.bedrooms_first(f.str), "decimal": C.bedrooms_decimal(f.text),
                     "guarded": C.bedrooms_guarded(f.str)}[kind]
    return case_by_site(present, "false"), case_by_site(rule), case_by_site(bhk)


def bedrooms(records: DataFrame) -> DataFrame:
    present, rule, bhk = bedroom_expr()
    return distinct_records(records.where(present).selectExpr(
        *RECORD_KEY, f"{rule} AS rule", f"{bhk} AS bhk"))


def clean_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedroom counts by each site's first, decimal or guarded rule."""
    return bedrooms(raw_object_records(spark, tables_dir, BEDROOM_FIELDS))


# ------------------------------------------------------------------ labels

FURNISHING_FIELDS = {"99acres": "furnish", "olx": "title", "magicbricks": "furnished", "nobroker": "furnished"}


def furnishing_expr() -> str:
    return case_by_site({
        "99acres": C.furnishing_from_code(field("furnish")),
        "olx": C.furnishing_from_keywords(field("title").str),
        "magicbricks": f"lower({field('furnished').str})",
        "nobroker": field("furnished").text,
    })


def furnishing_labels(records: DataFrame) -> DataFrame:
    present = case_by_site({s: field(n).present for s, n in FURNISHING_FIELDS.items()}, "false")
    return distinct_records(records.where(present).selectExpr(
        *RECORD_KEY, f"{furnishing_expr()} AS furnishing"))


def classify_furnishing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Furnishing labels by code, keyword or lower-casing, per site."""
    return furnishing_labels(raw_object_records(spark, tables_dir, ["furnish", "title", "furnished"]))


def property_type_expr() -> str:
    return case_by_site({
        "olx": C.deal_type_from_url(field("url").str),
        "proptiger": C.apartment_from_label(field("bhk").str),
        "squareyards,housing,makaan": "'apartment'",
        "99acres,nobroker": field("property_type").text,
    })


def property_types(records: DataFrame) -> DataFrame:
    kept = case_by_site({
        "olx": f"coalesce({field('url').str} != '', false)",
        "proptiger": f"coalesce({field('bhk').str} != '', false)",
        "squareyards,housing,makaan,99acres,nobroker,magicbricks": "true",
    }, "false")
    return distinct_records(records.where(kept).selectExpr(*RECORD_KEY, f"{property_type_expr()} AS property_type"))


def classify_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property types from olx URLs, proptiger labels or site constants."""
    return property_types(raw_object_records(spark, tables_dir, ["url", "bhk", "property_type"]))


# ------------------------------------------------------------------ ids and urls

URL_ID_SITES = "squareyards,housing,proptiger,makaan,olx"
PROP_ID_SITES = "99acres,magicbricks,proptiger-flats,nobroker"


def listing_id_expr() -> tuple[str, str]:
    """(source field present, listing id) by each site's id rule."""
    url = field("url").str
    listing_id = case_by_site({
        "squareyards": C.last_segment(url, "/"),
        "housing": C.last_segment(C.strip_trailing_slashes(url), "/"),
        "proptiger,makaan": C.last_segment(C.strip_trailing_slashes(url), "-"),
        "olx": C.id_after_iid(url),
        PROP_ID_SITES: field("prop_id").text,
    })
    present = case_by_site({URL_ID_SITES: field("url").present, PROP_ID_SITES: field("prop_id").present},
                           "false")
    return present, listing_id


def listing_ids(records: DataFrame) -> DataFrame:
    present, listing_id = listing_id_expr()
    return distinct_records(records.where(present).selectExpr(*RECORD_KEY, f"{listing_id} AS listing_id"))


def derive_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids cut from URLs or taken from the site's id field."""
    return listing_ids(raw_object_records(spark, tables_dir, ["url", "prop_id"]))


# Sites whose relative URLs start with '/', and the site whose relative URLs lack it.
SLASH_PREFIX_SITES = ("99acres", "olx", "proptiger", "housing", "makaan")
BARE_PATH_SITES = ("magicbricks",)


def absolute_url_expr(url: str, origin: str, site: str = "site_name") -> str:
    slash = ", ".join(lit(s) for s in SLASH_PREFIX_SITES)
    bare = ", ".join(lit(s) for s in BARE_PATH_SITES)
    return (f"(CASE WHEN {site} IN ({slash}) AND startswith({url}, '/') THEN concat({origin}, {url}) "
            f"WHEN {site} IN ({bare}) AND NOT startswith({url}, 'http') THEN concat({origin}, '/', {url}) "
            f"ELSE {url} END)")


def source_url_expr() -> str:
    return (f"(CASE WHEN site_name IN ('99acres', 'magicbricks') THEN {field('listing_url').str} "
            f"ELSE {field('url').str} END)")


def absolute_urls(records: DataFrame, sites: DataFrame) -> DataFrame:
    rows = records.selectExpr(*RECORD_KEY, f"{source_url_expr()} AS raw_url").where("raw_url IS NOT NULL")
    joined = rows.join(sites.select("site_name", "origin"), "site_name", "left")
    return distinct_records(joined.selectExpr(*RECORD_KEY, f"{absolute_url_expr('raw_url', 'origin')} AS url"))


def absolutize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs made absolute with the site's origin."""
    return absolute_urls(raw_object_records(spark, tables_dir, ["url", "listing_url"]),
                         portal_sites(spark, tables_dir))


# ------------------------------------------------------------------ numbers

# (site, field, rule) of each numeric field.
NUMERIC_FIELDS = (
    ("magicbricks", "price_raw", "plain"), ("magicbricks", "price_per_sqft", "plain"),
    ("magicbricks", "carpet_area", "plain"),
    ("99acres", "price_per_sqft", "plain"), ("99acres", "carpet_sqft", "plain"),
    ("squareyards", "price", "plain"), ("makaan", "price", "plain"), ("makaan", "floor_size", "plain"),
    ("housing", "price", "plain"), ("housing", "area", "plain"),
    ("nobroker", "price", "plain"), ("nobroker", "area", "plain"),
    ("99acres", "price_raw", "guarded_price"),
    ("99acres", "total_floors", "guarded"), ("99acres", "age", "guarded"),
    ("magicbricks", "total_floors", "guarded"),
    ("olx", "price", "currency"),
    ("housing", "bhk", "integer"), ("nobroker", "bhk", "integer"),
    ("makaan", "bedrooms", "integer"), ("nobroker", "total_floors", "integer"),
)
NUMERIC_RULES = {
    "plain": C.plain_number,
    "guarded_price": C.guarded_price,
    "guarded": C.guarded_integer,
    "currency": C.currency_number,
    "integer": C.integer_number,
}
NUMERIC_FIELD_NAMES = sorted({name for _, name, _ in NUMERIC_FIELDS})


def coerced_numbers(records: DataFrame) -> DataFrame:
    by_site: dict[str, list] = {}
    for site, name, rule in NUMERIC_FIELDS:
        by_site.setdefault(site, []).append((name, rule))
    arrays = {}
    for site, fields in by_site.items():
        arrays[site] = "array(" + ", ".join(
            f"named_struct('field', {lit(name)}, 'present', {field(name).present}, "
            f"'value', {NUMERIC_RULES[rule](field(name))})" for name, rule in fields) + ")"
    entries = f"filter({case_by_site(arrays)}, e -> e.present)"
    out = records.where(site_is(*by_site)).selectExpr(*RECORD_KEY, f"{entries} AS entries")
    return (distinct_records(out).selectExpr(*RECORD_KEY, "explode(entries) AS e")
            .selectExpr(*RECORD_KEY, "e.field AS field", "e.value AS value"))


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric raw fields converted by the plain, guarded, currency or integer rule."""
    return coerced_numbers(raw_object_records(spark, tables_dir, NUMERIC_FIELD_NAMES))


# ------------------------------------------------------------------ attributes

TIDY_FIELDS = ["location", "locality", "user_type", "builder", "contact_name", "city",
               "top_usps", "scraped_at", "scraped_at_utc"]


def tidy_exprs() -> dict[str, str]:
    city = field("city")
    usps = field("top_usps").var
    return {
        "locality": case_by_site({
            "olx,proptiger": py_strip(field("location").str),
            "housing,nobroker": field("location").text,
            "squareyards,makaan,99acres,magicbricks,proptiger-flats": field("locality").text,
        }),
        "seller_type": case_by_site({
            "magicbricks": f"lower({field('user_type').str})",
            "proptiger": py_strip(f"replace({field('builder').str}, 'By ', '')"),
            "99acres": field("contact_name").text,
        }),
        "city": case_by_site({
            "squareyards": f"(CASE WHEN {city.str} = '' THEN 'Noida' ELSE {city.text} END)",
            "magicbricks,olx,proptiger,housing,nobroker": "'Noida'",
        }, city.text),
        "amenities": case_by_site({
            "99acres": (f"(CASE WHEN schema_of_variant({usps}) = 'ARRAY<STRING>' "
                        f"THEN try_variant_get({usps}, '$', 'array<string>') "
                        f"ELSE CAST(array() AS ARRAY<STRING>) END)"),
        }, "CAST(NULL AS ARRAY<STRING>)"),
        "scraped_at": f"coalesce(nullif({field('scraped_at').str}, ''), {field('scraped_at_utc').text})",
    }


def tidy(records: DataFrame) -> DataFrame:
    return distinct_records(records.selectExpr(*RECORD_KEY, *[f"{v} AS {k}" for k, v in tidy_exprs().items()]))


def tidy_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed localities, seller types, cities, amenities and scrape times."""
    return tidy(raw_object_records(spark, tables_dir, TIDY_FIELDS))
