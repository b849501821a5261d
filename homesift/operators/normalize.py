"""Map raw records of every site layout to one listing schema, gate and validate them.

Order, per record: redact personal data in free-text fields, map the site's
fields to the listing columns (failed conversions become NULL), back-fill a
missing squareyards price from the description, then apply the locality gate.
Validation reports every failed field in field order; the gate's reason hides
later ones, and the domain check runs only when every field passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.functions import cleaning as C
from homesift.functions.json import Field, lit, q
from homesift.functions.text import (
    PII_TEXT_FIELDS, locality_allowed, names_area, py_strip, redact, url_authority)
from homesift.operators.cleaning import (
    absolute_url_expr, case_by_site, raw_object_records, portal_sites)
from homesift.operators.listings import validation_columns
from homesift.operators.records import RECORD_KEY, distinct_records, field, site_is
from homesift.session import materialize
from homesift.sources.sinks import write_report

SCHEMA_VERSION = "1.0"
# Sites with their own field map; any other site uses the first map.
MAPPED_SITES = ("99acres", "magicbricks", "squareyards", "olx", "proptiger", "housing", "makaan", "nobroker")
DEFAULT_MAP = "99acres"
# Listing columns in validation order.
LISTING_FIELDS = (
    "source_site", "listing_id", "url", "title", "price_inr", "price_per_sqft_inr", "area_sqft", "bhk",
    "property_type", "furnishing", "floor", "total_floors", "age_years", "locality", "city",
    "seller_type", "latitude", "longitude", "amenities", "scraped_at_utc", "schema_version",
)
RAW_FIELDS = sorted({
    "site_name", "prop_id", "listing_url", "url", "title", "price_raw", "price_per_sqft", "carpet_sqft",
    "carpet_area", "bedrooms", "bedroom", "property_type", "furnish", "furnished", "floor",
    "total_floors", "age", "locality", "location", "city", "contact_name", "user_type", "builder",
    "top_usps", "price", "floor_size", "area", "details", "bhk", "geo", "latitude", "longitude",
    "description", "scraped_at", "scraped_at_utc",
} | set(PII_TEXT_FIELDS))


def red(name: str) -> str:
    """The field's text after redaction (strings are redacted, other values printed)."""
    return q(f"rd_{name}") if name in PII_TEXT_FIELDS else field(name).text


def with_redacted(records: DataFrame) -> DataFrame:
    cols = [f"CASE WHEN {field(n).kind} = 'string' THEN {redact(field(n).str)} "
            f"ELSE {field(n).text} END AS {q('rd_' + n)}" for n in PII_TEXT_FIELDS]
    return records.selectExpr("*", *cols)


FIELD_MAP = "__map"


def field_map_expr() -> str:
    """The field map a record uses: its site's own, else the default map."""
    known = ", ".join(lit(s) for s in MAPPED_SITES)
    return f"CASE WHEN site_name IN ({known}) THEN site_name ELSE {lit(DEFAULT_MAP)} END"


def by_site(rules: dict[str, str], default: str = "NULL") -> str:
    """CASE over the record's field map (see :func:`field_map_expr`)."""
    whens = " ".join("WHEN " + FIELD_MAP + " IN (" + ", ".join(lit(x) for x in s.split(",")) + f") THEN {e}"
                     for s, e in rules.items())
    return f"(CASE {whens} ELSE {default} END)"


def is_text(name: str) -> str:
    """The raw value is absent, null or a string (text columns accept nothing else)."""
    k = field(name).kind
    return f"({k} IS NULL OR {k} IN ('null', 'string'))"


def strip_by(text: str) -> str:
    """Drop 'By ' (as in 'By Some Builder') and trim."""
    return py_strip(f"replace({text}, 'By ', '')")


def mapping() -> dict[str, tuple[str, str]]:
    """listing column -> (value SQL, type-ok SQL), per the site field maps."""
    f = field
    geo_lat = "try_variant_get(f_geo__v, '$.latitude', 'variant')"
    geo_lon = "try_variant_get(f_geo__v, '$.longitude', 'variant')"

    def plain_variant(v: str) -> str:
        k = f"schema_of_variant({v})"
        s = py_strip(f"try_variant_get({v}, '$', 'string')")
        return (f"(CASE WHEN {k} = 'STRING' THEN {C.number_if(s, C.DECIMAL_NUMBER)} "
                f"WHEN {k} NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'VOID') AND {k} NOT LIKE 'OBJECT%' "
                f"AND {k} NOT LIKE 'ARRAY%' THEN nullif(try_variant_get({v}, '$', 'double'), 0D) END)")

    usps = f("top_usps").var
    return {
        "source_site": (f("site_name").text, is_text("site_name") + f" AND {f('site_name').present}"),
        "listing_id": (by_site({
            "99acres": f("prop_id").text, "magicbricks": f("prop_id").text,
            "squareyards": C.last_segment(f("url").str, "/"),
            "olx": C.id_after_iid(f("url").str),
            "proptiger,makaan": C.last_segment(C.strip_trailing_slashes(f("url").str), "-"),
            "housing": C.last_segment(C.strip_trailing_slashes(f("url").str), "/"),
            "nobroker": f"CASE WHEN {f('prop_id').truthy} THEN {f('prop_id').text} END",
        }), by_site({"99acres": is_text("prop_id"), "magicbricks": is_text("prop_id")}, "true")),
        "url": (by_site({
            "99acres": absolute_url_expr(f("listing_url").str, "origin"),
            "magicbricks": absolute_url_expr(f("listing_url").str, "origin"),
            "olx,proptiger,housing,makaan": absolute_url_expr(f("url").str, "origin"),
            "squareyards,nobroker": f("url").str,
        }), by_site({"99acres": is_text("listing_url"), "magicbricks": is_text("listing_url")},
                    is_text("url"))),
        "title": (red("title"), is_text("title")),
        "price_inr": (by_site({
            "99acres": C.guarded_price(f("price_raw")),
            "magicbricks": C.plain_number(f("price_raw")),
            "squareyards": f"coalesce({C.plain_number(f('price'))}, {C.price_from_text(q('rd_description'))})",
            "olx": C.currency_number(f("price")),
            "proptiger": C.price_label_to_rupees("__label", cleaned=True),
            "housing,makaan,nobroker": C.plain_number(f("price")),
        }), "true"),
        "price_per_sqft_inr": (by_site({"99acres": C.plain_number(f("price_per_sqft")),
                                        "magicbricks": C.plain_number(f("price_per_sqft"))}), "true"),
        "area_sqft": (by_site({
            "99acres": C.plain_number(f("carpet_sqft")), "magicbricks": C.plain_number(f("carpet_area")),
            "squareyards": C.area_lower_end(f("floor_size").str), "olx": C.area_before_sqft(f("details").str),
            "proptiger": C.area_lower_end(f("area").str), "housing,nobroker": C.plain_number(f("area")),
            "makaan": C.plain_number(f("floor_size")),
        }), "true"),
        "bhk": (by_site({
            "99acres": C.bedrooms_decimal(f("bedrooms").text), "magicbricks": C.bedrooms_decimal(f("bedroom").text),
            "squareyards": C.bedrooms_decimal(f("bedrooms").text), "olx": C.bedrooms_guarded(f("details").str),
            "proptiger": C.bedrooms_first(f("bhk").str),
            "housing,nobroker": f"CAST({C.integer_number(f('bhk'))} AS INT)",
            "makaan": f"CAST({C.integer_number(f('bedrooms'))} AS INT)",
        }), "true"),
        "property_type": (by_site({
            "99acres": f("property_type").text, "nobroker": f("property_type").text,
            "squareyards,housing,makaan": "'apartment'", "olx": C.deal_type_from_url(f("url").str),
            "proptiger": C.apartment_from_label(f("bhk").str),
        }), by_site({"99acres": is_text("property_type"), "nobroker": is_text("property_type")}, "true")),
        "furnishing": (by_site({
            "99acres": C.furnishing_from_code(f("furnish")), "magicbricks": f"lower({f('furnished').str})",
            "olx": C.furnishing_from_keywords(q("rd_title")), "nobroker": f("furnished").text,
        }), by_site({"nobroker": is_text("furnished")}, "true")),
        "floor": (by_site({"99acres": f("floor").text, "magicbricks": f("floor").text, "nobroker": f("floor").text}),
                  by_site({"99acres": is_text("floor"), "magicbricks": is_text("floor"), "nobroker": is_text("floor")},
                          "true")),
        "total_floors": (by_site({
            "99acres": f"CAST({C.guarded_integer(f('total_floors'))} AS INT)",
            "magicbricks": f"CAST({C.guarded_integer(f('total_floors'))} AS INT)",
            "nobroker": f"CAST({C.integer_number(f('total_floors'))} AS INT)",
        }), "true"),
        "age_years": (by_site({"99acres": f"CAST({C.guarded_integer(f('age'))} AS INT)"}), "true"),
        "locality": (by_site({
            "99acres,magicbricks,squareyards,makaan": red("locality"),
            "olx,proptiger": f"CASE WHEN {f('location').kind} = 'string' THEN {py_strip(q('rd_location'))} END",
            "housing,nobroker": red("location"),
        }), by_site({"99acres,magicbricks,squareyards,makaan": is_text("locality"),
                     "housing,nobroker": is_text("location")}, "true")),
        "city": (by_site({
            "99acres": f("city").text, "makaan": f("city").text,
            "squareyards": f"CASE WHEN {f('city').str} = '' THEN 'Noida' ELSE {f('city').text} END",
            "magicbricks,olx,proptiger,housing,nobroker": "'Noida'",
        }), by_site({"99acres": is_text("city"), "makaan": is_text("city"), "squareyards": is_text("city")},
                    "true")),
        "seller_type": (by_site({
            "99acres": red("contact_name"), "magicbricks": f"lower({q('rd_user_type')})",
            "proptiger": f"CASE WHEN {f('builder').kind} = 'string' THEN {strip_by(q('rd_builder'))} END",
        }), by_site({"99acres": is_text("contact_name")}, "true")),
        "latitude": (by_site({"squareyards": f"coalesce({plain_variant(geo_lat)}, {C.plain_number(f('latitude'))})"}),
                     "true"),
        "longitude": (by_site({"squareyards": f"coalesce({plain_variant(geo_lon)}, {C.plain_number(f('longitude'))})"}),
                      "true"),
        "amenities": (by_site({"99acres": (
            f"CASE WHEN {f('top_usps').kind} IS NULL OR {f('top_usps').kind} = 'null' THEN NULL "
            f"WHEN schema_of_variant({usps}) IN ('ARRAY<STRING>', 'ARRAY<VOID>') "
            f"THEN try_variant_get({usps}, '$', 'array<string>') ELSE CAST(array() AS ARRAY<STRING>) END")},
            "CAST(NULL AS ARRAY<STRING>)"), "true"),
        "scraped_at_utc": (f"coalesce(CASE WHEN {f('scraped_at').truthy} THEN {f('scraped_at').text} END, "
                           f"{f('scraped_at_utc').text})",
                           f"(CASE WHEN {f('scraped_at').truthy} THEN {is_text('scraped_at')} "
                           f"ELSE {is_text('scraped_at_utc')} END)"),
        "schema_version": (lit(SCHEMA_VERSION), "true"),
    }


def gate_columns() -> tuple[str, str]:
    """(loc, reason) of the locality gate."""
    f = field
    loc = (f"(CASE WHEN {site_is('olx', 'proptiger')} THEN "
           f"CASE WHEN {f('location').kind} = 'string' THEN {py_strip(q('rd_location'))} END "
           f"WHEN {site_is('housing', 'nobroker')} THEN CASE WHEN {f('location').kind} = 'string' "
           f"THEN {q('rd_location')} END "
           f"ELSE CASE WHEN {f('locality').kind} = 'string' THEN {q('rd_locality')} END END)")
    parts = ", ".join(f"CASE WHEN {f(n).kind} = 'string' AND {q('rd_' + n)} != '' THEN {q('rd_' + n)} END"
                      for n in ("title", "location", "locality"))
    haystack = f"concat_ws(' ', {parts})"
    reason = (f"(CASE WHEN loc IS NOT NULL AND loc != '' THEN "
              f"CASE WHEN NOT {locality_allowed('loc')} THEN 'locality ''' || loc || ''' not in Noida allowlist' END "
              f"WHEN {haystack} != '' AND NOT {names_area(haystack)} "
              f"THEN 'no Noida substring found in title/location' END)")
    return loc, reason


def normalized_records(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Key columns, the listing columns, ``type_errors``, the gate's ``loc`` and ``gate_reason``.

    ``records`` are object records with :data:`RAW_FIELDS` extracted (and the
    parsed record ``v`` kept, for the redacted raw copy).
    """
    redacted = with_redacted(records)
    with_origin = redacted.join(sites.select("site_name", "origin"), "site_name", "left")
    cols = mapping()
    type_errors = "array_compact(array(" + ", ".join(
        f"CASE WHEN NOT coalesce({ok}, true) THEN {lit(name)} END" for name, (_, ok) in cols.items()) + "))"
    loc, reason = gate_columns()
    with_loc = with_origin.selectExpr(
        "*", f"{loc} AS loc", f"{field_map_expr()} AS {FIELD_MAP}",
        f"{C.price_label_core(field('price').str)} AS __label")
    out = with_loc.selectExpr(*RECORD_KEY, "v", *[f"{v} AS {q(k)}" for k, (v, _) in cols.items()],
                              f"{type_errors} AS type_errors", "loc", f"{reason} AS gate_reason",
                              f"{field('listing_url').text} AS raw_listing_url", f"{field('url').text} AS raw_url")
    return out


def raw_with_redaction(v: str = "v") -> str:
    """JSON text of the raw record with the free-text fields (and their list elements) redacted."""
    names = ", ".join(lit(n) for n in PII_TEXT_FIELDS)
    as_str = "try_variant_get(x, '$', 'string')"
    elem_str = "try_variant_get(e, '$', 'string')"
    fix = (f"CASE WHEN NOT k IN ({names}) THEN x "
           f"WHEN schema_of_variant(x) = 'STRING' THEN CAST({redact(as_str)} AS VARIANT) "
           f"WHEN startswith(schema_of_variant(x), 'ARRAY') THEN to_variant_object(transform("
           f"try_variant_get(x, '$', 'array<variant>'), e -> CASE WHEN schema_of_variant(e) = 'STRING' "
           f"THEN CAST({redact(elem_str)} AS VARIANT) ELSE e END)) ELSE x END")
    return f"to_json(to_variant_object(transform_values(try_variant_get({v}, '$', 'map<string,variant>'), (k, x) -> {fix})))"


def validation_reason() -> str:
    """'field: what is wrong' for each field of the wrong type or against a listing rule, in field order."""
    _, rules = validation_columns()
    types = ", ".join(f"CASE WHEN array_contains(type_errors, {lit(n)}) OR ({lit(n)} = 'source_site' AND source_site IS NULL) "
                      f"THEN {lit(n + ': not a text')} END" for n in LISTING_FIELDS)
    return f"nullif(concat_ws('; ', array_compact(array({types})), nullif({rules}, '')), '')"


def routed(normalized: DataFrame, sites: DataFrame) -> DataFrame:
    """Every normalized record with one ``reason`` (NULL for valid rows).

    The gate's reason comes first, then field errors, then the domain check,
    which runs only when every field passes.
    """
    domains = sites.selectExpr("site_name AS __site", f"nullif({url_authority('start_url')}, '') AS __domain")
    joined = normalized.join(domains, F.col("source_site") == F.col("__site"), "left")
    domain = (f"CASE WHEN url IS NOT NULL AND __domain IS NOT NULL AND {url_authority('url')} != '' "
              f"AND {url_authority('url')} != __domain THEN 'url: ''' || {url_authority('url')} || "
              f"''' is not ''' || __domain || '''' END")
    reason = f"coalesce(gate_reason, {validation_reason()}, {domain})"
    return joined.selectExpr(*[c for c in normalized.columns], f"{reason} AS reason")


def listing_key_expr() -> str:
    """First non-empty of the listing id, the raw listing_url and the raw url (as text)."""
    return "coalesce(nullif(listing_id, ''), nullif(raw_listing_url, ''), nullif(raw_url, ''))"


def normalize(records: DataFrame, sites: DataFrame) -> DataFrame:
    return normalized_records(records, sites)


def read_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = raw_object_records(spark, tables_dir, RAW_FIELDS, keep_record=True)
    return normalized_records(records, portal_sites(spark, tables_dir))


def normalize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record mapped to the listing columns (one row per record)."""
    out = read_normalized(spark, tables_dir).select(*RECORD_KEY, *LISTING_FIELDS, "type_errors")
    return distinct_records(out)


def gate_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The locality gate's reject reason for every raw record (NULL when it passes)."""
    return distinct_records(read_normalized(spark, tables_dir).select(
        *RECORD_KEY, F.col("gate_reason").alias("reason")))


def gate_rejects_by_site(gated: DataFrame) -> DataFrame:
    kind = F.when(F.col("gate_reason").startswith("locality '"), F.lit("allowlist")).otherwise(F.lit("fallback"))
    rejects = gated.where(F.col("gate_reason").isNotNull()).select(*RECORD_KEY, "loc", kind.alias("kind"))
    rejects = distinct_records(rejects)
    return rejects.groupBy("site_name", "kind").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct(F.when(F.col("kind") == "allowlist", F.col("loc"))).alias("distinct_localities"))


def locality_rejects_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records the locality gate rejects, per site and reason kind."""
    return gate_rejects_by_site(read_normalized(spark, tables_dir))


def route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized records with their reject reason, the merge key and the redacted raw record."""
    sites = portal_sites(spark, tables_dir)
    out = routed(read_normalized(spark, tables_dir), sites)
    out = out.selectExpr("*", f"{listing_key_expr()} AS listing_key", f"{raw_with_redaction()} AS raw_data") \
        .drop("v")
    return out


def route_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record split into valid (reason NULL) and rejected rows with one reason each."""
    out = route(spark, tables_dir).select(*RECORD_KEY, *LISTING_FIELDS, "reason",
                                          (F.col("reason").isNull()).alias("valid"))
    return distinct_records(out)


def merge_keys(records: DataFrame, *others: str) -> DataFrame:
    """``(source_site, listing_key)`` per record, null where it has none, and the ``others`` of its columns."""
    present, listing_id = _listing_id()
    site = f"CASE WHEN {field('site_name').kind} = 'string' AND {field('site_name').str} != '' " \
           f"THEN {field('site_name').str} END"
    key = (f"coalesce(nullif(CASE WHEN {present} THEN {listing_id} END, ''), "
           f"nullif({field('listing_url').text}, ''), nullif({field('url').text}, ''))")
    return records.selectExpr(*RECORD_KEY, *others, f"{site} AS source_site", f"{key} AS listing_key")


def _listing_id():
    from homesift.operators.cleaning import listing_id_expr
    return listing_id_expr()


def resolve_listing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge key of every raw record; records without a site or key are dropped.

    How many were dropped goes to the reports, by site.
    """
    keys = materialize(distinct_records(merge_keys(raw_object_records(spark, tables_dir, ["site_name", "url", "prop_id", "listing_url"]))), "keys")
    keyed = "source_site IS NOT NULL AND listing_key IS NOT NULL"
    write_report(keys.groupBy("site_name").agg(F.count_if(~F.expr(keyed)).alias("dropped")), "records_without_key")
    return keys.where(keyed)
