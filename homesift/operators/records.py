"""Raw portal records: parsed once into Variants, deduplicated by their key.

A raw record row is ``(site_name, snapshot_date, pos, record)`` where
``record`` is the JSON text of one item of a site's daily snapshot. Repeated
rows with the same key are exact copies, so each job computes its (usually
narrow) output per row first and removes copies afterwards: the shuffle then
carries the key and a few output columns instead of whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesift.functions.json import Field, is_json_object, parse_json_text, with_fields

RECORD_KEY = ["site_name", "snapshot_date", "pos"]
FIELD_PREFIX = "f_"


def parsed_records(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """All rows with ``is_object`` and the parsed record ``v`` (NULL when not JSON)."""
    parsed = raw.selectExpr(*RECORD_KEY, "record", f"{parse_json_text('record')} AS v")
    out = parsed.selectExpr(*RECORD_KEY, *(["record"] if keep_text else []),
                            f"{is_json_object('record', 'v')} AS is_object", "v")
    return out


def object_records(raw: DataFrame, fields=(), keep_record: bool = False) -> DataFrame:
    """Rows whose record is a JSON object, with the named top-level fields extracted.

    Each field becomes the columns of a :class:`Field` (read with :func:`field`).
    Extracting them in their own projections means each is looked up once per
    record, however many rules use it. With ``keep_record`` the parsed record
    ``v`` is kept too. Copies are not removed here; call
    :func:`distinct_records` on the (narrow) output instead.
    """
    parsed = parsed_records(raw).where("is_object").drop("is_object")
    out = with_fields(parsed, "v", fields, FIELD_PREFIX)
    return out if keep_record else out.drop("v")


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record key; copies are identical, so any one will do."""
    return df.dropDuplicates(RECORD_KEY)


def field(name: str) -> Field:
    """The columns of an extracted record field."""
    return Field(FIELD_PREFIX + name)


def site_is(*sites: str) -> str:
    return "site_name IN (" + ", ".join("'" + s + "'" for s in sites) + ")"
