"""SQL expressions over JSON values held as Spark Variants.

Raw portal records are open JSON objects whose values change JSON type from
row to row (a price may be a number, a label or null). A record is parsed
once into a Variant; each needed field is then extracted once into columns
holding its Variant, its JSON kind, its string, its number and its text.
Cleaning rules are SQL expressions over those plain columns, so plans stay
small and everything runs inside Spark's generated code.

Functions here return Spark SQL expression text, applied with ``selectExpr``
or ``F.expr``: building a plan from text costs one call into the JVM per
projection instead of one per expression node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BOM = "\ufeff"
# White space allowed around a JSON document (RFC 8259).
JSON_SPACE = " \t\n\r"


def lit(text: str) -> str:
    """A Spark SQL string literal for any Python string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def q(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def strip_bom(text: str) -> str:
    return f"(CASE WHEN startswith({text}, {lit(BOM)}) THEN substr({text}, 2) ELSE {text} END)"


def parse_json_text(text: str) -> str:
    """Parse JSON text (a leading BOM is ignored) into a Variant; NULL when invalid."""
    return f"try_parse_json({strip_bom(text)})"


def is_json_object(text: str, parsed: str) -> str:
    """True when the text is one JSON object (surrounding JSON white space allowed).

    ``parsed`` is the Variant parsed from the same text.
    """
    body = f"trim(BOTH {lit(JSON_SPACE)} FROM {strip_bom(text)})"
    return (f"coalesce({parsed} IS NOT NULL AND startswith({body}, '{{') "
            f"AND endswith({body}, '}}'), false)")


def json_path(*steps: str | int) -> str:
    """A Variant path for keys and array indexes, quoting every key."""
    out = ["$"]
    for step in steps:
        if isinstance(step, int):
            out.append(f"[{step}]")
        else:
            out.append('["' + step.replace("\\", "\\\\").replace('"', '\\"') + '"]')
    return "".join(out)


def vget(value: str, *steps: str | int) -> str:
    """The Variant at a path; SQL NULL when a key is absent (JSON null stays a Variant)."""
    return f"try_variant_get({value}, {lit(json_path(*steps))}, 'variant')"


def vkind(value: str) -> str:
    """One of object, array, string, number, boolean, null; SQL NULL when absent."""
    s = f"schema_of_variant({value})"
    return (f"(CASE WHEN {value} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {s} = 'VOID' THEN 'null' ELSE 'number' END)")


def number_text(value: str) -> str:
    """Shortest text of a JSON number: 1250.0 prints as 1250, 2.50 as 2.5."""
    d = f"try_variant_get({value}, '$', 'double')"
    return (f"(CASE WHEN schema_of_variant({value}) = 'DOUBLE' AND {d} = floor({d}) "
            f"AND abs({d}) < 1e15 THEN CAST(CAST({d} AS BIGINT) AS STRING) "
            f"ELSE to_json({value}) END)")


def vtext(value: str, kind: str | None = None) -> str:
    """A string as its text, a number in shortest form, objects, arrays and booleans as JSON.

    Absent keys and JSON null give NULL.
    """
    k = kind or vkind(value)
    return (f"(CASE WHEN {k} = 'string' THEN try_variant_get({value}, '$', 'string') "
            f"WHEN {k} = 'number' THEN {number_text(value)} "
            f"WHEN {k} IN ('object', 'array', 'boolean') THEN to_json({value}) END)")


class Field:
    """Column names of one extracted JSON field, produced by :func:`with_fields`.

    ``var`` is the Variant (SQL NULL when absent), ``kind`` its JSON kind,
    ``str`` the text of a JSON string, ``num`` the value of a JSON number and
    ``text`` the value as text (see :func:`vtext`). Each property is SQL text.
    """

    def __init__(self, column_prefix: str):
        self.prefix = column_prefix

    def _c(self, part: str) -> str:
        return q(f"{self.prefix}__{part}")

    var = property(lambda self: self._c("v"))
    kind = property(lambda self: self._c("k"))
    str = property(lambda self: self._c("s"))
    num = property(lambda self: self._c("n"))
    text = property(lambda self: self._c("t"))

    @property
    def present(self) -> str:
        """Present and not JSON null."""
        return f"({self.kind} IS NOT NULL AND {self.kind} != 'null')"

    @property
    def truthy(self) -> str:
        """Present and not null, '', 0 or false (lists and objects are truthy)."""
        return (f"(CASE WHEN {self.kind} IS NULL OR {self.kind} = 'null' THEN false "
                f"WHEN {self.kind} = 'string' THEN {self.str} != '' "
                f"WHEN {self.kind} = 'number' THEN {self.num} != 0 "
                f"WHEN {self.kind} = 'boolean' THEN {self.text} = 'true' ELSE true END)")


def field_column_names(prefix: str) -> list[str]:
    return [f"{prefix}__{p}" for p in ("v", "k", "s", "n", "t")]


def with_fields(df: DataFrame, source: str, names, prefix: str = "f_") -> DataFrame:
    """Add the :class:`Field` columns of each named top-level key of ``source``.

    The Variant lookup, the kind and the derived values are computed in
    separate projections, so each is evaluated once per row.
    """
    names = list(dict.fromkeys(names))
    if not names:
        return df
    step1 = df.selectExpr("*", *[f"{vget(source, n)} AS {q(prefix + n + '__v')}" for n in names])
    step2 = step1.selectExpr("*", *[f"{vkind(q(prefix + n + '__v'))} AS {q(prefix + n + '__k')}"
                                    for n in names])
    cols = []
    for n in names:
        f = Field(prefix + n)
        cols += [
            f"CASE WHEN {f.kind} = 'string' THEN try_variant_get({f.var}, '$', 'string') END AS {f.str}",
            f"CASE WHEN {f.kind} = 'number' THEN try_variant_get({f.var}, '$', 'double') END AS {f.num}",
            f"{vtext(f.var, f.kind)} AS {f.text}",
        ]
    return step2.selectExpr("*", *cols)
