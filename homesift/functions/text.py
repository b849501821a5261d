"""Text patterns shared by redaction, locality gating and URL checks.

Patterns are Java regular expressions run by Spark. ``(?U)`` makes ``\\d``,
``\\s``, ``\\w`` and ``\\b`` Unicode-aware, as they are in Python's ``re``.
Functions return Spark SQL expression text.
"""

from __future__ import annotations

from homesift.functions.json import lit

REDACTED = "[REDACTED]"

# Indian mobile number: optional +91 (then an optional '-' or one white-space
# character) or a domestic 0, then ten digits starting with 6-9. No word
# boundaries, so it also hits inside longer digit runs.
PHONE_PATTERN = r"(?U)(?:\+91[\-\s]?|0)?[6-9]\d{9}"
# Simplified e-mail address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Free-text fields of a raw record that may carry personal data.
PII_TEXT_FIELDS = (
    "title", "description", "contact_name", "builder",
    "full_address", "sub_locality", "building_name", "society_name",
    "locality", "location", "seller_type", "user_type",
)

# Place patterns of the Noida metro area, tested against lower-cased text.
NOIDA_LOCALITY_PATTERNS = (
    r"noida\s*extension",
    r"greater\s+noida",
    r"(?:^|\W)noida(?:\W|$)",
    r"noida\s+sector\s+\d{1,3}[a-z]?",
    r"sector\s+\d{1,3}[a-z]?\s+(?:noida|greater\s+noida)",
    r"(?:^|\W)sector\s+\d{1,3}[a-z]?(?:\W|$)",
    r"yamuna\s+expressway",
    r"gamma\s+\d{1,2}",
    r"zeta\s+\d{1,2}",
    r"beta\s+\d{1,2}",
    r"alpha\s+\d{1,2}",
    r"delta\s+\d{1,2}",
    r"omega\s+\d{1,2}",
    r"pari\s*(?:j|chowk)",
    r"knowledge\s+park",
    r"film\s+city",
    r"ecotech",
    r"techzone",
)

# Substrings that name the area, used when a record has no locality.
NOIDA_SUBSTRINGS = ("noida", "greater noida", "sector", "expressway", "ecotech")

# White space as Python's str.strip() sees it (zero-width space is not white space).
PY_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

ALLOWLIST_REGEX = "(?U)" + "|".join(f"(?:{p})" for p in NOIDA_LOCALITY_PATTERNS)


def py_strip(text: str) -> str:
    """Remove leading and trailing white space, Unicode-aware."""
    return f"regexp_replace({text}, {lit(f'^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$')}, '')"


def redact(text: str) -> str:
    """Replace phone numbers, then e-mail addresses, with the redaction marker."""
    return (f"regexp_replace(regexp_replace({text}, {lit(PHONE_PATTERN)}, {lit(REDACTED)}), "
            f"{lit(EMAIL_PATTERN)}, {lit(REDACTED)})")


def has_pii(text: str) -> str:
    """True when the text still holds a phone number or e-mail address."""
    return f"({text} RLIKE {lit(PHONE_PATTERN)} OR {text} RLIKE {lit(EMAIL_PATTERN)})"


def locality_allowed(locality: str) -> str:
    """True when the lower-cased locality matches any allowlist pattern; NULL or '' is false."""
    return (f"coalesce(CASE WHEN {locality} IS NULL OR {locality} = '' THEN false "
            f"ELSE lower({locality}) RLIKE {lit(ALLOWLIST_REGEX)} END, false)")


def names_area(text: str) -> str:
    """True when the lower-cased text contains any of the area's names."""
    return "(" + " OR ".join(f"contains(lower({text}), {lit(t)})" for t in NOIDA_SUBSTRINGS) + ")"


def url_authority(url: str) -> str:
    """Host and port of a URL as written: the text after '://' up to '/', '?' or '#'."""
    return f"regexp_extract({url}, {lit('^[^:/?#]*://([^/?#]*)')}, 1)"


def url_scheme(url: str) -> str:
    """Lower-cased scheme of a URL, or '' when it has none."""
    return f"lower(regexp_extract({url}, {lit('^([A-Za-z][A-Za-z0-9+.\\-]*):')}, 1))"
