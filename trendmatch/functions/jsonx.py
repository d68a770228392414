"""Strict JSON reading with Spark's JSON reader and the VARIANT type.

Spark's JSON reader is lenient in two ways that matter here: it accepts
single-quoted strings unless told otherwise, and it ignores text after the
first value.  ``is_strict_json`` closes both gaps: single quotes and NaN-style
numbers are switched off, and the text is put into an array before a marker,
which must then be the second and last element (anything after the text's
first value breaks that).

Objects are read as ``map<string,variant>`` so that field names stay data
(dots, spaces and accents are kept) and repeated keys stay visible in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

_MARKER = "end of text"

_NUMERIC_TYPES = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_strict_json(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')), "array<string>", STRICT_OPTIONS)
    return F.coalesce((F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(-1)) == _MARKER), F.lit(False))


def parse_object(text: Column) -> Column:
    """``map<string,variant>`` of a JSON object; repeated keys are kept in order."""
    return F.from_json(text, "map<string,variant>", STRICT_OPTIONS)


def parse_array(text: Column) -> Column:
    return F.from_json(text, "array<variant>", STRICT_OPTIONS)


def parse_array_of_objects(text: Column) -> Column:
    return F.from_json(text, "array<map<string,variant>>", STRICT_OPTIONS)


def variant_type(v: Column) -> Column:
    """Type name of a variant value, e.g. STRING, BIGINT, DECIMAL(3,1), VOID."""
    return F.schema_of_variant(v)


def variant_is_null(v: Column) -> Column:
    return F.is_variant_null(v)


def variant_is_numeric(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(_NUMERIC_TYPES)


def variant_is_number_or_null(v: Column) -> Column:
    return variant_is_numeric(v) | F.is_variant_null(v)


def variant_as_bigint(v: Column) -> Column:
    """A numeric variant as BIGINT (37.0 gives 37); NULL for JSON null or non-numbers."""
    return F.when(variant_is_numeric(v), F.try_variant_get(v, "$", "bigint"))


def variant_as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def last_value_of_key(entries: Column, key: str) -> Column:
    """Value of the last entry named ``key`` in an array of map entries (JSON's last-wins rule)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


def last_entries(entries: Column) -> Column:
    """Entries whose key does not occur again later (a later repeat wins)."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                               lambda x: x["key"] == e["key"]),
    )
