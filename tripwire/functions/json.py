"""JSON helpers for schemaless objects.

An object is parsed to ``map<string,string>``: each top-level key, exact
case, maps to its value as text (strings without quotes, nested objects and
arrays as JSON text, JSON null as a null value).  Key presence is tested on
the map's keys, so a key holding JSON null still counts as present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "map<string,string>"

# JSON integer text (optionally signed), as accepted for ids.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal number text with an optional exponent, as accepted for amounts.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_fields(text: str | Column) -> Column:
    """Top-level fields of a JSON object; null for non-objects and bad JSON."""
    return F.get(json_objects(text), 0)


def json_objects(text: str | Column) -> Column:
    """A list with the fields of the JSON object that a text holds; empty for anything else.

    Explode it to parse a text once: filters on what comes out don't parse it again.
    """
    return _values(text, FIELDS_TYPE)


def _values(text: str | Column, kind: str) -> Column:
    """The one value a text holds, in a list; an empty list for anything else.

    The parser ignores what follows a value, so the text is read as the single
    element of a list: more text or a second value then breaks the list or shows in it.
    """
    read = F.from_json(F.concat(F.lit("["), _c(text), F.lit("]")), f"array<{kind}>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.flatten(F.filter(F.array(read), lambda v: (F.size(v) == 1) & F.get(v, 0).isNotNull()))


#: A character that no text may hold; it marks numbers while they pass through the parser.
_MARK = "\ufdd0"
_STRING_OR_REST = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++|"'
_NUMBER = r"(?<![0-9.eE+-])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![0-9.eE+-])"
#: What a text with a number has that the parser would write in another way.
_REWRITTEN = r"\.[0-9]*0(?![0-9])|[0-9][eE]|[0-9.]{16}|-0|0\.000"


def mark_numbers(text: str | Column) -> Column:
    """JSON text whose numbers the parser gives back as written; see ``unmarked``."""
    def marked(part: Column) -> Column:
        return F.when(part.startswith('"'), part).otherwise(
            F.regexp_replace(part, _NUMBER, f'"{_MARK}$0{_MARK}"'))

    parts = F.regexp_extract_all(_c(text), F.lit(_STRING_OR_REST), F.lit(0))
    return F.when(_c(text).rlike(_REWRITTEN), F.array_join(F.transform(parts, marked), "")).otherwise(_c(text))


def unmarked(fields: str | Column) -> Column:
    """Fields of a text that went through ``mark_numbers``, with numbers as written."""
    marked = F.exists(F.map_values(_c(fields)), lambda v: v.contains(_MARK))
    return F.when(marked, F.transform_values(_c(fields), lambda _, v: F.regexp_replace(v, f'"?{_MARK}"?', ""))) \
        .otherwise(_c(fields))


def json_reject_reason(text: str | Column, fields: str | Column) -> Column:
    """Why a text cannot become an object: null_value, not_json or not_object."""
    t, m = _c(text), _c(fields)
    return (F.when(t.isNull(), F.lit("null_value"))
            .when(m.isNotNull(), F.lit(None).cast("string"))
            .when((F.size(_values(t, "string")) == 0) & (F.trim(t) != "null"), F.lit("not_json"))
            .otherwise(F.lit("not_object")))


def field(fields: str | Column, name: str) -> Column:
    """The text of one top-level key, null when absent or JSON null."""
    return F.try_element_at(_c(fields), F.lit(name))


def has_keys(fields: str | Column, names: list[str]) -> Column:
    """True when every name is a top-level key (exact case)."""
    m = _c(fields)
    cond = F.lit(True)
    for name in names:
        cond = cond & F.map_contains_key(m, F.lit(name))
    return cond


def integer_from_text(text: Column) -> Column:
    """A 64-bit integer written as digits; null for fractions, words, overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def double_from_text(text: Column) -> Column:
    """A decimal number (exponent allowed); null for anything else."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
