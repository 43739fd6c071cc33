"""Strict JSON parsing.

Feeds encode the same field as a number, a string or a boolean, so fields are declared as strings:
``from_json`` then returns a string's content, or the JSON text of any other value. These helpers
handle the remaining edge cases, and only parse a second time in the rare ambiguous case.

One edge case is that the parser reformats all numbers except plain integers, which would corrupt
an id such as ``11047.10``. Such numbers are therefore quoted before parsing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a numeric value with a fraction or an exponent, or negative zero.
_REFORMATTED_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+|-0)(?=\s*+[,}\]])"
)
# Matches the text between such numbers: strings, plain integers and all other tokens.
_SKIP_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+'

# Prefix that marks a quoted number. Randomised per process so it cannot collide with feed data.
_NUMBER_MARKER = f"#{uuid4().hex[-15:]}#"


def string_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL field list that declares each of ``names`` as a string."""
    return ", ".join(f"{name} string" for name in names)


def _quote_numbers(document: Column, marker: str) -> Column:
    return F.regexp_replace(
        document,
        rf"\G({_SKIP_PATTERN})({_REFORMATTED_NUMBER_PATTERN})",
        f'$1"{marker}$2"',
    )


def numbers_as_text(document: Column) -> Column:
    """Quote the numbers the parser would reformat, if any key has such a number as its value."""
    return F.when(
        document.rlike(rf":\s*+{_REFORMATTED_NUMBER_PATTERN}"),
        _quote_numbers(document, ""),
    ).otherwise(document)


def mark_numbers(document: Column) -> Column:
    """Quote and mark the numbers the parser would reformat, without affecting JSON validity."""
    return _quote_numbers(document, _NUMBER_MARKER)


def strip_number_markers(fragment: Column) -> Column:
    """Remove the markers from a fragment of a marked document, leaving the numbers as strings."""
    return F.replace(fragment, F.lit(_NUMBER_MARKER))


def restore_marked_numbers(fragment: Column) -> Column:
    """Restore the original numeric literals in a fragment of a marked document."""
    restored = F.regexp_replace(fragment, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return F.when(fragment.contains(_NUMBER_MARKER), restored).otherwise(fragment)


def _is_flat(document: Column) -> Column:
    """Check that the text is one pair of braces with no nesting. Slices bytes for speed."""
    body = F.substring(document.cast("binary"), 2, F.octet_length(document) - 2).cast(
        "string"
    )
    has_nesting = body.contains("{") | body.contains("}") | body.contains("[")
    return document.startswith("{") & document.endswith("}") & ~has_nesting


def parse_object(document: Column, fields: str) -> Column:
    """Parse ``fields`` into a struct, or null unless ``document`` is a single valid JSON object.

    ``from_json`` ignores trailing text and errors in nested values, so documents that could
    contain either are validated first. An array schema is used because it returns null for
    malformed input, whereas a struct schema would return a struct of nulls.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), document, F.lit(",0]"))) == 2
    )
    is_single_object = _is_flat(document) | (
        document.rlike(r"^\s*\{") & is_single_value
    )
    return F.when(
        is_single_object,
        F.get(
            F.from_json(document, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS), 0
        ),
    )


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def scalar_text(document: Column, parsed: Column, key: str) -> Column:
    """Return a top-level scalar as text: a string's content, or a number or boolean.

    Objects and arrays return null. ``parsed`` is the ``parse_object`` struct of ``document``.
    """
    text = parsed[key]
    was_string = is_string(F.from_json(document, f"{key} variant")[key])
    looks_nested = text.startswith("{") | text.startswith("[")
    return F.when(looks_nested, F.when(was_string, text)).otherwise(text)


def to_json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string."""
    return F.to_json(text.cast("variant"))


def as_json(text: Column, variant: Column) -> Column:
    """Serialise a value to JSON from its string and variant representations.

    The variant alone is not enough: it serialises ``3.0`` as the integer ``3``.
    """
    return F.when(is_string(variant), to_json_string(text)).otherwise(
        F.coalesce(text, F.lit("null"))
    )


def set_json_fields(compact_object: Column, updates: Mapping[str, Column]) -> Column:
    """Set top-level keys to the given JSON values in a compact object produced by ``from_json``."""
    string_map = F.from_json(compact_object, "map<string, string>")
    variant_map = F.from_json(compact_object, "map<string, variant>")
    other_fields = F.transform(
        F.filter(F.map_entries(string_map), lambda entry: ~entry["key"].isin(*updates)),
        lambda entry: F.concat(
            to_json_string(entry["key"]),
            F.lit(":"),
            as_json(entry["value"], variant_map[entry["key"]]),
        ),
    )
    may_conflict = compact_object.rlike(f'"(?:{"|".join(updates)})":')
    body = compact_object.substr(F.lit(2), F.length(compact_object) - 2)
    retained_fields = F.when(may_conflict, F.array_join(other_fields, ",")).otherwise(
        body
    )
    new_fields = [F.concat(F.lit(f'"{key}":'), value) for key, value in updates.items()]
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", F.nullif(retained_fields, F.lit("")), *new_fields),
        F.lit("}"),
    )
