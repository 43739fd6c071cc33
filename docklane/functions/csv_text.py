"""Parsing of CSV text with an unknown schema, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. A field counts as quoted only if it starts with a quote.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?[^,]*+),'


def non_blank_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping blank lines and any leading byte order mark."""
    lines = F.split(F.regexp_replace(content, r"\A\x{FEFF}", ""), r"\r?\n")
    return F.filter(lines, lambda line: line.rlike(r"\S"))


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in a line."""
    return F.regexp_count(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def unquoted(field: Column) -> Column:
    """If a field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def split_raw_fields(line: Column) -> Column:
    """Split a line into a variable-length array of fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def fields(line: Column) -> Column:
    """Parse a line into unquoted field values without trimming whitespace."""
    return F.transform(split_raw_fields(line), unquoted)
