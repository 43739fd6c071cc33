"""Parse strings into typed values. Invalid input becomes null, even in ANSI mode."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts bare dates and time zone offsets, so the format is validated first.
_TIMESTAMP_PATTERN = r"^\s*\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\s*\z"
_MINUTE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"

# Characters in Java literals, such as "1d" and "0x1p3", that Spark's cast accepts as numbers.
_NUMERIC_LITERAL_CHARS = "dDfFxX"

# Accepted status flag values, in lower case.
_TRUE_WORDS = ("1", "true")
_FALSE_WORDS = ("0", "false")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing a ``T`` separator, fractional seconds and padding."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_minute(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-ddTHH:mm``."""
    return F.when(text.rlike(_MINUTE_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number."""
    is_java_literal = reduce(
        or_, (text.contains(char) for char in _NUMERIC_LITERAL_CHARS)
    )
    number = F.when(~is_java_literal, text.try_cast("double"))
    finite_or_nan = number + number * 0
    return F.nanvl(finite_or_nan, F.lit(None))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign; ``3.0`` is rejected."""
    return text.try_cast("bigint")


def parse_flag(text: Column) -> Column:
    """Parse ``1``/``true`` as 1 and ``0``/``false`` as 0, ignoring case."""
    lowercase = F.lower(text)
    return F.when(lowercase.isin(*_TRUE_WORDS), 1).when(
        lowercase.isin(*_FALSE_WORDS), 0
    )
