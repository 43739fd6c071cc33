"""Integer arithmetic whose results do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative integers, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_round_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding half up to the nearest integer."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)


def sum_where(condition: Column, value: Column | int) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))
