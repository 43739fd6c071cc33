"""Declarative data quality checks on columns, evaluated in a single pass over a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.numbers import sum_where
from docklane.operators.rows import stack_rows


@dataclass(frozen=True)
class NotNull:
    """Counts one failure for each row where the column is null."""

    column: str
    name = "not_null"

    def suspect(self) -> Column:
        return F.col(self.column).isNull()

    def failures(self, value_count: Column) -> Column:
        return value_count


@dataclass(frozen=True)
class Unique:
    """Counts one failure for each non-null value that occurs more than once."""

    column: str
    name = "unique"

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull()

    def failures(self, value_count: Column) -> Column:
        return (value_count > 1).cast("bigint")


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure for each distinct non-null value that is not in ``values``."""

    column: str
    values: tuple[str, ...]
    name = "accepted_values"

    def suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self, value_count: Column) -> Column:
        return (value_count > 0).cast("bigint")


RowCheck = NotNull | AcceptedValues
Check = RowCheck | Unique


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` against ``df`` and return one result row per check.

    The result has ``row_count``, ``column_name``, ``check_name``, ``failures`` and ``passed``.
    Only potential violations are counted and shuffled, so other rows cost just a scan of the
    checked columns. Failed checks are reported in the result and do not raise.
    """
    candidates = [
        {
            "check_no": F.when(check.suspect(), index),
            "value": F.col(check.column).cast("string"),
        }
        for index, check in enumerate(checks)
    ]
    row_count_marker = {"check_no": F.lit(len(checks)), "value": F.lit("")}
    value_counts = (
        stack_rows(df, [], *candidates, row_count_marker)
        .filter(F.isnotnull("check_no"))
        .groupBy("check_no", "value")
        .count()
    )

    def sum_for_check(index: int, amount: Column) -> Column:
        return F.coalesce(sum_where(F.col("check_no") == index, amount), F.lit(0))

    failures = [
        sum_for_check(i, check.failures(F.col("count")))
        for i, check in enumerate(checks)
    ]
    totals = value_counts.agg(
        sum_for_check(len(checks), F.col("count")).alias("row_count"),
        F.array(*failures).alias("found"),
    )
    results = [
        {
            "column_name": F.lit(check.column),
            "check_name": F.lit(check.name),
            "failures": F.col("found")[index],
            "passed": F.col("found")[index] == 0,
        }
        for index, check in enumerate(checks)
    ]
    return stack_rows(totals, ["row_count"], *results)


def enforce_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return ``df`` with lazy assertions that fail the job on an invalid row before it commits."""
    for check in checks:
        error = F.raise_error(f"Check {check.name} failed for column {check.column}")
        validated = F.when(check.suspect(), error).otherwise(F.col(check.column))
        df = df.withColumn(check.column, validated)
    return df
