"""Test spies that capture input row counts and the physical plans of Parquet writes."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter


def capture_input_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: object, func_name: str, at: int = 0
) -> list[int]:
    """Return a list that records the row count of ``args[at]`` on each call to ``func_name``."""
    counts = []
    original_func = getattr(module, func_name)

    def count_and_run(*args):
        counts.append(args[at].count())
        return original_func(*args)

    monkeypatch.setattr(module, func_name, count_and_run)
    return counts


def capture_write_plans(monkeypatch: pytest.MonkeyPatch, *paths: str) -> list[str]:
    """Return a list that records the physical plan of each DataFrame written to any of ``paths``."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        if path in paths:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
