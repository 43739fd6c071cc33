"""Helpers for comparing Spark results with expected rows, such as reference SQL output."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from docklane.catalog import load_reference_sql
from docklane.sources.raw import SCHEMAS


def read_raw_rows(name: str, data_dir: str) -> list[dict]:
    """Read the rows of a raw table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``name`` in DuckDB over the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(table)
        return conn.sql(load_reference_sql(name)).to_arrow_table()


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with timezone-naive UTC timestamps, matching DuckDB."""
    table = df.toArrow()
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def _sorted(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        collect_as_arrow(t) if isinstance(t, DataFrame) else t
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _sorted(actual), _sorted(expected), rtol=1e-11, atol=1e-9
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples with nulls first, or as scalars if one column is given."""
    rows = sorted(
        map(tuple, df.select(*columns or ["*"]).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows
