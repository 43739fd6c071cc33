"""Range partitioning and prefix sums that avoid a single-partition global sort."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_index(key: Column | str, splitters: Sequence) -> Column:
    """Return the number of sorted ``splitters`` that are <= ``key``. The key must not be null."""
    boundaries = np.array(splitters, object)

    def find_ranges(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            boundaries, np.array(keys.to_pylist(), object), side="right"
        )
        return pa.array(indices, pa.int32())

    return F.arrow_udf(find_ranges, "int")(key)


def bucket_totals(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value_col`` per bucket (the ``slice`` column) in each ``within`` group."""
    return df.groupBy(*within, "slice").agg(F.sum(value_col).alias(value_col))


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    totals_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over preceding rows in the same ``within`` group.

    Rows are ordered by bucket (the ``slice`` column), then by ``order_by``. Each bucket is sorted
    independently, with a leading carry row holding the total of all preceding buckets. Only the
    ``bucket_totals`` are combined across buckets; pass them as ``totals_df`` if already computed.
    """
    partition_cols = [*within, "slice"]
    preceding_frame = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy(*within).orderBy("slice").rowsBetween(*preceding_frame)
    )
    carry_df = (
        bucket_totals(df, value_col, within) if totals_df is None else totals_df
    ).withColumns(
        {value_col: F.sum(value_col).over(carry_window), "is_carry": F.lit(True)}
    )
    bucket_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("is_carry"), *order_by
    )
    prefix_sum = F.coalesce(
        F.sum(value_col).over(bucket_window.rowsBetween(*preceding_frame)), F.lit(0)
    )
    return (
        df.unionByName(carry_df, allowMissingColumns=True)
        .withColumn("before", prefix_sum)
        .filter(F.isnull("is_carry"))
        .drop("is_carry")
    )
