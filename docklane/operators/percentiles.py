"""Exact percentiles for low-cardinality values, such as durations in whole seconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.operators.timeline import cumulative_window, whole


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    **count_conditions: Column,
) -> DataFrame:
    """Return the row count (``rows``) and each named percentile in ``percents``, per key.

    Uses the nearest-rank method, so 50 gives the median (the lower middle value for an even count).
    Rows are pre-aggregated by value before sorting, so each window partition holds only distinct
    values. Each entry in ``count_conditions`` adds a conditional count computed in the same pass.
    """
    conditions = {"rows": F.lit(True), **count_conditions}
    value_window = Window.partitionBy(*keys).orderBy(value_col)

    def nearest_rank_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("_covered") >= percent * F.col("_in_all"), F.col(value_col)
            )
        )

    return (
        df.groupBy(*keys, value_col)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumns(
            {
                "_covered": F.sum("rows").over(cumulative_window(value_window)),
                "_in_all": F.sum("rows").over(whole(value_window)),
            }
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            *(
                nearest_rank_percentile(percent).alias(name)
                for name, percent in percents.items()
            ),
        )
    )
