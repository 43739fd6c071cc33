"""Split a table into batches by arrival time, for replays and backfills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUANTILE_ACCURACY = 100


def split_at_boundaries(
    df: DataFrame, arrival_col: str, boundaries: Sequence[Column]
) -> list[DataFrame]:
    """Split ``df`` on ``arrival_col``; each of the ascending ``boundaries`` starts a new batch."""
    arrival_time = F.col(arrival_col)
    lower_filters = [
        F.lit(True),
        *(arrival_time >= boundary for boundary in boundaries),
    ]
    upper_filters = [*(arrival_time < boundary for boundary in boundaries), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def split_evenly(df: DataFrame, arrival_col: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of roughly equal size, in arrival order."""
    if num_batches == 1:
        return [df]
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = F.percentile_approx(
        F.unix_micros(arrival_col), probabilities, _QUANTILE_ACCURACY
    )
    boundaries = df.agg(quantiles).first()[0] or []
    return split_at_boundaries(
        df,
        arrival_col,
        [F.timestamp_micros(F.lit(boundary)) for boundary in boundaries],
    )
