"""Skew-resistant window operations over per-key time series.

A window partitioned by station sends all of that station's rows to a single task. These operators
split each series into time slices, process the slices in parallel, and then reconcile the
boundaries using at most two rows per slice. For each key, a task sees either one slice or a summary
whose size depends on the time range rather than the row count.

Callers must deduplicate first, so that each slice contains only distinct rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docklane.functions.clock import HOUR, period_number

_ZERO_DURATION = timedelta(0)
_SLICE_TO_OVERLAP_RATIO = 8


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with an unbounded frame, which shares a sort with its other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _runs_per_slice(
    sliced_df: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each run of equal state within each time slice.

    Each partial run has a row count (``_rows``), a first-in-slice flag (``_opens_slice``), and an
    ``_end``: the start of the next partial run, or null for the last one in the slice.
    """
    state = F.struct(*state_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, *state_cols)
    next_row_number = F.coalesce(
        F.lead("_place").over(slice_window), F.col("_size") + 1
    )
    return (
        sliced_df.withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "_size": F.count("*").over(whole(slice_window)),
                "_repeats": F.lag(state).over(slice_window).eqNullSafe(state),
            }
        )
        .filter(~F.col("_repeats"))
        .withColumns(
            {
                "_rows": next_row_number - F.col("_place"),
                "_opens_slice": F.col("_place") == 1,
                "_end": F.lead(time_col).over(slice_window),
            }
        )
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    slice_length: timedelta = HOUR,
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` (null-safe) into one row per run.

    Rows are ordered by ``time_col``, then ``state_cols``. The output has the keys, the state,
    ``run_start``, ``run_rows`` (the row count), and ``run_end`` (the next run's start, or null).
    """
    sliced_df = df.select(
        *keys,
        time_col,
        *state_cols,
        period_number(time_col, slice_length).alias("_slice"),
    )
    partial_runs = _runs_per_slice(sliced_df, keys, time_col, state_cols)

    # Only the first and last partial runs in a slice can cross a boundary. They share one window
    # partition per key, while interior runs stay partitioned by slice.
    state = F.struct(*state_cols)
    is_first_in_slice = F.col("_opens_slice")
    is_interior = ~is_first_in_slice & F.isnotnull("_end")
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(
        time_col, *state_cols
    )
    run_starts = (
        partial_runs.withColumn("_inner_slice", F.when(is_interior, F.col("_slice")))
        .withColumns(
            {
                "_continues": is_first_in_slice
                & F.lag(state).over(boundary_window).eqNullSafe(state),
                "_previous_end": F.coalesce(
                    F.lag("_end").over(boundary_window), time_col
                ),
                "_rows_before": F.sum("_rows").over(cumulative_window(boundary_window))
                - F.col("_rows"),
                "_rows_in_all": F.sum("_rows").over(whole(boundary_window)),
            }
        )
        .filter(~F.col("_continues"))
    )

    # For a run that extends past its slice, derive the end time and row count from the next run.
    next_run_offset = F.coalesce(
        F.lead("_rows_before").over(boundary_window), "_rows_in_all"
    )
    return run_starts.select(
        *keys,
        *state_cols,
        F.col(time_col).alias("run_start"),
        F.coalesce("_end", F.lead("_previous_end").over(boundary_window)).alias(
            "run_end"
        ),
        (next_run_offset - F.col("_rows_before")).alias("run_rows"),
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slice_length: timedelta = HOUR,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row, regardless of the time gap.

    The first column in ``order`` must be the timestamp.
    """
    value = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order)
    is_interior = (F.col("_place") > 1) & F.isnotnull("next")
    return (
        df.withColumn("_slice", period_number(order[0], slice_length))
        .withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "next": F.lead(value).over(slice_window),
            }
        )
        .withColumn("_inner_slice", F.when(is_interior, F.col("_slice")))
        .withColumn("next", F.coalesce("next", F.lead(value).over(boundary_window)))
        .drop("_slice", "_inner_slice", "_place")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **amounts: Column,
) -> DataFrame:
    """Add a running total ``<name>_so_far`` and per-key total ``<name>_in_all`` for each amount.

    Running totals include the current row. Within each key, rows are ordered by ``slice_by``, then
    ``order``. The keys and ``slice_by`` must be non-null.
    """
    sliced_df = df.withColumn("_slice", slice_by)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = cumulative_window(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    slice_offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_slice",
            *(
                (F.sum(n).over(cumulative_window(key_window)) - F.col(n)).alias(
                    f"{n}_so_far"
                )
                for n in amounts
            ),
            *(F.sum(n).over(whole(key_window)).alias(f"{n}_in_all") for n in amounts),
        )
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(amount).over(slice_window)
        for name, amount in amounts.items()
    }
    return (
        sliced_df.join(slice_offsets, [*keys, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def apply_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    before: timedelta = _ZERO_DURATION,
    after: timedelta = _ZERO_DURATION,
) -> DataFrame:
    """Apply ``transform(df, window)`` with bounded lookback (``before``) and lookahead (``after``).

    Rows near a boundary are replicated into the adjacent slice, so only one shuffle is needed. The
    window may also contain rows outside these bounds, which callers must exclude by timestamp.
    The first column in ``order`` must be the timestamp.
    """
    timestamp = F.col(order[0])
    slice_length = _SLICE_TO_OVERLAP_RATIO * max(before, after)
    first_slice = period_number(timestamp - after, slice_length)
    last_slice = period_number(timestamp + before, slice_length)
    replicated_df = df.withColumn(
        "_slice", F.explode(F.sequence(first_slice, last_slice))
    )
    transformed_df = transform(
        replicated_df, Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    return transformed_df.filter(
        F.col("_slice") == period_number(timestamp, slice_length)
    ).drop("_slice")


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    state_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, within ``tolerance``.

    The inputs are unioned and sorted rather than joined pairwise, so the rows processed grow
    linearly. ``states`` must be unique by key and time. Events with no matching state are dropped.
    """
    event = F.struct(*(name for name in events.columns if name not in keys)).alias(
        "_event"
    )
    state = F.struct(*(name for name in states.columns if name not in keys)).alias(
        "_state"
    )
    combined_df = (
        events.select(*keys, F.col(event_time_col).alias("_time"), event)
        .unionByName(
            states.select(*keys, F.col(state_time_col).alias("_time"), state),
            allowMissingColumns=True,
        )
        .withColumn("_is_event", F.isnotnull("_event"))
    )

    def forward_fill_state(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "_latest",
            F.last("_state", ignorenulls=True).over(cumulative_window(window)),
        )

    filled_df = apply_bounded_window(
        combined_df, keys, ["_time", "_is_event"], forward_fill_state, before=tolerance
    )
    is_within_tolerance = F.col("_latest")[state_time_col] >= F.col("_time") - tolerance
    return filled_df.filter(F.col("_is_event") & is_within_tolerance).select(
        *keys, "_event.*", "_latest.*"
    )


def balance_extremes(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_gain: Column,
    slice_length: timedelta = HOUR,
) -> DataFrame:
    """Compute the minimum and maximum running balance for each key.

    The balance starts at 0 and changes by +1 or -1 per event, with simultaneous events applied
    together. Returns the ``gains`` and ``losses`` counts, the ``lowest`` and ``highest`` balance
    after any timestamp, and when each was first reached (``lowest_at`` and ``highest_at``).
    """
    net_change = F.col("gains") - F.col("losses")
    totals = [F.sum("gains").alias("gains"), F.sum("losses").alias("losses")]

    def min_with_earliest_time(balance: Column, timestamp: Column | str) -> Column:
        return F.min(F.named_struct(F.lit("level"), balance, F.lit("at"), timestamp))

    slice_window = cumulative_window(
        Window.partitionBy(*keys, "_slice").orderBy(time_col)
    )
    slice_summaries = (
        events.groupBy(*keys, time_col)
        .agg(F.count_if(is_gain).alias("gains"), F.count_if(~is_gain).alias("losses"))
        .withColumn("_slice", period_number(time_col, slice_length))
        .withColumn("_balance", F.sum(net_change).over(slice_window))
        .groupBy(*keys, "_slice")
        .agg(
            *totals,
            min_with_earliest_time(F.col("_balance"), time_col).alias("_low"),
            min_with_earliest_time(-F.col("_balance"), time_col).alias("_high"),
        )
    )
    key_window = cumulative_window(Window.partitionBy(*keys).orderBy("_slice"))
    return (
        slice_summaries.withColumn(
            "_opening", F.sum(net_change).over(key_window) - net_change
        )
        .groupBy(*keys)
        .agg(
            *totals,
            min_with_earliest_time(
                F.col("_low.level") + F.col("_opening"), "_low.at"
            ).alias("_low"),
            min_with_earliest_time(
                F.col("_high.level") - F.col("_opening"), "_high.at"
            ).alias("_high"),
        )
        .select(
            *keys,
            "gains",
            "losses",
            F.col("_low.level").alias("lowest"),
            F.col("_low.at").alias("lowest_at"),
            (-F.col("_high.level")).alias("highest"),
            F.col("_high.at").alias("highest_at"),
        )
    )
