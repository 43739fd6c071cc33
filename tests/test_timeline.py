"""Tests that time-bucketed operators match a single pass over each key's sorted rows."""

from datetime import timedelta
from itertools import accumulate, groupby
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from docklane.functions.clock import HOUR, period_number
from docklane.operators import timeline
from docklane.operators.percentiles import percentiles
from docklane.operators.rows import mark_first
from tests.comparison import values
from tests.made_up import make_df, minute

SCHEMA = "key string, at timestamp, state int"
KEYS = ("dense", "single", "sparse")
SLICE_DURATIONS = [timedelta(minutes=1), timedelta(minutes=20), timedelta(days=30)]


def generate_timelines(seed: int) -> dict[str, list[tuple]]:
    """Return sorted ``(at, state)`` rows per key with tied timestamps, nulls and long gaps."""
    rng = Random(seed)
    timelines = {}
    for key, size, span_minutes in zip(KEYS, (300, 1, 40), (400, 1, 3000)):
        state, rows = 0, set()
        for offset in sorted(rng.choices(range(span_minutes), k=size)):
            state = rng.choice([state] * 9 + [None, 0, 1])
            rows.add((minute(offset), state))
        timelines[key] = sorted(
            rows, key=lambda row: (row[0], row[1] is not None, row[1])
        )
    return timelines


TIMELINES = generate_timelines(seed=1)


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark, SCHEMA, [(key, *row) for key in KEYS for row in reversed(TIMELINES[key])]
    )


@pytest.mark.parametrize("slice_length", SLICE_DURATIONS)
def test_collapse_runs(rows, slice_length):
    expected = []
    for key, events in TIMELINES.items():
        runs = [list(run) for _, run in groupby(events, key=lambda row: row[1])]
        run_ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [(key, *run[0], end, len(run)) for run, end in zip(runs, run_ends)]
    actual_df = timeline.collapse_runs(rows, ["key"], "at", ["state"], slice_length)
    assert (
        values(actual_df, "key", "run_start", "state", "run_end", "run_rows")
        == expected
    )


@pytest.mark.parametrize("slice_length", SLICE_DURATIONS)
def test_next_row(rows, slice_length):
    expected = [
        (key, *row, next_row)
        for key, events in TIMELINES.items()
        for row, next_row in zip(events, [*events[1:], None])
    ]
    actual_df = timeline.with_next(
        rows, ["key"], ["at", "state"], ["at", "state"], slice_length
    )
    assert values(actual_df) == expected


def test_running_totals(rows):
    expected = []
    for key, events in TIMELINES.items():
        totals = list(accumulate(state or 0 for _, state in events))
        expected += [
            (key, *row, total, totals[-1]) for row, total in zip(events, totals)
        ]
    actual_df = timeline.with_running_totals(
        rows,
        ["key"],
        ["at", "state"],
        period_number("at", HOUR),
        ones=F.zeroifnull("state"),
    )
    assert values(actual_df, *rows.columns, "ones_so_far", "ones_in_all") == expected


def test_as_of_join(spark, rows):
    tolerance = timedelta(minutes=3)
    events = [
        (key, minute(offset))
        for key in (*KEYS, "stateless")
        for offset in range(-5, 900)
    ]
    expected = []
    for key, event_ts in events:
        candidates = [
            ts
            for ts, _ in TIMELINES.get(key, [])
            if event_ts - tolerance <= ts <= event_ts
        ]
        expected += [(key, event_ts, max(candidates))] if candidates else []
    events_df = make_df(spark, "key string, time timestamp", events)
    states_df = rows.drop("state").distinct()
    assert (
        values(
            timeline.join_as_of(events_df, states_df, ["key"], "time", "at", tolerance)
        )
        == expected
    )


@pytest.mark.parametrize("slice_length", SLICE_DURATIONS)
def test_balance_extremes(rows, slice_length):
    expected = []
    for key, events in TIMELINES.items():
        deltas = [1 if state == 1 else -1 for _, state in events]
        balances = dict(zip((ts for ts, _ in events), accumulate(deltas)))
        low_ts = min(balances, key=balances.get)
        high_ts = max(balances, key=balances.get)
        expected.append(
            (
                key,
                deltas.count(1),
                deltas.count(-1),
                balances[low_ts],
                low_ts,
                balances[high_ts],
                high_ts,
            )
        )
    is_increment = F.col("state").eqNullSafe(1)
    assert (
        values(
            timeline.balance_extremes(rows, ["key"], "at", is_increment, slice_length)
        )
        == expected
    )


def test_percentiles_use_nearest_rank(spark):
    rng = Random(1)
    groups = {
        size: sorted(rng.choices(range(60), k=size)) for size in (1, 2, 3, 10, 200)
    }
    df = make_df(
        spark, "key int, value int", [(key, v) for key in groups for v in groups[key]]
    )
    actual_df = percentiles(
        df, ["key"], "value", {"p50": 50, "p90": 90}, low=F.col("value") < 9
    )
    assert values(actual_df, "rows", "low", "p50", "p90") == [
        (
            n,
            sum(v < 9 for v in group),
            group[ceil(n / 2) - 1],
            group[ceil(n * 90 / 100) - 1],
        )
        for n, group in groups.items()
    ]


def test_mark_first_flags_one_row_per_key_despite_duplicates(rows):
    duplicated_df = rows.union(rows).repartition(7)
    marked_df = mark_first(duplicated_df, ["key"], ["at", "state"])
    actual = values(marked_df)
    assert [row[:3] for row in actual] == values(duplicated_df)
    assert [row[:3] for row in actual if row[3]] == [
        (key, *TIMELINES[key][0]) for key in KEYS
    ]
