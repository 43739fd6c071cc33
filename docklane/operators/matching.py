"""Greedy nearest-first matching of supply and demand stops on a progressively coarser spatial grid.

Processing all pairs in distance order is equivalent to repeatedly matching mutual nearest
neighbours. Each task handles one grid cell and emits only the transfers that no stop outside the
cell could affect. Remaining stops are retried in larger cells with shifted boundaries, so cell size
affects how the work is partitioned but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.geo import to_cartesian
from docklane.operators.rows import union_all, with_group_aggregates
from docklane.session import shuffle_partition_count
from docklane.storage.scratch import materialize, materialize_with_metrics

INITIAL_CELL_SIZE_M = 4_000.0

_CELL_GROWTH_FACTOR = 3
_DISTANCE_BATCH_SIZE = 1 << 20
_AXES = ("x", "y", "z")


def _find_nearest(
    points: np.ndarray, query_indices: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest target for each query point, taking the first on ties."""
    batches = np.array_split(
        query_indices,
        len(query_indices) * len(target_indices) // _DISTANCE_BATCH_SIZE + 1,
    )
    squared_distances = (
        ((points[batch, None] - points[target_indices]) ** 2).sum(axis=2)
        for batch in batches
    )
    return target_indices[
        np.concatenate([batch.argmin(axis=1) for batch in squared_distances])
    ]


def _match_mutual_nearest(
    points: np.ndarray, boundary_dist: np.ndarray, surplus: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of (giver, taker, amount) rows, updating ``surplus`` in place.

    Two stops match if they are mutual nearest neighbours and are closer to each other than either
    is to the cell boundary.
    """
    nearest = np.arange(len(points))
    while (surplus > 0).any() and (surplus < 0).any():
        givers = np.flatnonzero(surplus > 0)
        takers = np.flatnonzero(surplus < 0)
        for indices, candidates in ((givers, takers), (takers, givers)):
            stale_indices = indices[
                np.sign(surplus[nearest[indices]]) != -np.sign(surplus[indices])
            ]
            nearest[stale_indices] = _find_nearest(points, stale_indices, candidates)
        takers = nearest[givers]
        distances = np.linalg.norm(points[givers] - points[takers], axis=1)
        is_match = (nearest[takers] == givers) & (
            distances < np.minimum(boundary_dist[givers], boundary_dist[takers])
        )
        if not is_match.any():
            return
        givers = givers[is_match]
        takers = takers[is_match]
        amounts = np.minimum(surplus[givers], -surplus[takers])
        surplus[givers] -= amounts
        surplus[takers] += amounts
        yield np.column_stack([givers, takers, amounts])


def _match_cell(cell: pa.Table) -> pa.Table:
    """Match the stops in one cell and return its transfers and remaining unbalanced stops.

    A transfer is the giver's row with ``taker`` set and the transferred amount in ``surplus``.
    """
    cell = cell.sort_by("stop")
    points = np.column_stack([cell[axis] for axis in _AXES])
    surplus = cell["surplus"].to_numpy().copy()
    transfers = _match_mutual_nearest(points, cell["room"].to_numpy(), surplus)
    givers, takers, amounts = np.vstack([np.empty((0, 3), np.int64), *transfers]).T
    unbalanced = np.flatnonzero(surplus)
    taker_indices = pa.concat_arrays(
        [pa.array(takers), pa.nulls(len(unbalanced), pa.int64())]
    )
    return (
        cell.drop_columns([*_AXES, "room", "cell", "surplus"])
        .take(np.concatenate([givers, unbalanced]))
        .append_column(
            "surplus", pa.array(np.concatenate([amounts, surplus[unbalanced]]))
        )
        .append_column("taker", cell["stop"].take(taker_indices))
    )


def _assign_cells(
    stops: DataFrame, keys: Sequence[str], cell_size_m: float, shift: float
) -> DataFrame:
    """Add each stop's grid ``cell`` and its distance to the cell boundary (``room``).

    Groups that no longer have both supply and demand are dropped.
    """
    coords = to_cartesian(F.col("stop.lat"), F.col("stop.lon"))
    has_supply_and_demand = (F.max("surplus") > 0) & (F.min("surplus") < 0)
    centre = F.struct(
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _AXES)
    )
    centre_agg = F.when(has_supply_and_demand, centre).alias("middle")
    active_stops = with_group_aggregates(
        stops.withColumns(coords), keys, centre_agg
    ).filter(F.isnotnull("middle"))
    grid_coords = [
        (F.col(axis) - F.col("middle")[axis]) / cell_size_m + shift for axis in _AXES
    ]
    cell = F.array(*map(F.round, grid_coords))
    boundary_dist = F.least(
        *((0.5 - F.abs(coord - F.round(coord))) * cell_size_m for coord in grid_coords)
    )
    return active_stops.withColumns({"cell": cell, "room": boundary_dist}).drop(
        "middle"
    )


def match_nearest_first(
    stops: DataFrame,
    keys: Sequence[str],
    initial_cell_size_m: float = INITIAL_CELL_SIZE_M,
) -> DataFrame:
    """Return the ``amount`` each ``giver`` transfers to each ``taker``, per group of ``keys``.

    ``stops`` must have the key columns, a ``stop`` struct with ``lat`` and ``lon``, and an integer
    ``surplus`` that is negative for takers. Pairs are processed by distance, with ties broken by
    ``stop``. Each transfers as much as possible until the group's supply or demand is exhausted.
    Stops without valid coordinates are excluded.
    """
    is_eligible = "surplus != 0 and abs(stop.lat + stop.lon) < double('infinity')"
    stops = stops.filter(is_eligible).select(
        *keys, "stop", F.col("surplus").cast("bigint")
    )
    stops, transfers = materialize(stops, "stops"), []
    schema = stops.withColumn("taker", F.col("stop")).schema
    for level in count():
        cells = _assign_cells(
            stops,
            keys,
            initial_cell_size_m * _CELL_GROWTH_FACTOR**level,
            shift=level % 2 / 8,
        )
        matched, metrics = materialize_with_metrics(
            cells.repartition(
                shuffle_partition_count(stops.sparkSession), *keys, "cell"
            )
            .groupBy(*keys, "cell")
            .applyInArrow(_match_cell, schema),
            "trades",
            rows_left=F.count("*"),
        )
        transfers.append(matched.filter(F.isnotnull("taker")))
        stops = matched.filter(F.isnull("taker")).drop("taker")
        if not metrics["rows_left"]:
            return union_all(transfers).withColumnsRenamed(
                {"stop": "giver", "surplus": "amount"}
            )
