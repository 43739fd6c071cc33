"""Exact geospatial radius searches without a cross join.

Points are indexed in a grid of cubic cells, and each query checks only the cells within its radius.
Dense cells are subdivided instead of scanned, and subcells are pruned when they cannot improve on
the query's best distance so far.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.geo import distance_m, to_cartesian
from docklane.operators.graph import with_component
from docklane.operators.rows import (
    first_per_key,
    aggregate_for_skew_join,
    union_all,
    with_group_aggregates,
)
from docklane.storage.scratch import materialize, materialize_with_metrics

CELL_CAPACITY = 32

_AXES = ("x", "y", "z")
_CELL = ["cell_x", "cell_y", "cell_z"]

# Well above coordinate rounding error and well below any real-world distance.
_TOLERANCE_M = 1e-6


def _with_cartesian_coords(positions: DataFrame) -> DataFrame:
    return positions.withColumns(to_cartesian(F.col("lat"), F.col("lon")))


def _assign_cells(points: DataFrame, cell_size_m: float) -> DataFrame:
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / cell_size_m) for axis in _AXES}
    )


def _prune_by_bound(queries: DataFrame, cell_size_m: float) -> DataFrame:
    """Keep rows where the minimum distance from query point to cell is within ``bound``."""
    centre_offsets = (
        F.abs(F.col(axis) - (F.col(f"cell_{axis}") + 0.5) * cell_size_m)
        for axis in _AXES
    )
    min_distance = F.sqrt(
        sum(
            F.greatest(offset - cell_size_m / 2, F.lit(0.0)) ** 2
            for offset in centre_offsets
        )
    )
    return queries.filter(min_distance <= F.col("bound") + _TOLERANCE_M)


def _explode_nearby_cells(
    points: DataFrame, radius_m: float, cell_size_m: float
) -> DataFrame:
    """Explode each point into one row per grid cell within ``radius_m`` of it."""
    padded_radius_m = radius_m + _TOLERANCE_M
    for axis in _AXES:
        low, high = (
            F.floor((F.col(axis) + offset) / cell_size_m)
            for offset in (-padded_radius_m, padded_radius_m)
        )
        points = points.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high)))
    return _prune_by_bound(
        points.withColumn("bound", F.lit(float(radius_m))), cell_size_m
    )


def _subdivide_cells(queries: DataFrame, cell_size_m: float) -> DataFrame:
    for cell_col in _CELL:
        child_indices = F.array(F.col(cell_col) * 2, F.col(cell_col) * 2 + 1)
        queries = queries.withColumn(cell_col, F.explode(child_indices))
    return _prune_by_bound(queries, cell_size_m)


def _find_candidate_pairs(
    queries: DataFrame,
    query_keys: Sequence[str],
    targets: DataFrame,
    cell_size_m: float,
    good_enough_m: float = 0.0,
) -> DataFrame:
    """Return candidate (query, ``target``) pairs with their ``distance_m``.

    Each query's candidates include either its nearest target or one closer than ``good_enough_m``.
    """
    targets = _with_cartesian_coords(targets).select(
        *_AXES, F.struct(*targets.columns).alias("target")
    )
    target = F.col("target")
    distance = distance_m(F.col("lat"), F.col("lon"), target["lat"], target["lon"])
    candidates = []
    while True:
        targets = _assign_cells(targets.select(*_AXES, "target"), cell_size_m)
        should_subdivide = (F.count("*") > CELL_CAPACITY) & F.lit(
            cell_size_m > _TOLERANCE_M
        )
        targets, metrics = materialize_with_metrics(
            with_group_aggregates(targets, _CELL, should_subdivide.alias("crowded")),
            "grid",
            crowded=F.count_if("crowded"),
        )
        candidates.append(
            queries.join(targets.filter("not crowded").select(*_CELL, "target"), _CELL)
        )
        if not metrics["crowded"]:
            return union_all(candidates).withColumn("distance_m", distance)

        targets = targets.filter("crowded")
        representatives = aggregate_for_skew_join(
            targets, _CELL, F.min("target").alias("target")
        )
        best_distance = F.min(distance).over(Window.partitionBy(*query_keys))
        bounded_queries = queries.join(representatives, _CELL).withColumn(
            "bound", F.least("bound", best_distance)
        )
        candidates.append(materialize(bounded_queries, "searches"))
        cell_size_m /= 2
        queries = _subdivide_cells(
            candidates[-1].filter(F.col("bound") >= good_enough_m).drop("target"),
            cell_size_m,
        )


def join_nearest_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    tie_order: Sequence[Column | str],
) -> DataFrame:
    """Left join each point to its nearest target, adding its attributes and ``distance_m``.

    Both inputs must have ``lat`` and ``lon``. The added columns are null if no target is within the
    radius. Both sides are deduplicated by position for the search.
    """
    position_cols = ["lat", "lon"]
    attribute_cols = [name for name in targets.columns if name not in position_cols]
    cell_size_m = 2.0 * radius_m
    queries = _explode_nearby_cells(
        _with_cartesian_coords(points.select(*position_cols).distinct()),
        radius_m,
        cell_size_m,
    )
    candidates = (
        _find_candidate_pairs(
            queries,
            position_cols,
            first_per_key(targets, position_cols, tie_order),
            cell_size_m,
        )
        .filter(F.col("distance_m") <= radius_m)
        .select(
            *position_cols, *(f"target.{name}" for name in attribute_cols), "distance_m"
        )
    )
    return points.join(
        first_per_key(candidates, position_cols, ["distance_m", *tie_order]),
        position_cols,
        "left",
    )


def with_cluster(points: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``cluster`` label using single-linkage clustering with a ``radius_m`` threshold.

    Cells are sized so that all points in a cell are within the radius of each other. Connected
    components therefore runs on cells rather than points, and one close pair links two cells.
    """
    cell_size_m = (radius_m - _TOLERANCE_M) / math.sqrt(3)
    cell_id = F.concat_ws(":", *_CELL)
    indexed_points = (
        _assign_cells(_with_cartesian_coords(points), cell_size_m)
        .withColumn("home", cell_id)
        .drop(*_AXES, *_CELL)
    )
    positions = indexed_points.select("lat", "lon", "home").distinct()
    queries = (
        _explode_nearby_cells(_with_cartesian_coords(positions), radius_m, cell_size_m)
        .withColumn("neighbour", cell_id)
        .filter("home < neighbour")
    )
    edges = (
        _find_candidate_pairs(
            queries,
            ["lat", "lon", "neighbour"],
            positions,
            cell_size_m,
            good_enough_m=radius_m,
        )
        .filter(F.col("distance_m") <= radius_m)
        .select(F.col("home").alias("src"), F.col("neighbour").alias("dst"))
    )
    clustered_points = with_component(indexed_points, "home", edges)
    return clustered_points.withColumnRenamed("component", "cluster").drop("home")
