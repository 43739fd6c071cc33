"""Graph algorithms over an edge DataFrame with ``src`` and ``dst`` columns.

Each algorithm iterates joins and partial aggregations. State is checkpointed to shared storage
after every pass to truncate the lineage, and the same write collects the convergence metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.operators.rows import stack_rows, union_all
from docklane.storage.scratch import Scratch, materialize

_RANK_STEPS_PER_PASS = 8
_PATH_STEPS_PER_PASS = 5


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return stack_rows(
        edges, [], {"node": F.col("src")}, {"node": F.col("dst")}
    ).distinct()


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    parents = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    large_star_edges = edges.join(parents, "low", "left").select(
        "high",
        F.coalesce("parent", "low").alias("low"),
        F.isnotnull("parent").alias("moved"),
    )
    min_neighbors = large_star_edges.groupBy("high").agg(F.min("low").alias("least"))
    needs_rewiring = F.col("low") != F.col("least")
    return (
        large_star_edges.join(min_neighbors, "high")
        .groupBy(
            F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.max(F.col("moved") | needs_rewiring).alias("moved"))
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum node id in the weakly connected component of ``node_col``.

    Edges are rewired until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). A long chain takes a logarithmic number of passes, and the
    number of edges never grows.
    """
    oriented_edges = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    with Scratch(edges.sparkSession, "components") as scratch:
        oriented_edges, metrics = scratch.keep_measured(
            oriented_edges, moved=F.count("*")
        )
        while metrics["moved"]:
            oriented_edges, metrics = scratch.keep_measured(
                _contract(oriented_edges), moved=F.count_if("moved")
            )
        components = oriented_edges.select(
            F.col("high").alias(node_col), F.col("low").alias("component")
        )
        components = materialize(components, "components")
    return df.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _self_loops(edges: DataFrame) -> DataFrame:
    """Return a self-loop per node, which carries its state forward without a second join."""
    return get_nodes(edges).select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    )


def _join_source_state(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Join edges to their source's state, which the previous step left partitioned by node."""
    return edges.join(
        state.withColumnRenamed("node", "src").hint("shuffle_hash"), "src"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with a ``weight``.

    Teleportation is uniform, including from dangling nodes, so scores are proportional to the
    solution of ``visits = 1 + damping * inflow(visits)``. The maximum absolute change in visits
    during a step bounds each node's *relative* distance from its converged value. The stopping
    criterion uses this to keep the relative error of every score within ``tolerance``.
    """
    with Scratch(edges.sparkSession, "page-rank") as scratch:
        outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
        transitions = edges.join(outflow, "src").select(
            "src", "dst", (damping * F.col("weight") / F.col("outflow")).alias("share")
        )
        transitions = scratch.keep(
            transitions.unionByName(_self_loops(edges), allowMissingColumns=True)
        )
        is_added_loop = F.isnull("share")
        state = transitions.filter(is_added_loop).select(
            F.col("src").alias("node"), F.lit(1 / (1 - damping)).alias("visits")
        )
        while True:
            for _ in range(_RANK_STEPS_PER_PASS):
                inflow = F.sum(F.coalesce("share", F.lit(0.0)) * F.col("visits"))
                state = (
                    _join_source_state(transitions, state)
                    .groupBy(F.col("dst").alias("node"))
                    .agg(
                        (1 + inflow).alias("visits"),
                        F.max(F.when(is_added_loop, F.col("visits"))).alias("before"),
                    )
                )
            state, metrics = scratch.keep_measured(
                state,
                change=F.max(F.abs(F.col("visits") - F.col("before"))),
                total=F.sum("visits"),
            )
            if (metrics["change"] or 0) <= tolerance / (2 + tolerance):
                score = F.col("visits") / F.lit(metrics["total"])
                return materialize(
                    state.select("node", score.alias("score")), "page-rank"
                )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from ``sources`` to each reachable ``node``, with its hop count.

    Edges must have a positive ``cost``. Ties go to the path with the fewest hops (``legs``).
    Step n extends only the frontier: the paths improved by step n - 1, which have n - 1 hops.
    The search ends when the frontier is empty.
    """
    with Scratch(edges.sparkSession, "shortest-paths") as scratch:
        source_loops = sources.select(
            F.col("node").alias("src"), F.col("node").alias("dst")
        )
        self_loops = _self_loops(edges.select("src", "dst").unionByName(source_loops))
        weighted_edges = edges.select(
            "src", "dst", F.col("cost").alias("toll"), F.lit(1).alias("leg")
        )
        transitions = scratch.keep(
            union_all([weighted_edges, self_loops]).fillna({"toll": 0, "leg": 0})
        )
        state = sources.withColumns({"cost": F.lit(0).cast("bigint"), "legs": F.lit(0)})
        extended_path = F.struct(
            (F.col("cost") + F.col("toll")).alias("cost"),
            (F.col("legs") + F.col("leg")).alias("legs"),
        )
        steps = 0
        while True:
            for _ in range(_PATH_STEPS_PER_PASS):
                state = (
                    _join_source_state(transitions, state)
                    .filter((F.col("leg") == 0) | (F.col("legs") == steps))
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.min(extended_path).alias("best"))
                    .select("node", "best.*")
                )
                steps += 1
            state, metrics = scratch.keep_measured(state, longest=F.max("legs"))
            if metrics["longest"] != steps:
                return materialize(state, "shortest-paths")
