"""Community detection on weighted graphs using parallel Louvain modularity optimization.

Simultaneous node moves can cancel out each other's gain. Each iteration therefore scores nested
subsets of the candidate moves, down to the single best move, using only the edges between
candidates, and applies the best subset. Node-to-community weights are then updated incrementally
from the moved nodes' edges. Sampling is hash-based and all sums are integers, so the result is
deterministic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.operators.graph import with_component
from docklane.operators.rows import stack_rows, union_all
from docklane.storage.scratch import Scratch, materialize

# Each move set samples this fraction of the previous one; the last contains only the best move.
_MOVE_SET_DECAY = 0.7
_MAX_MOVE_SET_INDEX = 64
_RANDOM_RANGE = 1 << 30


def _widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so that multiplying two of them cannot overflow."""
    return value.cast("decimal(18, 0)")


def _endpoint_communities(assignments: DataFrame, endpoint: str) -> DataFrame:
    return assignments.select(
        F.col("node").alias(endpoint), F.col("community").alias(f"{endpoint}_community")
    )


def _join_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    return edges.join(_endpoint_communities(assignments, "src"), "src").join(
        _endpoint_communities(assignments, "dst"), "dst"
    )


def _community_deltas(
    moves: DataFrame, id_cols: list[str], value_col: str
) -> DataFrame:
    """Emit two deltas per move: ``-value_col`` for its old community, ``+value_col`` for the new."""
    removal = {"target": F.col("community"), value_col: -F.col(value_col)}
    return stack_rows(
        moves,
        id_cols,
        removal,
        {"target": F.col("target"), value_col: F.col(value_col)},
    )


def modularity_gain_per_set(
    edges: DataFrame, moves: DataFrame, total_degree: int
) -> DataFrame:
    """Return the combined modularity ``gain`` per ``set_no``, scaled by ``total_degree`` squared.

    Each move belongs to sets 0 through its ``last_set``. Individual gains are corrected for edges
    between the moving nodes and for their combined effect on community volumes.
    """

    def explode_sets(df: DataFrame, last_set: Column) -> DataFrame:
        return df.withColumn("set_no", F.explode(F.sequence(F.lit(0), last_set)))

    def endpoint_moves(endpoint: str) -> DataFrame:
        move = F.struct("community", "target", "last_set").alias(f"of_{endpoint}")
        return moves.select(F.col("node").alias(endpoint), move)

    def matches(src_field: str, dst_field: str) -> Column:
        return (F.col(f"of_src.{src_field}") == F.col(f"of_dst.{dst_field}")).cast(
            "int"
        )

    set_members = explode_sets(moves, F.col("last_set"))
    degree = _widen_integer(F.col("degree"))
    volume_delta = _widen_integer(F.sum("degree"))
    node_gains = set_members.select(
        "set_no", (2 * (F.col("gain") + degree * degree)).alias("gain")
    )
    grouped_deltas = _community_deltas(set_members, ["set_no"], "degree").groupBy(
        "set_no", "target"
    )
    direct_matches = matches("target", "target") + matches("community", "community")
    cross_matches = matches("target", "community") + matches("community", "target")
    candidate_edges = edges.join(endpoint_moves("src"), "src").join(
        endpoint_moves("dst"), "dst"
    )
    edge_corrections = explode_sets(
        candidate_edges, F.least("of_src.last_set", "of_dst.last_set")
    ).select(
        "set_no",
        (
            _widen_integer(F.col("weight") * (direct_matches - cross_matches))
            * total_degree
        ).alias("gain"),
    )
    gain_terms = union_all(
        [
            node_gains,
            edge_corrections,
            grouped_deltas.agg((-volume_delta * volume_delta).alias("gain")),
        ]
    )
    return gain_terms.groupBy("set_no").agg(F.sum("gain").alias("gain"))


class _ModularityOptimizer:
    """Optimizes community assignments: rows of ``node``, weighted ``degree`` and ``community``."""

    def __init__(self, scratch: Scratch, total_degree: int, tolerance: float):
        self._scratch = scratch
        self._total = total_degree
        self._restless_share = tolerance

    def settle(self, edges: DataFrame, assignments: DataFrame) -> DataFrame:
        """Apply local moves until the fraction of nodes with a positive gain is within tolerance.

        Returns the same ``assignments`` object if no node moved.
        """
        community_weights = edges.join(
            _endpoint_communities(assignments, "dst"), "dst"
        ).withColumnRenamed("dst_community", "target")
        can_improve = F.col("gain") > 0
        for iteration in count():
            community_weights = community_weights.groupBy("src", "target").agg(
                F.sum("weight").alias("weight")
            )
            community_weights = self._scratch.keep(
                community_weights.filter("weight > 0")
            )
            nodes, metrics = self._scratch.keep_measured(
                self._appraise(community_weights, assignments),
                share=F.count_if(can_improve) / F.greatest(F.count("*"), F.lit(1)),
                best=F.max(F.when(can_improve, F.struct("gain", "node")))["node"],
            )
            if metrics["share"] <= self._restless_share:
                return assignments

            uniform_hash = (
                F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(_RANDOM_RANGE)) + 1
            ) / _RANDOM_RANGE
            sampled_last_set = F.floor(F.log(_MOVE_SET_DECAY, uniform_hash))
            last_set = F.when(
                F.col("node") == metrics["best"], _MAX_MOVE_SET_INDEX
            ).otherwise(sampled_last_set)
            candidates = nodes.filter(can_improve).withColumn("last_set", last_set)
            gains = modularity_gain_per_set(edges, candidates, self._total).select(
                "gain", "set_no"
            )
            should_move = can_improve & (last_set >= max(gains.collect()).set_no)

            affected_edges = edges.join(
                nodes.filter(should_move).withColumnRenamed("node", "dst"), "dst"
            )
            community_weights = community_weights.unionByName(
                _community_deltas(affected_edges, ["src"], "weight")
            )
            new_community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            assignments = nodes.withColumn("community", new_community)

    def merge(self, edges: DataFrame, assignments: DataFrame) -> DataFrame:
        """Merge communities by applying local moves to the aggregated community graph.

        Returns the same ``assignments`` object if no communities merged.
        """
        community_edges = self._scratch.keep(
            _join_communities(edges, assignments)
            .filter("src_community != dst_community")
            .groupBy(
                F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
            )
            .agg(F.sum("weight").alias("weight"))
        )
        singletons = (
            assignments.groupBy("community")
            .agg(F.sum("degree").alias("degree"))
            .withColumn("node", F.col("community"))
        )
        merged = self.settle(community_edges, singletons)
        if merged is singletons:
            return assignments
        members = assignments.select("node", "degree", F.col("community").alias("old"))
        reassigned = members.join(
            merged.select(F.col("node").alias("old"), "community"), "old"
        )
        return self._scratch.keep(reassigned.drop("old"))

    def _appraise(
        self, community_weights: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        """Add each node's best ``target`` community and the ``gain`` if only that node moves."""
        assignments = assignments.select("node", "degree", "community")
        volumes = assignments.groupBy(F.col("community").alias("target")).agg(
            _widen_integer(F.sum("degree")).alias("volume")
        )
        baseline = assignments.withColumns(
            {"target": F.col("community"), "weight": F.lit(0)}
        )
        candidates = assignments.join(
            community_weights.withColumnRenamed("src", "node"), "node"
        ).unionByName(baseline)

        # Score: actual minus expected edge weight into a community, scaled by the total degree.
        is_current = F.col("target") == F.col("community")
        volume_without_node = F.col("volume") - F.when(
            is_current, F.col("degree")
        ).otherwise(0)
        score = (
            _widen_integer(F.col("weight")) * self._total
            - F.col("degree") * volume_without_node
        )
        best_move = F.max(F.when(~is_current, F.struct(score.alias("fit"), "target")))
        return (
            candidates.join(volumes, "target")
            .groupBy(*assignments.columns)
            .agg(F.max(F.when(is_current, score)).alias("fit"), best_move.alias("best"))
            .select(
                *assignments.columns,
                "best.target",
                F.expr("best.fit - fit").alias("gain"),
            )
        )


def find_communities(
    edges: DataFrame, initial_assignments: DataFrame, tolerance: float = 0.04
) -> DataFrame:
    """Optimize ``initial_assignments`` (``node``, ``community``) over edges with a ``weight``.

    Direction and self-loops are ignored. Modularity never decreases, every resulting community is
    connected, and the fraction of nodes that could still improve it by moving individually is at
    most ``tolerance``.
    """
    forward = {"src": F.col("src"), "dst": F.col("dst")}
    reverse = {"src": F.col("dst"), "dst": F.col("src")}
    symmetric_edges = stack_rows(
        edges.filter("src != dst"), ["weight"], forward, reverse
    )
    with Scratch(edges.sparkSession, "communities") as scratch:
        undirected_edges, metrics = scratch.keep_measured(
            symmetric_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            total=F.sum("weight"),
        )
        degrees = undirected_edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        assignments = scratch.keep(
            initial_assignments.join(degrees, "node", "left").fillna({"degree": 0})
        )
        optimizer = _ModularityOptimizer(scratch, metrics["total"] or 0, tolerance)

        while (
            merged := optimizer.merge(undirected_edges, assignments)
        ) is not assignments:
            assignments = merged
        assignments = optimizer.settle(undirected_edges, assignments)
        while True:
            internal_edges = _join_communities(undirected_edges, assignments).filter(
                "src_community = dst_community"
            )
            components = with_component(
                assignments.select("node", "degree"), "node", internal_edges
            )
            components = components.withColumnRenamed("component", "community")
            assignments = optimizer.settle(undirected_edges, components)
            if assignments is components:
                return materialize(
                    assignments.select("node", "community"), "communities"
                )
