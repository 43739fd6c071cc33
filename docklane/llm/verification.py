"""Count exact Jaccard matches within candidate groups without materialising pairs as rows.

Each group is split into blocks of bounded size. A tile (a pair of blocks, or a block paired with
itself) is compared by matrix multiplication in one task and returns one row per matched text. Large
groups are first pruned with two exact rules, so that neither boilerplate nor a large number of
near-duplicates makes the tile count grow quadratically:

- Prefix filtering: matching texts share one of their rarest shingles, so a group splits into the
  components connected by those shingles. Boilerplate is not rare, so it adds no edges.
- Jaccard distance satisfies the triangle inequality, so the texts within half the allowed distance
  of a component's consensus (its core) all match each other and need no comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.numbers import sum_where
from docklane.llm.components import components, find_component_roots
from docklane.llm.texts import RaggedArray
from docklane.operators.rows import (
    aggregate_for_skew_join,
    union_all,
    with_group_aggregates,
)
from docklane.session import shuffle_partition_count
from docklane.storage.scratch import Scratch

_BLOCK_SHINGLES = 1 << 19
_MATRIX_COLUMNS = 1 << 12


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = sets.owners[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[1:] | is_repeat[:-1]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    width = columns[-1] + 1 if len(columns) else 0

    sizes = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, width, _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sets.lengths), min(width - offset, _MATRIX_COLUMNS)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched text in a tile with its component root and its matches' total weight."""
    nodes, weights, blocks = (
        tile[name].to_numpy() for name in ("node", "weight", "block")
    )
    sets = RaggedArray.from_arrow(tile["shingles"].combine_chunks())
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    intersection_sizes = _intersection_sizes(sets, left, right)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    union_sizes = sets.lengths[left, None] + sets.lengths[right] - intersection_sizes
    adjacency[np.ix_(left, right)] = intersection_sizes / union_sizes >= threshold
    roots = nodes[find_component_roots(*adjacency.nonzero(), len(nodes))]
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    columns = {"node": nodes, "anchor": roots, "links": adjacency @ weights}
    return pa.table(columns).filter(adjacency.any(axis=1))


def with_candidate_groups(
    texts: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label texts connected by ``edges`` with ``hood``, ``hood_size`` and ``hood_shingles``."""
    members = texts.join(components(edges, scratch), "node").withColumnRenamed(
        "component", "hood"
    )
    size_aggs = F.count("*").alias("hood_size"), F.sum("size").alias("hood_shingles")
    return scratch.keep(with_group_aggregates(members, ["hood"], *size_aggs))


def _explode_shingles(members: DataFrame) -> DataFrame:
    return members.withColumn("shingle", F.explode("shingles")).drop("shingles")


def _split_by_rare_shingles(
    large_groups: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Regroup the members of large candidate groups by shared rare shingles (prefix filtering).

    The rarest shingle that two matching texts share must be followed by enough others to reach the
    threshold, so it is in the first ``1 - threshold`` of each text's shingles, ordered by rarity.
    """
    shingle_counts = with_group_aggregates(
        _explode_shingles(large_groups),
        ["hood", "shingle"],
        F.count("*").alias("holders"),
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
        - 1
    )
    rare_shingles = scratch.keep(
        shingle_counts.withColumn(
            "reach", (F.col("size") - rarity_rank) / F.col("size")
        )
        .filter((F.col("reach") >= threshold) & (F.col("holders") > 1))
        .select("hood", "shingle", F.col("node").alias("src"))
    )
    edges = with_group_aggregates(
        rare_shingles, ["hood", "shingle"], F.min("src").alias("dst")
    )
    return with_candidate_groups(
        large_groups.select("node", "weight", "size", "shingles"), edges, scratch
    )


def _with_core_flag(large_groups: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_core``, which flags texts close to their group's consensus (its majority shingles).

    The consensus has fewer than twice as many shingles as an average member.
    """
    shingle_counts = (
        _explode_shingles(large_groups).groupBy("hood", "hood_size", "shingle").count()
    )
    consensus = aggregate_for_skew_join(
        shingle_counts.filter("2 * count > hood_size"),
        ["hood"],
        F.collect_list("shingle").alias("usual"),
    )
    overlap = F.size(F.array_intersect("shingles", "usual"))
    is_close = (
        overlap / (F.col("size") + F.size("usual") - overlap) >= (1 + threshold) / 2
    )
    is_core = (F.isnotnull("usual") & is_close).alias("is_core")
    return large_groups.join(consensus, "hood", "left").select(
        *large_groups.columns, is_core
    )


def _with_block_counts(large_groups: DataFrame, block_rows: int) -> DataFrame:
    """Add each group's core and non-core block counts, plus its core's anchor and total weight."""

    def count_blocks(condition: Column) -> Column:
        num_shingles = sum_where(condition, F.size("shingles"))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / block_rows, num_shingles / _BLOCK_SHINGLES
            )
        )

    is_core = F.col("is_core")
    return with_group_aggregates(
        large_groups,
        ["hood"],
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.min(F.when(is_core, F.col("node"))).alias("anchor"),
        sum_where(is_core, F.col("weight")).alias("core_weight"),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block.

    Core blocks are numbered last and are never paired with each other.
    """
    is_core = F.col("is_core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_core, outer_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    num_tiles = F.when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    return (
        members.filter(outer_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("hood", "low", "high", "block", "node", "weight", "shingles")
    )


def verified_links(
    members: DataFrame, threshold: float, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return ``node``, ``anchor`` and ``links`` for texts with matches in their candidate group.

    ``members`` comes from ``with_candidate_groups`` and has ``node``, ``weight``, distinct
    ``shingles`` and their count, ``size``. A node's ``links`` sum to the total weight of its
    matches. The node-to-anchor edges form the same connected components as the matches do.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    is_large_group = F.col("hood_size") > block_rows
    subgroups = _split_by_rare_shingles(
        members.filter(is_large_group), threshold, scratch
    )
    large_groups = _with_block_counts(
        scratch.keep(_with_core_flag(subgroups.filter(is_large_group), threshold)),
        block_rows,
    )
    core_links = large_groups.filter("is_core").select(
        "node", "anchor", (F.col("core_weight") - F.col("weight")).alias("links")
    )
    small_groups = (
        members.unionByName(subgroups)
        .filter(~is_large_group)
        .withColumns(
            {
                "is_core": F.lit(False),
                "outer_blocks": F.ceil(F.col("hood_shingles") / _BLOCK_SHINGLES),
                "core_blocks": F.lit(0),
            }
        )
    )
    tile_keys = ["hood", "low", "high"]
    num_partitions = shuffle_partition_count(members.sparkSession)
    tiles = _replicate_to_tiles(union_all([large_groups, small_groups])).repartition(
        num_partitions, *tile_keys
    )
    return (
        tiles.groupBy(*tile_keys)
        .applyInArrow(verify_tile, core_links.schema)
        .union(core_links)
    )
