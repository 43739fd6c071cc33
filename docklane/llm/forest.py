"""Near-duplicate candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text an eight-digit label, where each digit is one byte of a different MinHash.
Sorted by label, a tree is a prefix trie in which the texts under a node are contiguous. Long
prefixes match only very similar texts, so the prefix is shortened until the target recall is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklane.llm.texts import GOLDEN_GAMMA, RaggedArray, mix64, find_true_runs, spans
from docklane.storage.scratch import Scratch

LABEL_DIGITS = 8


def compute_tree_labels(hash_sets: RaggedArray, trees: int) -> pa.ListArray:
    """Compute each hash set's label in every tree; the first digit is the most significant byte."""
    is_nonempty = hash_sets.lengths > 0
    keys = (hash_sets.values >> 32).astype(np.uint32)
    starts = hash_sets.bounds[:-1][is_nonempty]
    seeds = mix64(
        np.arange(1, trees * LABEL_DIGITS + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    min_hashes = np.zeros((len(is_nonempty), len(seeds)), np.uint64)
    min_hashes[is_nonempty] = np.transpose(
        [
            np.minimum.reduceat(keys * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
    )
    labels = mix64(min_hashes + seeds).astype(np.uint8).view(np.int64)
    return RaggedArray(
        labels.ravel(), np.arange(len(is_nonempty) + 1) * trees
    ).to_arrow()


def theoretical_recall(similarity: float, depth: int, trees: int) -> float:
    """Return the probability that two texts this similar share a ``depth``-digit prefix in any tree."""
    return 1 - (1 - similarity**depth) ** trees


def matches_by_depth(texts: DataFrame, threshold: float) -> np.ndarray:
    """Count probe pairs by the length of their longest common prefix, from 0 to ``LABEL_DIGITS``.

    Probe pairs are adjacent in the first tree and have a digit match rate of at least ``threshold``.
    Prefix lengths are measured only in the other trees to avoid selection bias from the first.
    """

    def count_probe_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["labels"].flatten().to_numpy().astype(">i8")
            digits = labels.view(np.uint8).reshape(batch.num_rows, -1, LABEL_DIGITS)[
                :, 1:
            ]
            digit_matches = digits[1:] == digits[:-1]
            probe_matches = digit_matches[digit_matches.mean(axis=(1, 2)) >= threshold]
            depths = (
                np.logical_and.accumulate(probe_matches, axis=2).sum(axis=2).max(axis=1)
            )
            pair_counts = np.bincount(depths, minlength=LABEL_DIGITS + 1)
            yield pa.record_batch(
                {"depth": np.arange(LABEL_DIGITS + 1), "pairs": pair_counts}
            )

    first_tree = texts.orderBy(F.col("labels")[0], "node").select("labels")
    batch_counts = first_tree.mapInArrow(
        count_probe_pairs, "depth bigint, pairs bigint"
    )
    counts_by_depth = dict(batch_counts.groupBy("depth").sum("pairs").collect())
    return np.array(
        [counts_by_depth.get(depth, 0) for depth in range(LABEL_DIGITS + 1)]
    )


def select_prefix_depth(
    match_counts: np.ndarray, threshold: float, trees: int, target_recall: float
) -> int:
    """Return the maximum depth at which measured and theoretical recall meet ``target_recall``."""
    for depth in range(LABEL_DIGITS, 0, -1):
        probes_meet_target = (
            match_counts[depth:].sum() >= target_recall * match_counts.sum()
        )
        if (
            probes_meet_target
            and theoretical_recall(threshold, depth, trees) >= target_recall
        ):
            return depth
    return 0


def _link_sorted_leaves(leaves: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Link each sorted leaf to the first with its prefix; mark batch boundaries with self-loops."""
    trees, labels, nodes = (
        leaves[name].to_numpy() for name in ("tree", "label", "node")
    )
    prefixes = labels >> 8 * (LABEL_DIGITS - depth) if depth else np.zeros_like(labels)
    starts, ends = find_true_runs(
        (prefixes[1:] == prefixes[:-1]) & (trees[1:] == trees[:-1])
    )
    member_indices = spans(starts + 1, ends - starts)
    first_indices = np.repeat(starts, ends - starts)
    boundary_indices = [0, len(nodes) - 1]
    for src, dst in (
        (member_indices, first_indices),
        (boundary_indices, boundary_indices),
    ):
        yield pa.record_batch(
            {
                "tree": trees[src],
                "prefix": prefixes[src],
                "src": nodes[src],
                "dst": nodes[dst],
            }
        )


def ties(texts: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect all texts under each trie node at ``depth``.

    ``texts`` must have ``node`` and ``labels`` columns. A trie node with n texts produces n - 1
    edges rather than all pairs. It may span any number of partitions, whose parts are connected
    through their boundary leaves.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in batches:
            yield from _link_sorted_leaves(leaves, depth)

    leaves = texts.select(F.posexplode("labels").alias("tree", "label"), "node")
    edges = leaves.orderBy("tree", "label", "node").mapInArrow(
        generate_edges, "tree int, prefix bigint, src bigint, dst bigint"
    )
    is_self_loop = F.col("src") == F.col("dst")
    boundary_key = F.when(is_self_loop, F.struct("tree", "prefix")).alias("outer_node")
    edges = scratch.keep(edges.select("src", "dst", boundary_key))
    min_src = F.min("src").over(Window.partitionBy("outer_node"))
    cross_batch_edges = edges.filter(is_self_loop).select("src", min_src.alias("dst"))
    return edges.select("src", "dst").union(cross_batch_edges).filter(~is_self_loop)
