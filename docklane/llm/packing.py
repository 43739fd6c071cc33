"""Bulk-synchronous best-fit bin packing of token pieces into sequences.

Each round operates on the unplaced pieces and the gaps (remaining capacity of open sequences):

1. Open new sequences, up to a lower bound on the number the unplaced pieces require.
2. Range-sort pieces and gaps together by descending size. A running sum (+1 per gap, -1 per piece)
   assigns each row a level, as in bracket matching. A piece shares its level with the smallest gap
   that fits it, and pieces competing for the same gap get the next smallest gaps by rank.
3. Assign levels round-robin to groups (the ``lane`` column) and pack each group in one task. A
   partly filled gap remains available, so a sequence can receive multiple pieces per round.
4. Materialize placed pieces, unplaced pieces and gaps. The next round regroups the last two.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.llm.ranges import with_exclusive_prefix_sum
from docklane.llm.tokens import token_pieces
from docklane.operators.rows import union_all
from docklane.session import shuffle_partition_count
from docklane.storage.scratch import Scratch, materialize

_ROWS_PER_GROUP = 1 << 14
_BUCKETS_PER_TASK = 4
_SEQUENCES_PER_TASK = 1 << 22


class _GapIndex:
    """Index of one group's gaps by size, for best-fit lookups."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._of_size: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, gap_row: int) -> None:
        if not self._of_size[size]:
            insort(self._sizes, size)
        self._of_size[size].append(gap_row)

    def take_successor(self, size: int) -> int | None:
        """Remove and return the smallest gap of at least ``size``, or None if none fits."""
        position = bisect_left(self._sizes, size)
        if position == len(self._sizes):
            return None
        best_fit_gaps = self._of_size[self._sizes[position]]
        if len(best_fit_gaps) == 1:
            del self._sizes[position]
        return best_fit_gaps.pop()


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group with best-fit decreasing, breaking ties by level, and update its gaps."""
    group = group.sort_by(
        [("size", "descending"), ("is_gap", "descending"), ("level", "descending")]
    )
    sizes = group["size"].to_pylist()
    sequence_ids = group["sequence_id"].to_pylist()
    offsets, gaps = [None] * len(sizes), _GapIndex()
    for row, is_gap in enumerate(group["is_gap"].to_pylist()):
        if is_gap:
            gaps.add(sizes[row], row)
        elif (gap_row := gaps.take_successor(sizes[row])) is not None:
            sequence_ids[row], offsets[row] = (
                sequence_ids[gap_row],
                capacity - sizes[gap_row],
            )
            sizes[gap_row] -= sizes[row]
            gaps.add(sizes[gap_row], gap_row)
    updated_values = {"size": sizes, "sequence_id": sequence_ids, "offset": offsets}
    columns = {
        name: pa.array(values, pa.int64()) for name, values in updated_values.items()
    }
    return pa.table({"piece": group["piece"], "is_gap": group["is_gap"], **columns})


def _size_histogram(state_df: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces (row 0) and gaps (row 1) by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    for is_gap, size, count in state_df.groupBy("is_gap", valid_size).count().collect():
        if size is None:
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
        counts[int(is_gap), size] = count
    return counts


def min_additional_sequences(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of additional sequences required.

    For every size, the pieces at least that large must fit in the gaps at least that large, both
    by total tokens and by piece count.
    """
    capacity = histogram.shape[1] - 1
    sizes = np.arange(capacity + 1)
    cumulative_pieces, cumulative_gaps = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    token_deficit = np.cumsum(((histogram[0] - histogram[1]) * sizes)[::-1]).max()
    slot_deficits = cumulative_pieces[1:] - [
        cumulative_gaps[size::size].sum() for size in sizes[1:]
    ]
    count_bound = (-(-slot_deficits // (capacity // sizes[1:]))).max()
    return int(max(0, -(-token_deficit // capacity), count_bound))


def _with_level(state_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``level``. Start offsets from the histogram let rows of one size span several buckets."""
    spark = state_df.sparkSession
    run_lengths = histogram.T.ravel()[::-1]
    run_starts = np.cumsum(run_lengths) - run_lengths
    table = pa.table(
        {
            "run": np.arange(len(run_lengths))[::-1],
            "first": run_starts,
            "rows": run_lengths,
        }
    )
    runs_df = F.broadcast(spark.createDataFrame(table.filter(run_lengths > 0)))
    rows_per_bucket = (
        int(run_lengths.sum()) // (_BUCKETS_PER_TASK * shuffle_partition_count(spark))
        + 1
    )
    bucketed_df = (
        state_df.join(
            runs_df, F.col("run") == 2 * F.col("size") + F.col("is_gap").cast("int")
        )
        .withColumn(
            "place", F.col("first") + F.pmod(F.xxhash64("piece", "sequence_id"), "rows")
        )
        .withColumn("slice", F.floor(F.col("place") / rows_per_bucket))
        .withColumn("step", F.when(F.col("is_gap"), 1).otherwise(-1))
    )
    prefix_sum_df = with_exclusive_prefix_sum(
        bucketed_df, "step", ["place", "sequence_id", "piece"]
    )
    level = F.col("before") + F.col("is_gap").cast("int")
    return prefix_sum_df.select(*state_df.columns, level.alias("level"))


def _run_packing_round(
    state_df: DataFrame, histogram: np.ndarray, lane_rows: int
) -> DataFrame:
    """Match pieces to gaps.

    Pieces or gaps of equal size have consecutive levels, so they spread evenly across groups.
    """
    capacity = histogram.shape[1] - 1
    num_groups = -(-int(histogram.sum()) // lane_rows)

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    assigned_df = _with_level(state_df, histogram).withColumn(
        "lane", F.pmod("level", F.lit(num_groups))
    )
    return assigned_df.groupBy("lane").applyInArrow(pack_group, state_df.schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, lane_rows: int = _ROWS_PER_GROUP
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows with a ``length`` up to ``capacity``.

    Pieces are contiguous within a sequence, starting at offset 0. Every row is placed, including
    duplicates. Ties are broken by row hash, so the result does not depend on partitioning. Empty
    input returns an empty DataFrame. A task holds at most ``lane_rows + 2 * capacity`` rows, and
    only the size histogram is collected to the driver.
    """
    spark = pieces_df.sparkSession
    null_bigint = F.lit(None).cast("bigint")
    initial_df = pieces_df.select(
        F.struct("*").alias("piece"),
        F.lit(False).alias("is_gap"),
        F.col("length").cast("bigint").alias("size"),
        null_bigint.alias("sequence_id"),
        null_bigint.alias("offset"),
    )
    with Scratch(spark, "pieces") as scratch:
        state_df = scratch.keep(initial_df)
        round_dfs, num_sequences = [state_df.limit(0)], 0
        while (histogram := _size_histogram(state_df, capacity))[0].any():
            min_size, num_new = int(
                np.flatnonzero(histogram[0])[0]
            ), min_additional_sequences(histogram)
            histogram[1, :min_size] = 0
            histogram[1, capacity] += num_new
            new_gaps_df = spark.range(
                num_sequences,
                num_sequences + num_new,
                1,
                num_new // _SEQUENCES_PER_TASK + 1,
            ).select(
                F.lit(True).alias("is_gap"),
                F.lit(capacity).cast("bigint").alias("size"),
                F.col("id").alias("sequence_id"),
            )
            num_sequences += num_new
            state_df = union_all(
                [state_df.filter(F.col("size") >= min_size), new_gaps_df]
            )
            round_dfs.append(
                materialize(
                    _run_packing_round(state_df, histogram, lane_rows), "packing-step"
                )
            )
            state_df = round_dfs[-1].filter(F.isnull("offset") & (F.col("size") > 0))

    output_row = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    placed_df = union_all(round_dfs).filter(F.isnotnull("offset"))
    return placed_df.select(
        output_row.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")


def pack_documents(
    docs_df: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Split documents with ``token_pieces`` and assign them to sequences with ``pack_pieces``."""
    return pack_pieces(token_pieces(docs_df, tokenizer, capacity, end_id), capacity)


def build_training_sequences(
    docs_df: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Return packed sequences with ``sequence_id``, token ``ids`` and piece start ``offsets``."""
    pieces_df = materialize(
        token_pieces(docs_df, tokenizer, capacity, end_id, with_ids=True), "tokens"
    )
    metadata_df = pieces_df.drop("ids")
    join_key = F.struct(*metadata_df.columns).alias("key")
    placements_df = pack_pieces(metadata_df, capacity).select(
        join_key, "sequence_id", "offset"
    )
    return (
        placements_df.join(
            pieces_df.select(join_key, "ids").dropDuplicates(["key"]), "key"
        )
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
