"""Range partitioning into shards balanced by byte size, using sampled splitters.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
ranges. Exact range sizes are then computed over all records. Oversized ranges are resampled and
split until every shard consists of consecutive whole ranges and is close to its target size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from docklane.llm.corpus import text_or_empty, deterministic_uniform
from docklane.llm.ranges import range_index
from docklane.session import shuffle_partition_count
from docklane.storage.scratch import Scratch

RECORD_OVERHEAD = 16

_RANGES_PER_TASK = 8
_PARTS_PER_CUT = 64
_SAMPLES_PER_PART = 8
_GROUP_DIGITS = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def text_key() -> Column:
    """Build a sort key that distributes texts by hash and keeps duplicates adjacent, in id order."""
    parts = (F.xxhash64(text_or_empty()), F.col("doc_id"))
    return F.concat_ws("", *(F.lpad(F.hex(part), _GROUP_DIGITS, "0") for part in parts))


def _compute_range_stats(keys_df: DataFrame, splitters: Sequence[str]) -> list[Row]:
    """Return the exact byte size, row count and min/max key of each non-empty range, in order."""
    stats_df = keys_df.groupBy(range_index("key", splitters).alias("range")).agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(stats_df.collect())


def _range_extents(
    ranges: Sequence[Row], num_shards: int
) -> Iterator[tuple[Row, float, float]]:
    """Yield each range with its start and end offsets, scaled so shard ``n`` spans n to n + 1."""
    total_bytes = sum(stats.bytes for stats in ranges)
    offset = 0
    for stats in ranges:
        yield stats, num_shards * offset / total_bytes, num_shards * (
            offset + stats.bytes
        ) / total_bytes
        offset += stats.bytes


def _find_oversized_ranges(
    ranges: Sequence[Row], num_shards: int, tolerance: float
) -> list[Row]:
    """Return the splittable ranges that overflow a shard by more than ``tolerance`` of its size."""
    return [
        stats
        for stats, start, end in _range_extents(ranges, num_shards)
        if math.floor(start + tolerance) + 1 < end - tolerance
        and stats.low != stats.high
    ]


def _sample_splitters(
    keys_df: DataFrame, splitters: Sequence[str], ranges: Sequence[Row], num_parts: int
) -> set[str]:
    """Sample splitters that divide each range into about ``num_parts`` parts of equal byte size.

    The sample contains a few keys per part, regardless of record count. Identical texts are kept
    together unless their range contains no other text.
    """
    sampling_intervals = {
        "range": [stats.range for stats in ranges],
        "step": [stats.bytes / (num_parts * _SAMPLES_PER_PART) for stats in ranges],
    }
    sample_df = (
        keys_df.withColumn("range", range_index("key", splitters))
        .join(
            F.broadcast(
                keys_df.sparkSession.createDataFrame(pa.table(sampling_intervals))
            ),
            "range",
        )
        .filter(
            deterministic_uniform("key", F.lit(len(splitters))) * F.col("step")
            < F.col("size")
        )
        .groupBy("range", "key")
        .agg(
            F.sum(F.greatest(F.col("size") / F.col("step"), F.lit(1.0))).alias("weight")
        )
    )
    # Always split at the max key so a range is divided even if none of its keys were sampled.
    split_points = [(stats.range, stats.high) for stats in ranges]
    running_weight = 0.0
    for range_id, key, weight in sorted(sample_df.collect()):
        completed_parts, running_weight = divmod(
            running_weight + weight, _SAMPLES_PER_PART
        )
        if completed_parts:
            split_points.append((range_id, key))
    single_text_ranges = {
        stats.range
        for stats in ranges
        if stats.high.startswith(stats.low[:_GROUP_DIGITS])
    }
    return {
        key if range_id in single_text_ranges else key[:_GROUP_DIGITS]
        for range_id, key in split_points
    }


def _plan_shards(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[str], pa.Table]:
    """Return the splitters and a table mapping each range to its shard and first slot."""
    splitters: list[str] = []
    num_parts = _RANGES_PER_TASK * max(
        num_shards, shuffle_partition_count(keys_df.sparkSession)
    )
    oversized = ranges = _compute_range_stats(keys_df, splitters)
    while oversized:
        splitters = sorted(
            {*splitters, *_sample_splitters(keys_df, splitters, oversized, num_parts)}
        )
        ranges = _compute_range_stats(keys_df, splitters)
        oversized = _find_oversized_ranges(ranges, num_shards, tolerance)
        num_parts = _PARTS_PER_CUT

    assignments, shard_row_counts = [], Counter()
    for stats, start, end in _range_extents(ranges, num_shards):
        shard = int((start + end) / 2)
        assignments.append(
            {
                "range": stats.range,
                "shard": shard,
                "first_slot": shard_row_counts[shard],
            }
        )
        shard_row_counts[shard] += stats.rows
    schema = pa.schema(
        {"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return splitters, pa.Table.from_pylist(assignments, schema)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's zero-based position within its shard.

    Shards are ranges of ``key`` (default ``text_key``) balanced by total ``size`` (default
    ``record_size``), which must be positive. Each boundary deviates from its ideal position by at
    most ``tolerance`` of a shard's size, or by half a record. Identical texts share a shard unless
    that would violate this bound. Rows with duplicate keys count as one record and get consecutive
    slots. A record larger than a shard leaves adjacent shards undersized or empty. Null texts are
    treated as empty, and null ids sort first among identical texts. Empty input returns an empty
    DataFrame.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    spark = df.sparkSession
    key = (text_key() if key is None else key).alias("key")
    size = (record_size() if size is None else size).alias("size")
    with Scratch(spark, "shard-keys") as scratch:
        splitters, assignments = _plan_shards(
            scratch.keep(df.select(key, size)), num_shards, tolerance
        )

    offset_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    sharded_df = (
        df.select(key, F.struct("*").alias("row"))
        .withColumn("range", range_index("key", splitters))
        .join(F.broadcast(spark.createDataFrame(assignments)), "range")
        .withColumn("slot", F.col("first_slot") + offset_in_range)
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(docs_df: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df = assign_shards(docs_df, num_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir)
