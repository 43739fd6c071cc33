"""DataFrame helpers for deduplication, group aggregates, stacking, unions and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SMALL_LOOKUP_ROWS = 200_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Spark plans this as a window group limit before and after the shuffle, so each input partition
    shuffles at most one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def mark_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add an ``is_first`` flag that is true for exactly one row per key: the first by ``order``.

    All rows are retained, so hot keys cannot be reduced before the shuffle and are salted by input
    partition instead. The first row of each salted group has its salt cleared and is ranked again
    across the key, while the remaining rows stay distributed.
    """
    is_first_in_group = (
        F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)) == 1
    )
    return (
        rows.withColumn("_salt", F.spark_partition_id())
        .withColumn("_salt", F.when(~is_first_in_group, F.col("_salt")))
        .withColumn("is_first", F.isnull("_salt") & is_first_in_group)
        .drop("_salt")
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``columns`` for each key, with nulls sorting lowest.

    Uses a plain aggregation, so it also works on streaming DataFrames.
    """
    max_row = F.max(F.struct(*columns)).alias("_row")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "_row.*")


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a subsequent join to data that may be skewed on those keys.

    Spark would otherwise run the final aggregation in the join stage, where it can neither measure
    its size nor split skewed partitions. The rebalance hint adds a stage boundary that allows both.
    """
    return rows.groupBy(*keys).agg(*aggregates).hint("rebalance")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates to each row, avoiding a window that sends a whole group to one task."""
    return rows.join(aggregate_for_skew_join(rows, keys, *aggregates), list(keys))


def broadcast_if_small(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Broadcast ``lookup`` if it is small, avoiding a join shuffle; return (df, is_broadcast)."""
    is_small = lookup.count() <= SMALL_LOOKUP_ROWS
    return F.broadcast(lookup) if is_small else lookup, is_small


def stack_rows(
    rows: DataFrame, id_cols: Sequence[str], *projections: Mapping[str, Column]
) -> DataFrame:
    """Union ``projections`` in a single scan, emitting one row per input row and projection."""
    structs = [
        F.struct(*(value.alias(name) for name, value in projection.items()))
        for projection in projections
    ]
    return rows.select(*id_cols, F.inline(F.array(*structs)))


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions that are filtered on later. Pushing a filter below a
    projection duplicates the expression for every reference to its column. Spark cannot push a
    filter on generator output, so a single-row generator acts as an optimization barrier.
    """
    computed = rows.withColumns(dict(columns))
    passthrough_cols = [name for name in computed.columns if name not in columns]
    barrier_df = computed.select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
    return barrier_df.select(*computed.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, schema: str, values: Sequence[Sequence] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from query plan literals rather than a Python collection."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        F.struct(
            *(F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, row))
        )
        for row in values or [[None] * len(fields)]
    ]
    rows = spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
    return rows if values else rows.limit(0)
