"""Source mixing to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

The mix consists of fixed-size blocks of words. Blocks are allocated shard by shard to the sources
with the highest quotients ``target / (2 * allocated blocks + 1)``, so every shard has integer
quotas close to the overall proportions. Each source's documents are concatenated in a seeded order,
once per epoch, and the resulting word stream is split into blocks.

Windows over sources process at most a few rows per source. Documents are sorted only within buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.llm.corpus import text_or_empty
from docklane.llm.ranges import bucket_totals, with_exclusive_prefix_sum
from docklane.session import shuffle_partition_count
from docklane.storage.scratch import materialize

_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``volume`` is the mix size as a fraction of all words; ``max_epochs`` caps repeats."""

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 16
    shards: int = 40
    seed: int = 0


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace; 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*map(F.lit, weights))[source_index % len(weights)]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name; the key ``None`` matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def source_targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word count of each ``source``.

    Targets are found by water-filling: each is ``level * weight``, capped at ``max_epochs`` times
    the source size. Sources reach their caps in order of ``limit / weight``. Assuming the first k
    are capped gives a level for the rest, and the maximum of these levels redistributes all excess.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * config.max_epochs)
    )
    global_window = Window.partitionBy()
    cap_order = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.sum("limit").over(
        cap_order.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("limit")
    reverse_cap_order = Window.orderBy(
        F.try_divide("limit", "weight").desc_nulls_first(), F.desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        reverse_cap_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = config.volume * F.sum("source_size").over(global_window)
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return sources.withColumn(
        "level", F.try_divide(budget - capped_words, uncapped_weight)
    ).select(
        "source",
        "source_size",
        F.least("limit", level * F.col("weight")).alias("target"),
    )


def apportion(parties: DataFrame, group_col: str, party_col: str) -> DataFrame:
    """Allocate each group's ``seats`` to its parties by their positive ``votes``, as column ``won``.

    For n parties, the rounded shares of ``seats - n/2`` and ``seats + n/2`` give lower and upper
    bounds on each allocation. Only the quotients between the bounds need ranking, so the cost is
    independent of the number of seats. Ties are broken by ``party_col`` in ascending order.
    """
    group_window = Window.partitionBy(group_col)
    share = F.col("votes") / F.sum("votes").over(group_window)
    slack = F.count("*").over(group_window) / 2
    with_bounds = parties.withColumns(
        {
            "sure": F.greatest(F.floor(share * (F.col("seats") - slack)), F.lit(0)),
            "most": F.ceil(share * (F.col("seats") + slack)),
        }
    ).withColumn("left", F.col("seats") - F.sum("sure").over(group_window))
    quotient = F.col("votes") / (2 * F.col("held") + 1)
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc(), F.asc_nulls_last(party_col))
    )
    return (
        with_bounds.withColumn("held", F.explode(F.sequence("sure", "most")))
        .withColumn("wins", rank <= F.col("left"))
        .groupBy(group_col, party_col)
        .agg((F.max("sure") + F.count_if("wins")).alias("won"))
    )


def shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``blocks`` quota and ``first_block`` stream offset per ``shard`` and ``source``.

    Adding seats never reduces a party's allocation (house monotonicity), so the quotas of shard n
    are the apportionment of the first n + 1 shards' blocks minus that of the first n.
    """
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / config.block_words
    )
    parties = (
        targets.filter("target > 0")
        .select("source", F.col("target").alias("votes"), total_blocks.alias("blocks"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(config.shards - 1))))
        .withColumn(
            "seats", F.ceil(F.col("blocks") * (F.col("shard") + 1) / config.shards)
        )
    )
    first_block = F.lag("won", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return apportion(parties, "shard", "source").select(
        "shard",
        "source",
        first_block.alias("first_block"),
        (F.col("won") - first_block).alias("blocks"),
    )


def _build_source_plans(
    sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Return the source targets with ``ends``, each shard's end offset in the source's word stream."""
    targets = materialize(source_targets(sizes, weight, config), "mix-targets")
    end_offset = (F.col("first_block") + F.col("blocks")) * config.block_words
    shard_ends = (
        shard_quotas(targets, config)
        .groupBy(F.col("source").alias("winner"))
        .agg(F.sort_array(F.collect_list(end_offset)).alias("ends"))
    )
    plans = targets.join(
        shard_ends, F.col("source").eqNullSafe(F.col("winner")), "left"
    )
    return materialize(
        plans.drop("winner").withColumnRenamed("source", "planned"), "mix-plans"
    )


def _allocate_rows(
    df: DataFrame, size: Column, weight: Column, config: MixConfig
) -> DataFrame:
    """Return each input row as the struct column ``row``, with its allocated words and shards."""
    num_buckets = _BUCKETS_PER_TASK * shuffle_partition_count(df.sparkSession)
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "size")
    bucketed = (
        df.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row"))
        .withColumn("draw", sort_key)
        .withColumn("slice", F.shiftright("draw", 64 - num_buckets.bit_length()))
    )
    totals = materialize(bucket_totals(bucketed, "size", ["source"]), "mix-slices")
    with_offsets = with_exclusive_prefix_sum(
        bucketed, "size", ["draw", "doc_id"], ["source"], totals
    )
    with_plans = with_offsets.join(
        _build_source_plans(totals, weight, config),
        F.col("source").eqNullSafe(F.col("planned")),
    )
    end = F.coalesce(F.array_max("ends"), F.lit(0))
    starts = [
        F.col("before") + epoch * F.col("source_size")
        for epoch in range(config.max_epochs)
    ]
    allocated_words = sum(
        F.greatest(F.least(end - start, "size"), F.lit(0)) for start in starts
    )
    selected_starts = F.filter(
        F.array(*starts), lambda start: (start < end) & (F.col("size") > 0)
    )
    shards = F.transform(
        selected_starts,
        lambda start: F.size(F.filter("ends", lambda shard_end: shard_end <= start)),
    )
    return with_plans.select(
        "row",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        shards.alias("shards"),
    )


def plan_mix(
    df: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each row's id, source, size, ``source_size``, ``target``, ``taken`` and ``shards``.

    ``weight`` is an expression over ``source``, and ``size`` defaults to ``word_count``. ``taken``
    is the number of words allocated to the mix, including repeats. It is a multiple of ``size``,
    except for the one document per source in which the last block ends. ``shards`` lists the shard
    in which each occurrence starts.

    A null source is treated like any other. Null and empty texts get no allocation, duplicate rows
    count as separate documents, other columns are ignored, and empty input produces empty output.
    The result depends on the rows and the seed, not on the partitioning.
    """
    allocations = _allocate_rows(
        df, word_count() if size is None else size, weight, config
    )
    return allocations.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source", "shards"
    )


def mix_documents(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, as allocated by ``plan_mix``.

    Texts are never truncated: a source's final, partial occurrence is included if at least half of
    it is allocated.
    """
    repeat_count = F.round(F.try_divide("taken", "size")).cast("int")
    allocations = _allocate_rows(docs, word_count(), weight, config)
    return allocations.select(F.inline(F.array_repeat("row", repeat_count)))
