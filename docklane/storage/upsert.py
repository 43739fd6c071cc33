"""Key-based upserts into stored tables.

For each key, the existing or incoming row that sorts first in the given order is kept. If that
order covers all columns, upserts are idempotent and can be applied in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from docklane.operators.rows import first_per_key
from docklane.operators.sieve import (
    build_key_bloom_filter,
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from docklane.storage import paths
from docklane.storage.bucketed import BucketedTable
from docklane.storage.scratch import Scratch
from docklane.storage.table import Table


def upsert(
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> None:
    """Upsert rows whose keys never change partition, reading only the affected partitions."""
    table.recover()
    incoming_df = incoming_df.select(*table.columns)
    if not table.is_built():
        table.replace(first_per_key(incoming_df, keys, order))
    elif not table.layout.partition_by:
        table.rewrite(first_per_key(incoming_df.unionByName(table.read()), keys, order))
    else:
        with Scratch(table.spark, "upsert") as scratch:
            days_metric = F.collect_set(table.day_column)
            incoming_df, metrics = scratch.keep_measured(incoming_df, days=days_metric)
            if days := metrics["days"]:
                merged_df = first_per_key(
                    incoming_df.unionByName(table.read(days)), keys, order
                )
                table.rewrite(merged_df, days)


def _deduplicate_by_key(
    scratch: Scratch,
    materialized_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the first row per key, using a Bloom filter to shuffle only possible duplicates."""
    candidates_df, unique_df = split_by_bloom_filter(
        materialized_df,
        keys,
        scratch.keep(build_duplicate_bloom_filter(materialized_df, keys)),
    )
    return unique_df.unionByName(
        scratch.keep(first_per_key(candidates_df, keys, order))
    )


def _index_keys_and_get_days(
    table: Table, incoming_df: DataFrame, keys: list[str]
) -> set[date]:
    """Add the incoming keys to the table's key index and return every date recorded for them.

    The index stores key and date, bucketed by key, so a lookup shuffles only the incoming batch,
    whatever its size. It is updated before the table, so it always covers every stored row.
    """
    index_columns = [*keys, table.day_column]
    entries_df = incoming_df.select(*index_columns)
    marker_path = f"{table.path}.keys/_complete.json"
    schema = entries_df.schema.toNullable().toDDL()
    index = BucketedTable(table.spark, f"{table.path}.keys", schema, keys)
    if not paths.read_json_metadata(table.spark, marker_path):
        if table.is_built():
            index.append(index.dealt_alike(table.read().select(*index_columns)))
        paths.write_note(table.spark, marker_path, {"keys": keys})

    day = F.col(table.day_column)
    index_df = index.read().withColumnRenamed(table.day_column, "known_day")
    joined_df = index.dealt_alike(entries_df).hint("merge").join(index_df, keys, "left")
    observation = Observation()
    days_metric = F.array_union(F.collect_set(day), F.collect_set("known_day")).alias(
        "days"
    )
    index.append(
        joined_df.observe(observation, days_metric)
        .groupBy(*index_columns)
        .agg(F.bool_or(day.eqNullSafe(F.col("known_day"))).alias("is_known"))
        .filter("not is_known")
        .select(*index_columns)
    )
    return set(observation.get["days"])


def _displacements(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the incoming rows to insert (``sign`` 1) and the existing rows they replace (-1).

    Each input must have at most one row per key. Ties keep the existing row and emit no change.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order, "sign")
    return (
        incoming_df.withColumn("sign", F.lit(1))
        .unionByName(existing_df.withColumn("sign", F.lit(-1)))
        .withColumn("_winner", F.first("sign").over(key_window))
        .filter("_winner > 0")
        .drop("_winner")
    )


def upsert_across_partitions(
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> set[date]:
    """Upsert rows whose keys may move between date partitions.

    Reads only partitions that have ever contained an incoming key, and rewrites only those that
    change. Returns the dates read because, unlike the dates rewritten, they stay the same when an
    interrupted upsert is retried. After the first call, all writes to the table must go through
    this function.
    """
    table.recover()
    keys = list(keys)
    with Scratch(table.spark, "upsert") as scratch:
        incoming_df = incoming_df.select(*table.columns)
        incoming_df, input_metrics = scratch.keep_measured(
            incoming_df, rows_offered=F.count("*")
        )
        deduped_df = _deduplicate_by_key(scratch, incoming_df, keys, order)
        indexed_days = (
            _index_keys_and_get_days(table, deduped_df, keys)
            if input_metrics["rows_offered"]
            else set()
        )
        if not table.is_built():
            table.replace(deduped_df)
            return indexed_days
        existing_df = scratch.keep(
            table.read(indexed_days).join(deduped_df.select(*keys), keys, "left_semi")
        )
        candidates_df, new_df = split_by_bloom_filter(
            deduped_df, keys, build_key_bloom_filter(existing_df, keys)
        )
        days_metric = F.collect_set(table.day_column)
        changes_df, change_metrics = scratch.keep_measured(
            _displacements(existing_df, candidates_df, keys, order), days=days_metric
        )
        if changed_days := {
            *change_metrics["days"],
            *new_df.agg(days_metric).first()[0],
        }:
            unchanged_df = table.read(changed_days).join(
                changes_df.filter("sign < 0"), keys, "left_anti"
            )
            upserts_df = changes_df.filter("sign > 0").drop("sign")
            table.rewrite(
                unchanged_df.unionByName(upserts_df).unionByName(new_df), changed_days
            )
    return indexed_days
