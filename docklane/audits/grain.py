"""Grain checks that detect duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ingestion metadata. Rows that differ only in these columns count as the same version.
_LINEAGE_COLUMNS = ("source_path", "landed_at", "ingest_ts")


def find_duplicate_keys(
    relation: str, df: DataFrame, key_col: str, time_col: str | None = None
) -> DataFrame:
    """Return each duplicate non-null key with its ``row_count`` and distinct ``versions`` count."""
    keys = [key_col, time_col] if time_col else [key_col]
    data_cols = [name for name in df.columns if name not in _LINEAGE_COLUMNS]
    return (
        df.dropna(subset=keys)
        .groupBy(*data_cols)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .select(
            F.lit(relation).alias("relation"),
            F.col(key_col).alias("key_text"),
            (F.col(time_col) if time_col else F.lit(None).cast("timestamp")).alias(
                "key_time"
            ),
            "row_count",
            "versions",
        )
    )
