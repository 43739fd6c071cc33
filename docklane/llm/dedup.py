"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. Each incoming batch is deduplicated by
digest and sort-merge anti-joined with the index, and the new digests are appended. Only the batch
is shuffled: the index is read with a bucketed scan, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.llm.corpus import (
    ROW_KEY_TYPE,
    select_documents_by_key,
    row_key,
    text_or_empty,
)
from docklane.storage.bucketed import BucketedTable
from docklane.storage.scratch import Scratch, materialize, new_folder

# Matches any run of ASCII whitespace other than a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_INDEX_SCHEMA = f"digest binary, keeper {ROW_KEY_TYPE}"


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` with ASCII whitespace collapsed and null treated as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " "), 256)
    )


def compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's ``key`` and ``digest``, materialized so that texts are hashed once."""
    digests = docs.select(row_key().alias("key"), text_digest().alias("digest"))
    return materialize(digests, "digests")


class DigestIndex:
    """An index that maps each text digest seen so far to the key of its canonical row.

    The canonical row is the one with the smallest ``doc_id`` (nulls last) in the first batch that
    contains the text. Adding a batch is idempotent, so a retry after a failure gives the same
    results. Concurrent writers are not supported.

    If ``path`` is omitted, the index is stored in scratch space. ``buckets`` is fixed when the
    index is created and defaults to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        path = path or new_folder(spark, "digest-index")
        self.table = BucketedTable(spark, path, _INDEX_SCHEMA, ["digest"], buckets)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the rows of ``entries`` whose digest is not in the index."""
        copartitioned = self.table.dealt_alike(entries).hint("merge")
        return copartitioned.join(self.table.read(), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the digests in a batch that are not already indexed."""
        with Scratch(digests.sparkSession, "delivery") as scratch:
            # Materialize to avoid skew: Spark may join first and send a text's duplicates to one task.
            entries = scratch.keep(
                digests.groupBy("digest").agg(F.min("key").alias("keeper"))
            )
            self.table.append(self.unseen(entries))

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Annotate already indexed digests with ``keep_id``, ``group_size`` and ``kept``.

        ``group_size`` counts only the input rows. Rows with the same id and text as the canonical
        row share its key, so they are all marked ``kept``.
        """
        group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = (
            self.table.dealt_alike(group_sizes)
            .hint("merge")
            .join(self.table.read(), "digest")
        )
        groups = materialize(groups, "digest-groups")
        return digests.join(groups, "digest").select(
            "key",
            "digest",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("key") == F.col("keeper")).alias("kept"),
        )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return one row, with all its columns, per distinct text not seen in an earlier batch.

    The digests are added to ``index``. Null and empty texts are treated as equal, duplicate rows
    are returned once, and empty input produces empty output.
    """
    index = index or DigestIndex(docs.sparkSession)
    digests = compute_digests(docs)
    index.add(digests)
    return select_documents_by_key(docs, index.verdicts(digests).filter("kept"))
