"""Near-duplicate detection and removal using a Jaccard self-join on word shingles.

Rows with identical shingle sets are deduplicated first. ``forest`` builds candidate groups of
similar texts, ``verification`` computes the exact links in each, and linked texts form a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.llm.components import components
from docklane.llm.corpus import select_documents_by_key, row_key, join_documents_by_key
from docklane.llm.forest import (
    select_prefix_depth,
    compute_tree_labels,
    matches_by_depth,
    ties,
)
from docklane.llm.texts import (
    SHINGLE_WORDS,
    CodePoints,
    RaggedArray,
    make_text_udf,
    shingles,
)
from docklane.llm.verification import with_candidate_groups, verified_links
from docklane.operators.rows import with_group_aggregates
from docklane.session import setting
from docklane.storage.scratch import Scratch, materialize

# Every step is materialized, so its shuffle files can be deleted as soon as it completes.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. ``recall`` is the minimum probability of finding a pair exactly at the threshold;
    more similar pairs are more likely to be found. Using more ``trees`` achieves that recall with
    longer prefixes and thus fewer false positives. ``block_rows`` only affects how work is split.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    recall: float = 0.9999
    trees: int = 32
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.trees < 2:
            raise ValueError(
                "The threshold must lie in (0, 1], and there must be several trees."
            )

    def shingle_sets(self, texts: list[str]) -> RaggedArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        return shingles(CodePoints(texts).words(), self.width).counted()[0]


def _compute_signatures(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``digest`` and ``size``, and tree ``labels``."""

    def compute_batch_signatures(texts: list[str]) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            pa.binary(),
        )
        fields = [
            digests,
            pa.array(shingle_sets.lengths),
            compute_tree_labels(shingle_sets, config.trees),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "labels"])

    signature_udf = make_text_udf(
        compute_batch_signatures, "digest binary, size bigint, labels array<bigint>"
    )
    signatures_df = docs_df.select(
        row_key().alias("key"), signature_udf("text").alias("signature")
    )
    return signatures_df.select("key", "signature.*")


def _find_candidate_groups(
    texts_df: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the texts that have candidate matches in the LSH forest, with their candidate group."""
    texts_df = texts_df.filter("size > 0")
    matches = matches_by_depth(texts_df, config.threshold)
    depth = select_prefix_depth(matches, config.threshold, config.trees, config.recall)
    candidate_edges = ties(texts_df, depth, scratch)
    return with_candidate_groups(
        texts_df.select("key", "node", "weight", "size"), candidate_edges, scratch
    )


def _with_shingles(
    candidates_df: DataFrame, docs_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``shingles``, recomputed only for candidates because they are larger than the text."""

    def compute_shingles(texts: list[str]) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        return shingle_sets.holding(shingle_sets.values.view(np.int64)).to_arrow()

    joined_df = join_documents_by_key(docs_df.select("doc_id", "text"), candidates_df)
    shingles_col = make_text_udf(compute_shingles, "array<bigint>")("row.text")
    return joined_df.withColumn("shingles", shingles_col).drop("key", "row")


def _build_clusters(
    texts_df: DataFrame, links_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``class_key`` (the cluster's minimum row key) and ``n_links`` for each ``digest``."""
    components_df = components(
        links_df.withColumnsRenamed({"node": "src", "anchor": "dst"}), scratch
    )
    linked_df = texts_df.select("node", "key").join(components_df, "node")
    clusters_df = with_group_aggregates(
        linked_df, ["component"], F.min("key").alias("class_key")
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    return scratch.keep(
        texts_df.join(
            clusters_df.drop("key").join(link_counts_df, "node"), "node", "left"
        ).select(
            "digest",
            F.coalesce("class_key", "key").alias("class_key"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        )
    )


def _assign_clusters(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster the documents and return each row's ``key``, ``class_key`` and ``n_links``."""
    spark = docs_df.sparkSession
    with Scratch(spark, "near-copies") as scratch, setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        signatures_df = scratch.keep(_compute_signatures(docs_df, config))
        texts_df = signatures_df.groupBy("digest", "size").agg(
            F.min("key").alias("key"),
            F.count("*").alias("weight"),
            F.first("labels").alias("labels"),
        )
        texts_df = scratch.keep(
            texts_df.withColumn("node", F.monotonically_increasing_id())
        )
        candidates_df = scratch.keep(
            _with_shingles(
                _find_candidate_groups(texts_df, config, scratch), docs_df, config
            )
        )
        links_df = scratch.keep(
            verified_links(candidates_df, config.threshold, config.block_rows, scratch)
        )
        clustered_df = signatures_df.join(
            _build_clusters(texts_df, links_df, scratch), "digest"
        )
        return materialize(
            clustered_df.select("key", "class_key", "n_links"), "classes"
        )


def jaccard_clusters(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per input row.

    ``n_links`` counts the other rows linked to a row, including exact duplicates. Links have no
    false positives. Each cluster is a connected component, identified by its minimum ``doc_id``
    (nulls last).

    Texts are lowercased and split on whitespace. A text shorter than the shingle width forms a
    single shingle. Null, empty and blank texts match each other and nothing else. Repeated rows
    count as duplicates, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _assign_clusters(docs_df, config).select(
        "key.doc_id", F.col("class_key.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the canonical row of each cluster from ``jaccard_clusters``, preserving all columns."""
    return select_documents_by_key(
        docs_df, _assign_clusters(docs_df, config).filter("key = class_key")
    )
