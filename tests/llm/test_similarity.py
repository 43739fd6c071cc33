"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docklane.llm import forest
from docklane.llm.components import components
from docklane.llm.queries import near_copies
from docklane.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_clusters,
)
from docklane.llm.verification import with_candidate_groups, verified_links
from docklane.operators.graph import with_component
from docklane.session import setting
from docklane.storage.scratch import Scratch
from tests import brute_force
from tests.comparison import read_raw_rows, values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    assert_rows_unchanged,
    make_document,
    documents,
    replace_words,
    jaccard_similarity,
    make_edge_case_documents,
    generate_text,
    shingle_set,
)
from tests.made_up import make_df


def reference_similarity_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    neighbors = {
        a: [b for b in shingles if jaccard_similarity(shingles[a], shingles[b]) >= 0.8]
        for a in shingles
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    while (
        updated_ids := {a: min(cluster_ids[b] for b in neighbors[a]) for a in shingles}
    ) != cluster_ids:
        cluster_ids = updated_ids
    return sorted(
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id]) - 1) for doc_id in shingles
    )


def test_minhash_collision_rate_approximates_jaccard_similarity():
    text = generate_text(400)
    for num_edits in (3, 10, 40):
        edited_text = replace_words(text, num_edits)
        labels = forest.compute_tree_labels(
            SimilarityConfig().shingle_sets([text, "", edited_text]), trees=200
        )
        digits = labels.flatten().to_numpy().view(np.uint8).reshape(3, -1)
        expected = jaccard_similarity(shingle_set(text), shingle_set(edited_text))
        assert np.mean(digits[0] == digits[2]) == pytest.approx(expected, abs=0.04)


def test_prefix_depth_meets_theoretical_and_empirical_recall():
    no_probes = np.zeros(9)
    max_depth_counts = np.array([0] * 8 + [100])
    assert [
        forest.select_prefix_depth(no_probes, 0.8, 32, r) for r in (0.99, 0.9999)
    ] == [8, 6]
    assert forest.select_prefix_depth(max_depth_counts, 0.5, 32, 0.99) == 2
    assert (
        forest.select_prefix_depth(
            max_depth_counts + 5 * (np.arange(9) == 4), 0.8, 32, 0.99
        )
        == 4
    )


def test_bucket_spanning_tasks_and_batches_is_connected_without_all_pairs(spark):
    prefix = F.when(F.col("id") < 200, F.col("id") % 2 - 1).otherwise(F.col("id"))
    labels = F.array(F.shiftleft(prefix, 16) + F.col("id"))
    nodes_df = spark.range(300).select(
        F.col("id").alias("node"), labels.alias("labels")
    )
    with (
        Scratch(spark, "ties") as scratch,
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        edges_df = forest.ties(nodes_df, 6, scratch)
        assert edges_df.count() < 300
        actual = values(with_component(nodes_df, "node", edges_df), "node", "component")
    assert actual == [(node, node % 2 if node < 200 else node) for node in range(300)]


@pytest.mark.parametrize("per_task", [50, 1_000])
def test_components_are_independent_of_edge_partitioning(spark, per_task):
    rng = np.random.default_rng(0)
    chain = rng.permutation(100).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *map(tuple, rng.integers(100, 400, (150, 2)).tolist()),
    ]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = brute_force.components(range(400), edges)
    with Scratch(spark, "components") as scratch:
        actual = values(
            components(
                make_df(spark, "src bigint, dst bigint", edges), scratch, per_task
            )
        )
    assert actual == [(node, expected[node]) for node in sorted(connected_nodes)]


def test_two_dense_clusters_sharing_a_passage_are_verified_without_tiling(spark):
    def make_shingles(node: int) -> list[int]:
        cluster_shingles = (
            range(1_000 + node % 2 * 100, 1_060 + node % 2 * 100) if node < 300 else []
        )
        unique_shingles = range(-100 * node - (2 if node < 300 else 62), -100 * node)
        return [*range(100), *cluster_shingles, *unique_shingles]

    texts = [
        {"node": n, "weight": 2, "size": 162, "shingles": make_shingles(n)}
        for n in range(400)
    ]
    star_edges_df = spark.range(400).selectExpr("id as src", "0L as dst")
    texts = spark.createDataFrame(pa.Table.from_pylist(texts))
    with Scratch(spark, "links") as scratch:
        members_df = with_candidate_groups(texts, star_edges_df, scratch)
        actual = values(verified_links(members_df, 0.8, 8, scratch))
    assert actual == [(node, node % 2, 298) for node in range(300)]


def test_clusters_and_link_counts_match_brute_force(spark):
    base = generate_text(150, "base")
    passage = generate_text(90, "passage")
    chain_words = generate_text(400, "chain").split()
    boundary_words = generate_text(24, "border").split()
    texts = [
        *(replace_words(base, n % 5, n) for n in range(90)),
        *(f"{passage} {generate_text(2 + n, n)}" for n in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(boundary_words[:length]) for length in (24, 20, 16)),
        *(
            base.upper().replace(" ", "\n "),
            "two words",
            "Two  words",
            "two",
            None,
            "",
            " ",
        ),
    ]
    actual = values(
        jaccard_clusters(documents(spark, texts), SimilarityConfig(block_rows=16))
    )
    assert actual == reference_similarity_clusters(dict(enumerate(texts)))
    assert [link_count for *_, link_count in actual[168:171]] == [1, 1, 0]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_edge_case_cluster(spark):
    docs = make_edge_case_documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, make_document(8, replace_words(VERY_LONG_TEXT, 500))],
    )
    id_counts = assert_rows_unchanged(drop_near_duplicates(docs), docs)
    assert id_counts == {-(2**63): 1, 1: 1, 4: 1, 5: 1, 6: 1, 7: 2, None: 1}


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_clusters(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_raw_rows("documents", small_dir)
    }
    assert values(near_copies(spark, small_dir)) == reference_similarity_clusters(texts)
