"""Tests for exact deduplication and the digest index."""

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from docklane.llm.dedup import DigestIndex, compute_digests, drop_exact_duplicates
from docklane.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.comparison import assert_same_rows, read_raw_rows, values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    assert_rows_unchanged,
    make_document,
    documents,
    make_edge_case_documents,
)


def test_index_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    index_dir = tmp_path / "it's an index"

    def deduplicate_batch(*rows: dict) -> list[int]:
        index = DigestIndex(spark, str(index_dir), buckets=len(rows))
        return values(drop_exact_duplicates(documents(spark, rows), index), "doc_id")

    first_batch = [
        make_document(5, "a b"),
        make_document(6, "a\r\n\tb"),
        *(make_document(n, str(n)) for n in (7, 8)),
    ]
    second_batch = [
        make_document(1, "a  b"),
        make_document(3, "new"),
        make_document(2, "new"),
    ]
    assert [deduplicate_batch(*first_batch), deduplicate_batch(*second_batch)] == [
        [5, 7, 8],
        [2],
    ]
    assert [deduplicate_batch(*second_batch), deduplicate_batch(*first_batch)] == [
        [2],
        [5, 7, 8],
    ]

    assert DigestIndex(spark, str(index_dir)).table.buckets == 4
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in index_dir.glob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_lookup_uses_sort_merge_anti_join_without_shuffling_index(spark):
    index = DigestIndex(spark, buckets=5)
    digests_df = compute_digests(documents(spark, ["a", "b"]))
    index.add(digests_df)
    plan = index.unseen(digests_df)._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin.*LeftAnti", plan)
    index_side = plan.split("FileScan parquet")[1:]
    assert "Exchange" not in "".join(index_side) and "Bucketed: true" in index_side[-1]


def test_keeps_one_unmodified_row_per_edge_case_text(spark):
    docs_df = make_edge_case_documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            make_document(8, VERY_LONG_TEXT),
            make_document(9, f"{VERY_LONG_TEXT}."),
        ],
    )
    counts_by_id = assert_rows_unchanged(drop_exact_duplicates(docs_df), docs_df)
    assert counts_by_id == {
        -(2**63): 1,
        1: 1,
        3: 1,
        4: 1,
        5: 1,
        6: 1,
        7: 2,
        9: 1,
        None: 1,
    }
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_copies_matches_reference_sql(spark, small_dir, tmp_path):
    whitespace_cases = [
        None,
        "",
        " ",
        "\n\n",
        "a b",
        "a\x0b\x0cb",
        " a b",
        "a b",
        "A b",
        "a\x1cb",
    ]
    rows = read_raw_rows("documents", small_dir) + [
        make_document(-1 - n, t) for n, t in enumerate(whitespace_cases)
    ]
    rows += [
        make_document(2**62 + n, text) for n, text in enumerate(whitespace_cases * 12)
    ]
    table = documents(spark, rows).toArrow()
    pq.write_table(table, Path(tmp_path, "documents.parquet"))
    with duckdb.connect() as conn:
        expected = (
            conn.register("documents", table).sql(EXACT_COPIES_SQL).to_arrow_table()
        )
    assert_same_rows(exact_copies(spark, str(tmp_path)), expected)
