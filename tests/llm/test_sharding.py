"""Tests for sharding by sampled range boundaries."""

import zlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from docklane.llm.queries import document_shards
from docklane.llm.sharding import assign_shards, write_shards
from tests.comparison import read_raw_rows, values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, make_edge_case_documents


def size_of(text: str | None) -> int:
    return len((text or "").encode()) + 16


def group_by_shard(rows: list) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_balances_shard_bytes_and_splits_only_oversized_groups(spark):
    rng = Random(0)
    texts = ["hot" * 20] * 4_000 + [
        f"{n} {'é' * rng.randrange(60)}" for n in range(4_000)
    ] * 2
    docs = documents(spark, texts)
    sharded_rows = assign_shards(docs, 10).collect()
    shard_sizes = [
        sum(size_of(row.text) for row in rows)
        for rows in group_by_shard(sharded_rows).values()
    ]
    assert shard_sizes == pytest.approx([sum(map(size_of, texts)) / 10] * 10, rel=0.004)

    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert sorted(assign_shards(docs.repartition(5), 10).collect()) == sorted(
        sharded_rows
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(
        spark, EDGE_CASE_DOCUMENTS + EDGE_CASE_DOCUMENTS[5:6] * 50
    )
    sharded_df = assign_shards(docs, 40)
    assert group_by_shard(sharded_df.collect()).keys() <= set(range(40))
    assert values(sharded_df.drop("shard", "slot")) == values(docs.drop("shard"))
    assert assign_shards(documents(spark, []), 40).collect() == []


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    docs = documents(spark, [f"text {n}" for n in range(300)])
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, *docs.columns) == values(docs)
    assert group_by_shard(written_df.collect()).keys() == {0, 1, 2}
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_query_balances_forty_shards_within_max_document_size(spark, medium_dir):
    expected = [
        (row["doc_id"], size_of(row["text"]), zlib.crc32(row["text"].encode()), "bytes")
        for row in read_raw_rows("documents", medium_dir)
    ]
    sharded_rows = document_shards(spark, medium_dir).collect()
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)
    doc_sizes = [row.size for row in sharded_rows]
    shard_sizes = [
        sum(row.size for row in rows) for rows in group_by_shard(sharded_rows).values()
    ]
    assert shard_sizes == pytest.approx([sum(doc_sizes) / 40] * 40, abs=max(doc_sizes))
