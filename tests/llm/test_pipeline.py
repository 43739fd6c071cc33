"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import corpus_pipeline
from docklane.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_unchanged,
    make_document,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)

CLEAN_DOCUMENTS = [
    make_document(n, generate_text(120, n, lang), lang, source)
    for n, (lang, source) in enumerate(
        [("en", "web"), ("de", "web"), ("ru", "books")] * 10, 100
    )
]


def test_each_stage_processes_previous_stage_output(spark):
    exact_duplicate = make_document(200, CLEAN_DOCUMENTS[0]["text"].replace(" ", "\n"))
    near_duplicate = make_document(
        201, replace_words(CLEAN_DOCUMENTS[1]["text"], 1), "de"
    )
    docs = make_edge_case_documents(
        spark,
        [*EDGE_CASE_DOCUMENTS[:-1], *CLEAN_DOCUMENTS, exact_duplicate, near_duplicate],
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    id_counts_by_stage = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in filter_stages:
        result = materialize(stage(spark, docs, "not read"), name)
        id_counts_by_stage.append(assert_rows_unchanged(result, docs))
        docs = result

    original, identified, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert original - identified == {1: 1, 2: 1, 3: 1, 4: 1}
    assert identified - exact_deduped == {6: 1, None: 1, 200: 1}
    assert exact_deduped - near_deduped == {201: 1}
    assert {
        mixed[row["doc_id"]] for row in CLEAN_DOCUMENTS if row["source"] == "books"
    } == {3}
    chunks = pack(spark, docs, "not read").collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == mixed


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
    result = spark.read.parquet(str(tmp_path / "packed"))
    assert result.columns[-2:] == ["sequence_id", "offset"] and result.collect() == []
