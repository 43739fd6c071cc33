"""Tests for the quality and toxicity classifiers."""

import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docklane.llm import queries
from docklane.llm.corpus import read_documents, read_labels
from docklane.llm.quality import FactorisationMachine, QualityModel, fit_machine
from docklane.llm.texts import RaggedArray, lengths_to_offsets
from docklane.llm.toxicity import ToxicityModel, hash_subwords
from docklane.llm.training import SparseRows
from tests.comparison import read_raw_rows, values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    labels,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.slopes import assert_gradients, log_loss

QUERIES = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]

# A nonsense word used as a placeholder for an insult.
INSULT = "blorvax"


def sparse(dense: np.ndarray) -> SparseRows:
    rows, columns = dense.nonzero()
    return SparseRows(
        RaggedArray(columns, lengths_to_offsets((dense != 0).sum(axis=1))),
        dense[rows, columns],
    )


@pytest.fixture
def dense() -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.vstack([rng.random((5, 9)) * (rng.random((5, 9)) < 0.6), np.zeros(9)])


def collect_scores(scored_df) -> list[float]:
    return [score for _, score in values(scored_df, "doc_id", "score")]


def test_factorisation_machine_logits_and_gradients_match_reference(dense):
    rng = np.random.default_rng(1)
    targets = np.arange(6) % 2
    model = FactorisationMachine(*(rng.normal(size=shape) for shape in (1, 9, (3, 9))))
    pair_weights = model.factors.T @ model.factors
    interactions = sum(
        pair_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(9), 2)
    )
    features = sparse(dense)
    assert model.logits(features) == pytest.approx(
        model.bias + dense @ model.weights + interactions
    )
    assert_gradients(
        lambda: log_loss(model.logits(features), targets),
        [model.bias, model.weights, model.factors],
        model.gradients(features, targets, decay=0),
    )


def test_factorisation_machine_learns_xor():
    features = np.tile(
        [[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]], (100, 1)
    )
    targets = np.tile([False, True, True, False], 100)
    assert (
        (fit_machine(sparse(features), targets, 4).logits(sparse(features)) > 0)
        == targets
    ).all()


def test_quality_model_learns_from_metadata(spark):
    rows = [
        make_document(n, "the same text", source=("spam", None)[n % 2])
        for n in range(40)
    ]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    scores = collect_scores(
        QualityModel.fit(docs_df, labels_df, metadata=["source"]).score(docs_df)
    )
    assert max(scores[::2]) < 0.1 and min(scores[1::2]) > 0.9


def test_spam_at_end_of_long_text_lowers_quality_score(spark, medium_dir):
    labels_df = read_labels(spark, medium_dir).withColumnRenamed("quality", "label")
    model = QualityModel.fit(read_documents(spark, medium_dir), labels_df)
    high_quality_ids = {
        row["doc_id"] for row in read_raw_rows("labels", medium_dir) if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_raw_rows("documents", medium_dir)
        if row["doc_id"] in high_quality_ids
    ]
    text = max(texts, key=len)
    clean_score, spam_score = collect_scores(
        model.score(documents(spark, [text, text + " BUY!!" * 60_000]))
    )
    assert spam_score < 0.3 < clean_score


def test_hash_subwords_includes_whole_words_and_padded_ngrams():
    def count_subwords(word: str) -> int:
        return 1 + sum(max(len(word) + 3 - size, 0) for size in (3, 4, 5, 6))

    hashes, reordered_hashes, punctuation_hashes = hash_subwords(
        ["a be, Kind-Words", "words kind BE a", "?!"]
    )
    assert sorted(hashes) == sorted(reordered_hashes)
    assert len(set(hashes)) == sum(map(count_subwords, ["a", "be", "kind", "words"]))
    assert len(punctuation_hashes) == 0


def test_toxicity_gradients_match_finite_differences(dense):
    rng = np.random.default_rng(2)
    is_toxic = np.arange(6) % 2 == 1
    features = sparse(dense / 50)
    model = ToxicityModel(
        *(rng.normal(size=shape) for shape in ((4, 9), (2, 4), (2, 1)))
    )
    assert_gradients(
        lambda: log_loss(np.diff(model.logits(features), axis=0)[0], is_toxic),
        [model.embeddings, model.classes, model.bias],
        model.gradients(features, is_toxic, decay=0),
    )


def test_detects_toxicity_in_unseen_misspellings_and_at_end_of_long_text(spark):
    texts = [generate_text(50, n) + f" {INSULT}" * (n % 4 == 0) for n in range(400)]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    misspelt = [
        f"{generate_text(12, 'new')} {word}"
        for word in ("blorvaks", "BLORRVAX", "bl0rvax")
    ]
    long_text = generate_text(50_000, "late") + f" {INSULT}" * 2_000
    clean_score, *toxic_scores = collect_scores(
        model.score(documents(spark, [generate_text(12, "new"), *misspelt, long_text]))
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.5


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_scores_edge_cases_and_defaults_to_half_without_training_data(spark, kind):
    docs_df = make_edge_case_documents(spark)
    labels_df = labels(
        spark, [(1, 0), (2, 0), (5, 1), (6, 1), (6, 0), (7, None), (None, 1), (99, 1)]
    )
    model = kind.fit(docs_df, labels_df)
    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns
    actual = values(scored_df, "text", "score")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert (
        len(set(actual)) == len(dict(actual)) and dict(actual)[None] == dict(actual)[""]
    )

    assert model.score(docs_df.limit(0)).collect() == []
    assert set(
        collect_scores(kind.fit(docs_df.limit(0), labels_df).score(docs_df))
    ) == {0.5}


@pytest.mark.parametrize(("query", "label", "threshold"), QUERIES)
def test_held_out_recall_is_high_for_both_classes(
    spark, samples, query, label, threshold
):
    # The smaller datasets hold out too few toxic documents to measure recall.
    large_dir = str(samples / "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_raw_rows("labels", large_dir)
    }
    rows = query(spark, large_dir).collect()
    assert len(rows) == len(read_raw_rows("documents", large_dir))
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for expected in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == expected
        ]
        assert predictions.count(expected) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize("query", [query for query, *_ in QUERIES])
def test_scores_are_independent_of_held_out_labels_lang_and_source(
    spark, small_dir, tmp_path, query
):
    def flip_held_out_labels(row: dict) -> dict:
        held_out = zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        return row | {name: row[name] ^ held_out for name in ("quality", "toxic")}

    modified_tables = {
        "labels": list(map(flip_held_out_labels, read_raw_rows("labels", small_dir))),
        "documents": [
            r | {"lang": None, "source": "x"}
            for r in read_raw_rows("documents", small_dir)
        ],
    }
    for name, rows in modified_tables.items():
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), tmp_path / f"{name}.parquet"
        )
    assert collect_scores(query(spark, str(tmp_path))) == collect_scores(
        query(spark, small_dir)
    )
