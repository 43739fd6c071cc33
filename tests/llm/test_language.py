"""Tests for cross-parsing and language identification."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docklane.llm.automaton import CrossParser, build_suffix_automaton
from docklane.llm.language import BLOCK_SIZE, LanguageModel
from docklane.llm.queries import document_languages
from tests.comparison import read_raw_rows, values
from tests.llm.samples import (
    SYLLABLES,
    assert_rows_unchanged,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)


def reference_phrase_count(text: str, sample: str) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        make_document(n, generate_text(80, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return LanguageModel.fit(documents(spark, rows))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_suffix_automaton_finds_longest_matches(sample, text):
    sample_bytes, text_bytes = (
        np.frombuffer(value.encode(), np.uint8) for value in (sample, text)
    )
    assert CrossParser.of(sample_bytes).phrases(
        text_bytes[:, None]
    ) == reference_phrase_count(text, sample)
    assert len(build_suffix_automaton(sample_bytes.tolist())) <= 2 * len(sample)


def test_parse_covers_all_blocks_of_each_text():
    sample = generate_text(200) + " "
    english_model = LanguageModel.of({"en": sample})
    texts = [generate_text(num_words, "other") for num_words in (1, 300, 45)]
    expected = [
        sum(
            reference_phrase_count(f"{text} "[start : start + BLOCK_SIZE], sample)
            for start in range(0, 9_000, BLOCK_SIZE)
        )
        for text in texts
    ]
    unnormalized_texts = [f"  {text.upper().replace(' ', ', 1 ')}!" for text in texts]
    blocks, phrase_counts = english_model.parse(
        english_model.symbols(unnormalized_texts)
    )
    assert blocks.holding(phrase_counts[:, 0]).reduce().tolist() == expected


def test_classifies_short_texts_and_scores_long_texts_in_full(model):
    texts = [generate_text(4, "short", lang) for lang in SYLLABLES]
    en_text = generate_text(3_000, "start", "en")
    de_text = generate_text(9_000, "end", "de")
    languages, scores = (
        column.to_pylist()
        for column in model.guess([*texts, en_text + de_text]).flatten()
    )
    assert languages == [*SYLLABLES, "de"]
    assert scores == pytest.approx(
        [1, 1, 1, len(de_text) / len(en_text + de_text)], abs=0.01
    )
    assert model.guess(["", "1"]).field("lang_pred").to_pylist() == ["und", "und"]


def test_breaks_ties_alphabetically_and_supports_large_alphabets():
    tied_model = LanguageModel.of({"b": "one two ", "a": "one two "})
    assert tied_model.guess(["two"]).to_pylist() == [{"lang_pred": "a", "score": 0.5}]
    ideographs = "".join(chr(0x4E00 + n * 7 % 900) for n in range(900))
    large_alphabet_model = LanguageModel.of(
        {"en": generate_text(150), "zh": ideographs}
    )
    predictions = large_alphabet_model.guess(
        [ideographs[500:520], generate_text(9, "new")]
    )
    assert predictions.field("lang_pred").to_pylist() == ["zh", "en"]


def test_edge_case_rows_are_identified_or_undetermined(spark, model):
    docs = make_edge_case_documents(spark)
    actual = values(
        model.identify(docs).filter("doc_id > 0"), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in actual] == ["und"] * 4 + [
        "en",
        "de",
        "de",
        "en",
        "en",
    ]
    assert [round(score, 2) for *_, score in actual] == [0] * 4 + [1] * 5
    assert assert_rows_unchanged(model.keep_identified(docs), docs).keys() >= {
        None,
        5,
        6,
        7,
    }
    assert model.identify(docs.limit(0)).collect() == []


def test_filters_out_texts_without_known_script(spark, model):
    docs = documents(
        spark, ["γλώσσα άγνωστη εντελώς", None, "123", generate_text(5, "kept")]
    )
    assert values(model.keep_identified(docs), "doc_id") == [3]


def test_fit_handles_edge_case_rows_and_empty_input(spark):
    assert LanguageModel.fit(make_edge_case_documents(spark)).names == ("de", "en")
    empty_model = LanguageModel.fit(documents(spark, []))
    assert empty_model.guess(["some words"]).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_raw_rows("documents", medium_dir)
    }
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
