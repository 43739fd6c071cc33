"""Tests for one-permutation MinHash fingerprints."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docklane.llm.fingerprints import Fingerprinter
from docklane.llm.texts import GOLDEN_GAMMA, CodePoints, mix64, shingles
from tests.comparison import values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    documents,
    replace_words,
    jaccard_similarity,
    make_edge_case_documents,
    generate_text,
    shingle_set,
)
from tests.made_up import make_df


def reference_fingerprint(fingerprinter: Fingerprinter, text: str) -> bytes:
    min_hash_by_bin = {}
    for shingle_hash in sorted(shingles(CodePoints([text]).words()).values.tolist()):
        min_hash_by_bin.setdefault(
            (shingle_hash >> 32) * fingerprinter.bins >> 32, shingle_hash
        )
    packed = 0
    for bin_index, probes in enumerate(fingerprinter.probe_orders().tolist()):
        min_hash = next(
            min_hash_by_bin[probe] for probe in probes if probe in min_hash_by_bin
        )
        salted = mix64(
            np.array([(min_hash + bin_index * GOLDEN_GAMMA) % 2**64], np.uint64)
        ).item()
        packed |= salted % 2**fingerprinter.bits << bin_index * fingerprinter.bits
    return packed.to_bytes(fingerprinter.bins * fingerprinter.bits // 8, "little")


def compute_similarities(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple]
) -> list[float]:
    pairs_df = make_df(
        spark, "n int, one string, other string", [(n, *p) for n, p in enumerate(pairs)]
    )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    return [estimate for _, estimate in values(pairs_df.select("n", similarity))]


@pytest.mark.parametrize("method", [Fingerprinter(), Fingerprinter(bins=24, bits=1)])
def test_densification_and_bit_packing_match_reference(spark, method):
    texts = [generate_text(num_words) for num_words in (1, 6, 40, 3_000)]
    actual = values(
        documents(spark, texts).select("doc_id", method.fingerprint("text"))
    )
    assert actual == [
        (n, reference_fingerprint(method, text)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, bits):
    pairs = [
        (
            generate_text(num_words, n),
            replace_words(generate_text(num_words, n), num_edits, n),
        )
        for num_words, num_edits in [(20, 1), (1_500, 30), (1_500, 200)]
        for n in range(100)
    ]
    expected = [jaccard_similarity(*map(shingle_set, pair)) for pair in pairs]
    errors = np.subtract(
        compute_similarities(spark, Fingerprinter(bits=bits), pairs), expected
    ).reshape(3, -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.02
    assert errors.std(axis=1).max() < 0.08 / bits**0.5


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(300)]
    assert max(compute_similarities(spark, Fingerprinter(), pairs)) < 0.1


def test_fingerprints_handle_edge_case_texts(spark):
    fingerprinter = Fingerprinter()
    shared_prefix_text = VERY_LONG_TEXT[: len(VERY_LONG_TEXT) // 2] + generate_text(
        30_000, "other end"
    )
    pairs = [
        (None, ""),
        (" \n", ""),
        ("A  b", "a\nb"),
        (None, "words"),
        (VERY_LONG_TEXT, shared_prefix_text),
    ]
    assert compute_similarities(spark, fingerprinter, pairs) == pytest.approx(
        [1, 1, 1, 0, 1 / 3], abs=0.07
    )

    fingerprints_df = make_edge_case_documents(spark).withColumn(
        "print", fingerprinter.fingerprint("text")
    )
    assert values(fingerprints_df.select(F.length("print"))) == [(128,)] * len(
        EDGE_CASE_DOCUMENTS
    )
    similarity_to_null = fingerprinter.likeness("print", F.lit(None).cast("binary"))
    assert set(values(fingerprints_df.select(similarity_to_null))) == {(None,)}
    assert (
        documents(spark, []).select(fingerprinter.fingerprint("text")).collect() == []
    )
