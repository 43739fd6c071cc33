"""Tests that vectorized text operations match plain Python string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docklane.llm.texts import CodePoints, chunk_texts, shingles
from tests.llm.samples import shingle_set

TEXTS = st.lists(st.text("abAé😀\x00 \n ", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_position_independent_and_collision_free(texts):
    batch_hashes = [hashes.tolist() for hashes in CodePoints(texts).words()]
    assert batch_hashes == [
        CodePoints([text]).words().values.tolist() for text in texts
    ]
    words = [word for text in texts for word in text.lower().split()]
    pairs = set(zip(words, sum(batch_hashes, []), strict=True))
    assert len(pairs) == len(set(words)) == len({word_hash for _, word_hash in pairs})


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_intersections_match_reference(texts, width):
    distinct, counts = shingles(CodePoints(texts).words(), width).counted()
    hashed_sets = [set(hashes) for hashes in distinct]
    reference_sets = [shingle_set(text, width) for text in texts]
    assert distinct.lengths.tolist() == list(map(len, reference_sets))
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected
    assert (counts > 0).all()


def test_chunk_texts_preserves_order_without_splitting_texts():
    # The last value is invalid UTF-8.
    raw_texts = pa.array([b"ab", None, b"a long one", b"\xff"])
    assert list(chunk_texts(raw_texts, chars=4)) == [["ab", ""], ["a long one"], ["�"]]
