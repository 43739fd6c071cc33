"""Tests for tokenization, chunking and best-fit sequence packing."""

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docklane.llm import tokens
from docklane.llm.packing import (
    pack_pieces,
    pack_documents,
    min_additional_sequences,
    build_training_sequences,
)
from docklane.llm.queries import VOCABULARY_FILE, packed_pieces
from docklane.llm.tokens import Encoder, resolve_tokenizer_path
from tests.comparison import read_raw_rows, values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import make_df


def reference_chunks(rows: list[dict], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    chunks = []
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunks.append(
                (
                    row["doc_id"],
                    start // capacity,
                    start,
                    len(chunk),
                    checksum,
                    tuple(chunk),
                )
            )
    return chunks


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return len(free_capacities)


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_chunks_df(spark, lengths: list[int | None]):
    return make_df(spark, "size int, length bigint", list(enumerate(lengths)))


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    encoder = Encoder(tokenizer.to_str())
    rng = Random(0)
    parts = [
        *" \t\n\x0b\x1c\x85 ́'sΣİß1.😀",
        "It",
        "<|endoftext|>",
        "e",
        "x" * 70,
        *"J\u030c,!  ",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(5_000)] + [
        "",
        generate_text(300),
    ]
    texts += [
        " ".join(f"a{chr(n)}{chr(ascii_code)}" for ascii_code in range(32, 128))
        for n in range(256)
    ]
    for text, encoded in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoded, np.uint32).tolist() == expected
    assert len(encoder) <= 40 and encoder.by_word == (vocabulary == VOCABULARY_FILE)


def test_min_additional_sequences_accounts_for_token_and_chunk_counts():
    def count_additional_sequences(
        chunk_lengths: list[int], free_capacities: list[int]
    ) -> int:
        histograms = [
            np.bincount(sizes, minlength=11)
            for sizes in (chunk_lengths, free_capacities)
        ]
        return min_additional_sequences(np.array(histograms))

    assert count_additional_sequences([3, 3, 2, 2, 1], [0]) == 2
    assert count_additional_sequences([4] * 10, [0]) == 5
    assert count_additional_sequences([4] * 10, [9, 3, 3, 3]) == 4
    assert count_additional_sequences([5], [5]) == 0


def test_packing_selects_best_fit_with_minimum_lane_size(spark):
    packed_rows = pack_pieces(
        make_chunks_df(spark, [90, 80, 70, 60, 39, 19, 8]), 100, lane_rows=1
    ).collect()
    sequence_by_length = {row.length: row.sequence_id for row in packed_rows}
    assert validate_and_count_sequences(packed_rows, 100) == 4
    assert [sequence_by_length[n] for n in (39, 19, 8)] == [
        sequence_by_length[n] for n in (60, 80, 90)
    ]


@pytest.mark.parametrize("common", [None, 1, 70])
def test_parallel_packing_is_within_tolerance_of_sequential_best_fit(spark, common):
    rng = Random(1)
    lengths = [min(int(rng.lognormvariate(3.3, 0.9)) + 1, 200) for _ in range(2_000)]
    lengths += [common] * 1_000 if common else []
    packed_rows = pack_pieces(
        make_chunks_df(spark, lengths), 200, lane_rows=500
    ).collect()
    assert sorted((row.size, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(
        packed_rows, 200
    ) <= 1.005 * best_fit_decreasing(lengths, 200)


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = make_chunks_df(spark, [5, 3, 2] * 40)
    assert values(pack_pieces(chunks_df, 10, lane_rows=50)) == values(
        pack_pieces(chunks_df.repartition(7), 10, 50)
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_chunks_df(spark, [length]), 10)


def test_edge_case_rows_round_trip_through_packing(spark):
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE)
    unpacked = Counter()
    for row in build_training_sequences(
        make_edge_case_documents(spark), tokenizer_path, 512, 1
    ).collect():
        assert len(row.ids) <= 512
        unpacked.update(tuple(chunk) for chunk in np.split(row.ids, row.offsets[1:]))
    assert unpacked == Counter(
        chunk[-1] for chunk in reference_chunks(EDGE_CASE_DOCUMENTS, 512)
    )
    assert pack_documents(documents(spark, []), tokenizer_path, 512, 1).collect() == []


def test_query_packs_all_chunks_within_best_fit_sequence_count(spark, small_dir):
    packed_rows = packed_pieces(spark, small_dir).collect()
    expected = reference_chunks(read_raw_rows("documents", small_dir), 4096)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        chunk[:5] for chunk in expected
    )
    assert validate_and_count_sequences(packed_rows, 4096) <= best_fit_decreasing(
        [row.length for row in packed_rows], 4096
    )
