"""Document fingerprinting with one-permutation MinHash.

Every shingle is hashed once, and each bin keeps the minimum hash assigned to it (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest
bits of each bin are stored, and similarity estimates are corrected for the resulting random
collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docklane.llm.texts import (
    GOLDEN_GAMMA,
    SHINGLE_WORDS,
    CodePoints,
    RaggedArray,
    mix64,
    make_text_udf,
    shingles,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
# Fingerprints are compared in words of this many bytes, the most that always fit a signed bigint.
_WORD_BYTES = 7


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints of ``bins * bits`` bits over shingles of ``width`` words.

    Case and whitespace differences are ignored. A text shorter than ``width`` words is a single
    shingle. Null, empty and blank texts share one fingerprint, which is similar only to itself.
    ``fingerprint`` and ``likeness`` return column expressions that depend only on their arguments
    and require no shuffle.
    """

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 8 or self.bins % 8:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a positive multiple of 8."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of ``text`` as a binary column."""
        probes = self.probe_orders()
        probe_ranks = np.argsort(probes, axis=1).T.astype(np.int32, order="C")

        def fingerprint_batch(texts: list[str]) -> pa.Array:
            min_hashes = self._least_per_bin(
                shingles(CodePoints(texts).words(), self.width)
            )
            return self._packed(_densify(min_hashes, probes, probe_ranks))

        return make_text_udf(fingerprint_batch, "binary")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        starts = range(1, self.bins * self.bits // 8 + 1, _WORD_BYTES)
        xor_words = (
            _word(left, start).bitwiseXOR(_word(right, start)) for start in starts
        )
        num_mismatches = sum(map(self._unequal_bins, xor_words))
        similarity = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            F.isnotnull(left) & F.isnotnull(right), F.greatest(similarity, F.lit(0.0))
        )

    def probe_orders(self) -> np.ndarray:
        """Return each bin's probe sequence: a permutation of all bins that starts with itself."""
        sort_keys = mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        sort_keys = sort_keys.reshape(self.bins, self.bins)
        np.fill_diagonal(sort_keys, 0)
        return np.argsort(sort_keys, axis=1)

    def _least_per_bin(self, hashes: RaggedArray) -> np.ndarray:
        min_hashes = np.full((len(hashes.lengths), self.bins), _EMPTY_BIN, np.uint64)
        bin_indices = ((hashes.values >> 32) * self.bins >> 32).astype(np.intp)
        np.minimum.at(
            min_hashes.reshape(-1),
            hashes.owners * self.bins + bin_indices,
            hashes.values,
        )
        return min_hashes

    def _packed(self, values: np.ndarray) -> pa.Array:
        # Salt by bin index so that bins densified from the same source bin collide independently.
        salted = mix64(values + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA)
        low_bits = salted.astype(np.uint8).reshape(len(values), -1, 8 // self.bits) & (
            2**self.bits - 1
        )
        packed = sum(
            low_bits[..., slot] << slot * self.bits for slot in range(8 // self.bits)
        )
        return pa.array([row.tobytes() for row in packed], pa.binary())

    def _unequal_bins(self, differing_bits: Column) -> Column:
        shifted = (F.shiftright(differing_bits, shift) for shift in range(self.bits))
        low_bit_mask = sum(1 << shift for shift in range(0, 8 * _WORD_BYTES, self.bits))
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
        )


def _word(fingerprint: Column | str, start: int) -> Column:
    return F.conv(F.hex(F.substring(fingerprint, start, _WORD_BYTES)), 16, 10).cast(
        "bigint"
    )


def _densify(
    min_hashes: np.ndarray, probes: np.ndarray, probe_ranks: np.ndarray
) -> np.ndarray:
    """Fill empty bins in place; ``probe_ranks[j, i]`` is bin j's index in bin i's probe sequence."""
    bin_indices = np.arange(len(probes))
    for row in min_hashes:
        filled_bins = np.flatnonzero(row != _EMPTY_BIN)
        if 0 < len(filled_bins) < len(row):
            row[:] = row[probes[bin_indices, probe_ranks[filled_bins].min(axis=0)]]
    return min_hashes
