"""Array representations of text batches for character- and word-level NumPy operators.

Tasks process texts in chunks of about ``CHUNK_CHARS`` characters. Longer texts are never split,
so memory usage depends on the longest text rather than on the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 18
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class RaggedArray:
    """One list of values per text: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.bounds)

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce each list with ``operation`` (sum by default); empty lists reduce to zero."""
        non_empty = self.lengths > 0
        result = np.zeros(
            (len(non_empty), *self.values.shape[1:]), dtype or self.values.dtype
        )
        result[non_empty] = operation.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's distinct values in ascending order, along with their counts."""
        sorted_lists = self.holding(self.values.copy())
        for row in sorted_lists:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct = RaggedArray(
            sorted_lists.values[run_starts[:-1]],
            np.searchsorted(run_starts, self.bounds),
        )
        return distinct, np.diff(run_starts)


class CodePoints:
    """The code points of one or more texts, each terminated by a newline."""

    def __init__(self, texts: Sequence[str]):
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self._codes = np.frombuffer(encoded, np.uint32).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._codes))
        self._bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def map(self, func: Callable[[str], int], dtype: type) -> RaggedArray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return RaggedArray(lookup.take(self._codes), self._bounds)

    def words(self) -> RaggedArray:
        """Return a case-insensitive 64-bit hash of each whitespace-delimited word."""
        return hash_runs(
            self.map(
                lambda c: 0 if c.isspace() else lowercase_code_point(c) + 1, np.uint64
            )
        )


def lowercase_code_point(character: str) -> int:
    """Return the code point of the lowercased character."""
    return ord(character.lower()[0])


def hash_runs(symbols: RaggedArray) -> RaggedArray:
    """Compute a position-independent polynomial hash of each run of non-zero symbols."""
    count = len(symbols.values)
    starts, _ = find_true_runs(symbols.values != 0)
    powers = np.cumprod(np.full(count, GOLDEN_GAMMA, np.uint64))
    shifted = (
        np.add.reduceat(symbols.values * powers, starts) * powers[count - 1 - starts]
    )
    hashes = mix64(shifted * pow(GOLDEN_GAMMA, -count, 1 << 64))
    return RaggedArray(hashes, np.searchsorted(starts, symbols.bounds))


def shingles(words: RaggedArray, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Hash each window of ``width`` words. Shorter texts yield one shingle, or none if empty."""
    lengths = words.lengths
    starts = words.bounds[:-1] + width * np.arange(len(lengths))
    num_windows = len(words.values) + width * len(lengths)
    padded = np.zeros(num_windows + width, np.uint64)
    padded[spans(starts, lengths)] = words.values
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + num_windows]
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return RaggedArray(
        mix64(hashes[spans(starts, shingle_counts)]), lengths_to_offsets(shingle_counts)
    )


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, chars: int = CHUNK_CHARS
) -> Iterator[list[str]]:
    """Yield chunks of whole texts in order, mapping null to "" and invalid UTF-8 to U+FFFD."""
    chunk, size = [], 0
    for raw_text in texts.cast(pa.large_binary()).to_pylist():
        chunk.append(raw_text.decode(errors="replace") if raw_text else "")
        size += len(chunk[-1]) + 1
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, chars: int = CHUNK_CHARS
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from ``func``, which returns one value for each text in a chunk."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts, chars)])

    return F.arrow_udf(apply_in_chunks, return_type)
