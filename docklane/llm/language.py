"""Language identification by cross-parsing entropy.

A text is split into the longest phrases that occur in a sample of each language. A phrase is
encoded as its offset in the sample and its length, so the phrase count times the bits per phrase
estimates the cross-entropy (Ziv and Merhav, 1993). The language with the fewest bits is predicted.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.llm.automaton import CrossParser
from docklane.llm.corpus import labelled_sample
from docklane.llm.texts import (
    CodePoints,
    RaggedArray,
    lengths_to_offsets,
    chunk_texts,
    lowercase_code_point,
    make_text_udf,
    spans,
)

UNDETERMINED = "und"

# Texts are parsed in vectorized blocks of this many symbols; phrases never cross block boundaries.
BLOCK_SIZE = 256

_UNKNOWN, _GAP, _FIRST_LETTER = range(3)
_PASSAGE_WORDS = 8
_TOTAL_SYMBOL_BUDGET = 1_000_000
_MAX_LANGUAGES = 1_000
_OVERSAMPLING_FACTOR = 16
_CHUNK_CHARS = 1 << 20
# Softmax temperature: phrase encoding is inefficient, so this many bits scale the odds by e.
_BITS_PER_NAT = 16


def _normalize_word_separators(symbols: RaggedArray, separator: int) -> RaggedArray:
    """Keep one ``separator`` after each word and remove all other separators."""
    is_letter = symbols.values != separator
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    return RaggedArray(
        symbols.values.take(keep_indices), np.searchsorted(keep_indices, symbols.bounds)
    )


def _split_passages(texts: list[str]) -> Iterable[set[str]]:
    """Yield each text's distinct lowercase passages of up to ``_PASSAGE_WORDS`` words."""
    separator = ord(" ")
    for code_points in CodePoints(texts).map(
        lambda c: lowercase_code_point(c) if c.isalpha() else separator, np.uint32
    ):
        words = code_points.tobytes().decode("utf-32-le").split()
        starts = range(0, len(words), _PASSAGE_WORDS)
        yield {
            " ".join([*words[start : start + _PASSAGE_WORDS], ""]) for start in starts
        }


def _sample_passages(labelled_docs: pa.Table, max_symbols: int) -> dict[str, str]:
    """Build a sample for each language from distinct passages drawn across its texts.

    Passages shared by multiple languages, such as boilerplate, have the lowest priority.
    """
    by_language = defaultdict(set)
    passage_sets = (
        passages
        for chunk in chunk_texts(labelled_docs["text"])
        for passages in _split_passages(chunk)
    )
    for language, passages in zip(labelled_docs["label"].to_pylist(), passage_sets):
        by_language[language] |= passages
    passage_counts = Counter(
        passage for passages in by_language.values() for passage in passages
    )

    def sort_key(passage: str) -> tuple:
        return passage_counts[passage], zlib.crc32(passage.encode()), passage

    return {
        name: "".join(sorted(passages, key=sort_key))[:max_symbols]
        for name, passages in by_language.items()
        if passages
    }


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one parser per entry in ``names`` and a shared byte alphabet."""

    names: tuple[str, ...]
    alphabet: Mapping[int, int]
    parsers: tuple[CrossParser, ...]
    bits_per_phrase: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_rows: int = 500, max_symbols: int = 40_000
    ) -> LanguageModel:
        """Fit a model on the ``text`` of ``docs``, using non-null ``lang`` values as labels.

        Each language keeps up to ``max_symbols`` symbols from a ``labelled_sample`` of ``max_rows``
        documents. To bound model size, up to 1,000 languages share a budget of one million symbols.
        """
        labels = docs.select("doc_id", F.col("lang").alias("label"))
        labels = labels.filter(F.col("label") != UNDETERMINED)
        num_languages = labels.select("label").distinct().count()
        if num_languages > _MAX_LANGUAGES:
            raise ValueError(
                f"lang has {num_languages} values, too many to be names of languages."
            )
        symbols_per_language = min(
            max_symbols, _TOTAL_SYMBOL_BUDGET // max(num_languages, 1)
        )
        texts = docs.select("doc_id", "text")
        max_chars = _OVERSAMPLING_FACTOR * symbols_per_language
        labelled_docs = labelled_sample(
            texts, labels, max_rows, max_chars, per_label=True
        )
        return cls.of(_sample_passages(labelled_docs, symbols_per_language))

    @classmethod
    def of(cls, samples: Mapping[str, str]) -> LanguageModel:
        """Build a model from one sample of lowercase words per language.

        With more than 254 distinct letters, the rarest reuse the byte codes of the less common half.
        """
        names = tuple(sorted(samples))
        letter_counts = Counter(
            "".join(samples[name] for name in names).replace(" ", "")
        )
        alphabet = {
            ord(letter): code if code < 256 else 128 + code % 128
            for code, (letter, _) in enumerate(
                letter_counts.most_common(), _FIRST_LETTER
            )
        }
        encoded_samples = [
            [alphabet.get(ord(char), _GAP) for char in samples[name]] for name in names
        ]
        parsers = tuple(
            CrossParser.of(np.array(sample, np.uint8)) for sample in encoded_samples
        )
        return cls(
            names,
            alphabet,
            parsers,
            np.log2([len(sample) * BLOCK_SIZE for sample in encoded_samples]),
        )

    def symbols(self, texts: list[str]) -> RaggedArray:
        """Encode the letters of each text as bytes, with a separator after each word."""

        def encode_char(character: str) -> int:
            return (
                self.alphabet.get(lowercase_code_point(character), _UNKNOWN)
                if character.isalpha()
                else _GAP
            )

        return _normalize_word_separators(
            CodePoints(texts).map(encode_char, np.uint8), _GAP
        )

    def parse(self, symbols: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's block sizes and each block's phrase count per language."""
        block_offsets = lengths_to_offsets(-(-symbols.lengths // BLOCK_SIZE))
        positions = spans(block_offsets[:-1] * BLOCK_SIZE, symbols.lengths)
        padded = np.full(block_offsets[-1] * BLOCK_SIZE, _UNKNOWN, np.uint8)
        padded[positions] = symbols.values
        block_matrix = padded.reshape(-1, BLOCK_SIZE).T.copy()
        block_sizes = np.bincount(positions // BLOCK_SIZE)
        phrase_counts = [
            parser.phrases(block_matrix) - (BLOCK_SIZE - block_sizes)
            for parser in self.parsers
        ]
        return RaggedArray(block_sizes, block_offsets), np.transpose(phrase_counts)

    def _winners(self, symbols: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's lowest-cost language and its size-weighted mean block probability."""
        block_sizes, phrase_counts = self.parse(symbols)
        bits = phrase_counts * self.bits_per_phrase
        best_indices = block_sizes.holding(bits).reduce().argmin(axis=1)
        odds = np.exp((bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_NAT)
        probabilities = odds[
            np.arange(len(odds)), best_indices[block_sizes.owners]
        ] / odds.sum(axis=1)
        return best_indices, block_sizes.holding(
            block_sizes.values * probabilities
        ).reduce() / np.maximum(symbols.lengths, 1)

    def guess(self, texts: list[str]) -> pa.StructArray:
        """Predict ``lang_pred`` and ``score`` for each text."""
        symbols = self.symbols(texts)
        best_indices, confidence = self._winners(symbols) if self.names else (-1, 0)
        known_counts = symbols.holding(symbols.values > _GAP).reduce(dtype=np.int32)
        letter_counts = symbols.holding(symbols.values != _GAP).reduce(dtype=np.int32)
        best_indices = np.where(letter_counts > 0, best_indices, -1)
        score = confidence * known_counts / np.maximum(letter_counts, 1)
        names = pa.array(
            np.array([*self.names, UNDETERMINED], object)[best_indices], pa.string()
        )
        return pa.StructArray.from_arrays(
            [names, pa.array(score)], ["lang_pred", "score"]
        )

    def _guess_column(self) -> Column:
        return make_text_udf(
            self.guess, "lang_pred string, score double", _CHUNK_CHARS
        )("text")

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, using the full text and no other column.

        ``score`` estimates the fraction of the text in the predicted language; out-of-vocabulary
        letters lower it. Ties are broken by language name. The result is ``und`` with score 0 if
        the text is null or has no letters, or if the model has no languages. Empty input produces
        empty output.
        """
        prediction = self._guess_column()
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.45) -> DataFrame:
        """Filter to rows scoring at least ``min_score``; the default keeps evenly bilingual texts."""
        return docs.filter(self._guess_column()["score"] >= min_score)
