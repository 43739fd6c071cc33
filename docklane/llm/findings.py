"""Extraction of candidate secrets from text: regex rule matches and other key-like strings."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from docklane.llm.charnet import CONTEXT_CHARS, Candidate
from docklane.llm.texts import CodePoints, make_text_udf, find_true_runs

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
KINDS = (*RULES, LEARNED)

_MIN_CANDIDATE_LENGTH = 8
_OTHER, _SIGN, _LOWER, _UPPER, _DIGIT = range(5)
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_CANDIDATES_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | dict.fromkeys(Candidate._fields, pa.string()))
)

# Known non-secret formats: numbers, UUIDs, and short concatenations of words or numbers.
_BENIGN_PATTERNS = (
    r"[0-9+/_-]+",
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"([A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[0-9]++|[+/_-]++){1,6}",
)


def _classify_char(character: str) -> int:
    if character.isascii() and character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return _SIGN if character in "+/_-" else _OTHER


def find_rule_matches(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for the leftmost, non-overlapping matches of each rule.

    An assignment match starts at its keyword, but only its value counts towards the minimum length.
    """
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield *match.span(), kind


def _value_start(text: str, start: int, kind: str) -> int:
    """Return the start offset of the secret value for the rule match at ``start``."""
    match = re.compile(RULES[kind][0]).match(text, start)
    return match.start(match.lastindex)


def _find_key_like_spans(texts: list[str]) -> list[np.ndarray]:
    """Find each text's long runs of key characters with a digit or a lower-to-upper case change."""
    char_classes = CodePoints(texts).map(_classify_char, np.uint8)
    follows_lower = np.roll(char_classes.values, 1) == _LOWER
    trigger_positions = np.flatnonzero(
        (char_classes.values == _DIGIT)
        | (follows_lower & (char_classes.values == _UPPER))
    )
    spans = np.column_stack(find_true_runs(char_classes.values != _OTHER))
    spans = spans[
        np.unique(np.searchsorted(spans[:, 0], trigger_positions, side="right") - 1)
    ]
    spans = spans[spans[:, 1] - spans[:, 0] >= _MIN_CANDIDATE_LENGTH]
    spans_by_text = np.split(
        spans, np.searchsorted(spans[:, 0], char_classes.bounds[1:-1])
    )
    return [
        text_spans - offset
        for text_spans, offset in zip(spans_by_text, char_classes.bounds)
    ]


def _find_candidates(texts: list[str]) -> pa.Array:
    candidates = []
    for text, key_like_spans in zip(texts, _find_key_like_spans(texts)):
        matches = [
            (start, _value_start(text, start, kind), end, kind)
            for start, end, kind in find_rule_matches(text)
        ]
        rule_mask = np.zeros(len(text), bool)
        for _, start, end, _ in matches:
            rule_mask[start:end] = True
        matches += [
            (start, start, end, LEARNED)
            for start, end in key_like_spans.tolist()
            if not rule_mask[start:end].any()
        ]
        candidates.append(
            [
                (
                    kind,
                    match_start,
                    end,
                    text[max(start - CONTEXT_CHARS, 0) : start],
                    text[start:end],
                    text[end : end + CONTEXT_CHARS],
                )
                for match_start, start, end, kind in sorted(
                    matches, key=lambda match: match[0]
                )
            ]
        )
    return pa.array(candidates, _CANDIDATES_TYPE)


def extract_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its ``candidates``, sorted by ``start``, then ``KINDS`` order.

    Each candidate has a ``kind``, ``start`` and ``end`` offsets in code points, a ``value``, and
    the context ``before`` and ``after`` that value. The kind is ``learned`` if no rule matches.
    """
    candidates = make_text_udf(
        _find_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString()
    )("text")
    return docs.select("doc_id", candidates.alias("candidates"))


def rule_label() -> Column:
    """Label a candidate true for a rule match, false for a benign pattern, and null otherwise."""
    is_benign = F.col("value").rlike(f"^({'|'.join(_BENIGN_PATTERNS)})$")
    return F.when(F.col("kind") != LEARNED, True).when(is_benign, False)
