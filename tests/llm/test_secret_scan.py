"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import re
import string
from random import Random

import numpy as np
import pytest

from docklane.llm.charnet import Candidate, CharNet
from docklane.llm.findings import extract_candidates, find_rule_matches
from docklane.llm.queries import secret_spans
from docklane.llm.secret_scan import (
    label_findings,
    fit_platt_scaling,
    recall_threshold,
    scan_secrets,
)
from docklane.llm.training import sigmoid
from tests.comparison import read_raw_rows, values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.slopes import assert_gradients, log_loss
from tests.made_up import make_df

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def generate_random_string(alphabet: str, length: int, seed: object) -> str:
    return "".join(Random(str(seed)).choices(alphabet, k=length))


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = (
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(
            pattern, text, re.ASCII | re.IGNORECASE * (kind == "assign")
        )
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 "API_Key" : "abc-12"', [(3, 21, "assign")]),
        ("passwd=abc12 token:\tabcdefg", []),
        ("token: token: abcdefg", []),
        ("toKen=abcdefg", []),
        (f"secret={HEX}", [(0, 39, "assign"), (7, 39, "hex")]),
        (f"x{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}", [(1, 21, "access")]),
        (f"{HEX[:23]} G{HEX[:24]}G", [(25, 49, "hex")]),
    ],
)
def test_rules_handle_boundary_cases(text, expected):
    assert list(find_rule_matches(text)) == expected


def test_assignment_span_includes_keyword_but_candidate_value_excludes_it(spark):
    [row] = extract_candidates(documents(spark, [f"é token = '{HEX}'"])).collect()
    assert [tuple(candidate) for candidate in row.candidates] == [
        ("assign", 2, 43, "é token = '", HEX, "'"),
        ("hex", 11, 43, "é token = '", HEX, "'"),
    ]


def test_charnet_passes_gradient_check_and_max_pools_long_candidates():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0])
    net = CharNet(
        *(rng.normal(0, 0.3, param.shape) for param in CharNet.untrained(rng))
    )
    candidates = [
        Candidate("key é = ", HEX, " and so on"),
        Candidate("", "2026-05-20", ""),
    ]
    windows = np.array([next(candidate.windows()) for candidate in candidates])
    assert_gradients(
        lambda: log_loss(net.logits(candidates), labels),
        net,
        net.gradients(windows, labels),
    )

    parts = ["a" * 64, "7" * 64, HEX * 2]
    *part_logits, combined_logit = net.logits(
        [Candidate("", value, "") for value in (*parts, "".join(parts))]
    )
    assert combined_logit == pytest.approx(max(part_logits))


def test_platt_scaling_recovers_coefficients_and_threshold_meets_target_recall():
    logits = np.linspace(-12, 12, 49)
    probabilities = sigmoid(0.4 * logits - 1)
    counts = np.round(10_000 * np.concatenate([probabilities, 1 - probabilities]))
    coefficients = fit_platt_scaling(np.tile(logits, 2), np.arange(98) < 49, counts)
    assert coefficients == pytest.approx([0.4, -1], abs=0.01)

    probabilities, counts = np.array([0.2, 0.9, 0.01]), np.array([9, 90, 1])
    assert [recall_threshold(probabilities, counts, r) for r in (0.9, 0.99, 1)] == [
        0.9,
        0.2,
        0.01,
    ]


def test_model_detects_unseen_key_formats_without_false_positives(spark):
    def add_context(value: str, seed: object) -> str:
        return f"{generate_text(8, seed)} {value} {generate_text(8, (seed, 'after'))}"

    known_secrets = [
        f'token = "{generate_random_string(HEX, 40, n)}"' for n in range(60)
    ]
    non_secrets = [generate_random_string(string.digits, 16, n) for n in range(60)]
    non_secrets += [f"{generate_text(1, n)}_chapter{n}" for n in range(60)]
    unseen_secrets = [
        generate_random_string(string.ascii_letters + string.digits, 36, n)
        for n in range(20)
    ]
    texts = [
        add_context(value, n)
        for n, value in enumerate(known_secrets + non_secrets + unseen_secrets)
    ]
    model_detections = {
        texts[row.doc_id][span.start : span.end]
        for row in scan_secrets(documents(spark, texts)).collect()
        for span in row.spans
        if span.kind == "learned"
    }
    assert model_detections == set(unseen_secrets)


def test_review_labels_override_rule_labels(spark):
    text = f"{HEX} 2026-05-20 q7Zk2Lp9Xw4R 123e4567-e89b-12d3-a456-426614174000"
    candidates = extract_candidates(documents(spark, [text]))
    reviewed_df = make_df(
        spark, "doc_id bigint, start int, is_secret boolean", [(0, 0, False)]
    )
    for review, expected_label in [(None, True), (reviewed_df, False)]:
        actual = values(label_findings(candidates, review), "start", "label")
        assert actual == [(0, expected_label), (33, False), (44, None), (57, False)]


def test_edge_case_rows_keep_rule_matches_without_model(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(8, f"{VERY_LONG_TEXT} {FAKE_ACCESS_KEY}"),
    ]
    actual = scan_secrets(make_edge_case_documents(spark, rows)).collect()
    start = len(VERY_LONG_TEXT) + 1
    assert len(actual) == len(rows)
    spans = [(row.doc_id, *span) for row in actual for span in row.spans]
    assert spans == [(8, "access", start, start + 20, None)]
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_includes_all_reference_rule_matches(spark, medium_dir):
    raw_rows = read_raw_rows("documents", medium_dir)
    expected = {row["doc_id"]: reference_spans(row["text"]) for row in raw_rows}
    rows = secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(expected) and any(expected.values())
    for row in rows:
        serialized_spans = [":".join(map(str, span)) for span in expected[row.doc_id]]
        kinds = [kind for kind, *_ in expected[row.doc_id]]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
