"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gpumeter.llm import pii
from gpumeter.llm.crf import CONTEXT_RADIUS, Crf, TokenSequences
from gpumeter.llm.pii_examples import generate_synthetic_examples
from tests.builders import collect_sorted
from tests.llm.corpora import make_documents, prose, table, with_conflicting_columns


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_pii_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def tiny_crf():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2 * CONTEXT_RADIUS + 1, 3, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([0, 3, 3, 8, 9, 13])
    tokens = TokenSequences(
        [("a",), ("a", "b"), ("unseen",)], rng.integers(3, size=13), bounds
    )
    return Crf({"a": 0, "b": 1, "edge": 2}, weights, 3 * transitions), tokens


def score_all_labellings(crf, tokens):
    """Yield a mapping from every possible labelling to its score, for each sequence."""
    emissions = crf.emissions(tokens)
    for start, end in pairwise(tokens.bounds):
        yield {
            labels: sum(emissions[start + i, label] for i, label in enumerate(labels))
            + sum(crf.transitions[transition] for transition in pairwise(labels))
            for labels in product(range(3), repeat=end - start)
        }


def test_viterbi_matches_brute_force_decoding(tiny_crf):
    crf, tokens = tiny_crf
    expected = [
        label
        for scores in score_all_labellings(crf, tokens)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(tokens).tolist() == expected


def test_gradients_match_finite_differences(tiny_crf):
    crf, tokens = tiny_crf
    labels = np.arange(13) % 3

    def log_likelihood():
        return sum(
            scores[tuple(labels[start:end])]
            - np.logaddexp.reduce([*scores.values()], dtype=float)
            for scores, (start, end) in zip(
                score_all_labellings(crf, tokens), pairwise(tokens.bounds)
            )
        )

    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(tokens, labels)
    ):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f, x@y", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("0255.2.3.4.5 256.1.2.3.4 1.2.3", [("ip", "0255.2.3.4")]),
        ("4111-1111 1111-1111 x 4111111111111112", [("card", "4111-1111 1111-1111")]),
        ("4111111111111111 4111111111111111", []),
        ("+1 (202) 555-0100. or +1 555 0100", [("phone", "+1 (202) 555-0100")]),
        pytest.param(
            "9" * 200_000 + ".1.1.1 " + "a" * 200_000 + "@", [], id="long runs"
        ),
    ],
)
def test_invalid_matches_are_dropped_without_rescanning(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in pii.match_patterns(text)
    ] == expected


def test_linear_time_patterns_match_naive_regexes():
    regexes = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"0+(\.0+){3}",
    }
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices("000..a@_ ", k=30))
        expected = [
            (kind, *m.span())
            for kind in regexes
            for m in re.finditer(regexes[kind], text)
        ]
        assert [
            span for span in pii.match_patterns(text) if span.kind in regexes
        ] == expected


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, rows=1000, seed=1).collect()
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    spans_by_row = tagger.tag(pa.array([example.text for example in examples]))
    predicted = {(row, *span) for row, spans in spans_by_row.items() for span in spans}
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_redacts_tagger_and_pattern_matches_and_preserves_non_pii_text(spark, tagger):
    cases = {
        "Ask Dr. Zoë Quill about it.": "Ask Dr. [NAME] about it.",
        "She moved to 12 Elm Street, alone.": "She moved to [ADDRESS], alone.",
        "call (202) 555-0100 or 202-555-0199 now": "call [PHONE] or [PHONE] now",
        "id 078-05-1120, card 4111111111111112.": "id [NATIONAL_ID], card [CARD].",
        'set token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" first': 'set token = "[SECRET]" first',
        "🙂 one\r\ntwo é a.b@example.org\n10.0.0.1": "🙂 one\r\ntwo é [EMAIL]\n[IP]",
    }
    non_pii_texts = [
        "Version 2.0.1 of 2024-05-06 cost $1,200.50 in New York.",
        prose(0, 500),
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    result_df = pii.find_pii(make_documents(spark, enumerate(cases)), tagger)
    assert dict(collect_sorted(result_df, "text", "redacted")) == cases


def test_handles_edge_case_rows_and_overlapping_spans(spark, tagger):
    long_text = prose(1, 30_000)
    rows = [(1, None), (2, ""), (None, "1.2.3.4@a.b"), *[(3, f"{long_text} a@b.c")] * 2]
    result_df = pii.find_pii(
        with_conflicting_columns(make_documents(spark, rows)), tagger
    )
    assert collect_sorted(result_df, "doc_id", "pattern_spans", "redacted", "row") == [
        (None, [("email", 0, 11), ("ip", 0, 7)], "[EMAIL]", "mine"),
        (1, [], None, "mine"),
        (2, [], "", "mine"),
        *[
            (
                3,
                [("email", len(long_text) + 1, len(long_text) + 6)],
                f"{long_text} [EMAIL]",
                "mine",
            )
        ]
        * 2,
    ]
    assert pii.find_pii(make_documents(spark, []), tagger).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", []), ("a b", [None, ("name", None, 1)])]]
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    untrained_tagger = pii.fit_pii_tagger(
        table(spark, rows, f"text string, spans {pii.SPANS_SCHEMA}")
    )
    result_df = pii.find_pii(
        make_documents(spark, [(1, "Dr. Quill, a@b.c")]), untrained_tagger
    )
    assert collect_sorted(result_df, "redacted") == [("Dr. Quill, [EMAIL]",)]
