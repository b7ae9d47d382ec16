"""Tests for the quality and language classifiers and their training data sampling."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gpumeter.llm.automaton import PADDING, SuffixAutomaton
from gpumeter.llm.language import fit_language_model, identify_languages
from gpumeter.llm.quality import fit_quality_model, score_quality
from gpumeter.llm.sampling import sample_by_label
from tests.builders import collect_sorted
from tests.llm.corpora import make_documents, prose, table, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"
LANGUAGE_SCHEMA = "lang string, text string"


def junk(seed, words):
    """Generate synthetic low-quality text: uppercase with exclamation marks, or repeated words."""
    if seed % 2:
        return prose(seed, words).upper().replace(" ", "!! ")
    return "".join(f"{word} " * 20 for word in prose(seed, words // 20).split())


def make_foreign_text(seed, words):
    return prose(seed, words).translate(str.maketrans("aeioukl", "οαειυκλ"))


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [("many", prose(seed, 40)) for seed in range(500)] + [
        ("copied", "same text")
    ] * 3000
    rows += [
        ("long", prose(0, 9000)),
        (None, "no label"),
        ("blank", ""),
        ("blank", None),
    ]
    samples = sample_by_label(
        table(spark, rows, LANGUAGE_SCHEMA), "lang", "text", 1000, 100
    )
    assert {label: sum(map(len, texts)) for label, texts in samples.items()} == {
        "copied": 9,
        "long": 100,
        "many": 1000,
    }
    repartitioned = table(spark, rows[::-1], LANGUAGE_SCHEMA).repartition(3)
    assert sample_by_label(repartitioned, "lang", "text", 1000, 100) == samples


def test_scores_quality_of_held_out_and_edge_case_rows(spark):
    rows = [
        (doc_id, (prose if doc_id % 3 else junk)(doc_id, 200)) for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    labels += [(1, 1), (2, None), (4, 7), (None, 0), (900, 1), (999, 0)]
    rows += [(900, None), (901, ""), *[(None, prose(1, 40_000))] * 2]
    rows += [(902, prose(1, 200) + junk(1, 40_000))]
    docs = with_conflicting_columns(make_documents(spark, rows))
    model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    scored = collect_sorted(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[doc_id] >= 0.3) == (doc_id % 3 > 0) for doc_id in range(200, 300)
    )
    assert scores[900] == scores[901] and scores[902] < 0.3 < scores[None]
    assert score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = make_documents(spark, [(1, "a text"), (2, junk(1, 50))])
    model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )


def test_automaton_phrase_counts_match_naive_greedy_parse():
    rng = random.Random(0)

    def count_phrases_naive(text, sample):
        count = 0
        while text:
            match_length = max(
                size for size in range(len(text) + 1) if text[:size] in sample
            )
            text, count = text[max(match_length, 1) :], count + 1
        return count

    for size in (0, 1, 5, 50, 500):
        sample = bytes(rng.choices(b"abc", k=size))
        texts = [
            bytes(rng.choices(b"aaabbbcd", k=rng.randrange(40))) for _ in range(100)
        ]
        padded = np.array(
            [list(text.ljust(40, bytes([PADDING]))) for text in texts], np.uint8
        ).T
        counts = SuffixAutomaton.of(sample).count_phrases(padded)
        assert counts.tolist() == [count_phrases_naive(text, sample) for text in texts]


def test_identifies_languages_of_held_out_and_edge_case_rows(spark):
    train_rows = [
        (lang, prose(seed, 60)) for seed in range(50) for lang in ("plain", "tied")
    ]
    train_rows += [("mirrored", prose(seed, 60)[::-1]) for seed in range(5)]
    train_rows += [
        ("dialect", make_foreign_text(0, 60)),
        ("tiny", "k"),
        (None, prose(0, 9)),
        ("blank", None),
    ]
    model = fit_language_model(table(spark, train_rows, LANGUAGE_SCHEMA))
    expected = {
        prose(70, 20).upper(): "plain",
        prose(71, 20)[::-1]: "mirrored",
        f"{prose(72, 500)} {make_foreign_text(72, 50_000)}": "dialect",
        **dict.fromkeys([None, "", "12 + 3 = 15 🙂"], "und"),
    }
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in expected] * 2)
    )
    predictions = identify_languages(docs, model).collect()
    assert (
        len(predictions) == 12
        and {row.text: row.lang_pred for row in predictions} == expected
    )
    scores = {row.lang_pred: round(row.score, 3) for row in predictions}
    assert scores == {"plain": 0.5, "mirrored": 1, "dialect": 1, "und": 0}


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(table(spark, [], LANGUAGE_SCHEMA))
    predictions = identify_languages(make_documents(spark, [(1, "a text")]), model)
    assert collect_sorted(predictions, "lang_pred", "score", "cross_entropy") == [
        ("und", 0, None)
    ]
    assert identify_languages(make_documents(spark, []), model).isEmpty()
