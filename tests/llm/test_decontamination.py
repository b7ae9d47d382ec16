"""Tests for benchmark contamination detection. All items and their perturbations are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from gpumeter.llm import decontamination, latent
from gpumeter.llm.decontamination import (
    RetrievalConfig,
    drop_contaminated,
    find_contamination,
    longest_common_subsequence,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    WORDS,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [prose(1000 + item_id, 15 + item_id % 45) for item_id in range(300)]


def make_benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string, answer string")


def reference_lcs(item_words, doc_words):
    row = [0] * (len(doc_words) + 1)
    for item_word in item_words:
        prev_row, row = row, [0]
        for i, doc_word in enumerate(doc_words):
            row.append(
                prev_row[i] + 1
                if doc_word == item_word
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def perturb_text(text, edit_rate, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), int(edit_rate * len(words))):
        words[i] = rng.choice(
            ["", rng.choice(WORDS), f"{words[i]} {rng.choice(WORDS)}"]
        )
    return " ".join(words)


def test_lcs_matches_reference_over_sliding_windows():
    rng = random.Random(0)
    for _ in range(200):
        item, words = (
            rng.choices(range(5), k=rng.randrange(size)) for size in (12, 30)
        )
        expected = max(
            reference_lcs(item, words[i : i + 9]) for i in range(len(words) + 1)
        )
        assert longest_common_subsequence(item, words, 9) == expected
        assert (
            longest_common_subsequence(item, words, 9, at_least=5)
            == (expected >= 5) * expected
        )


def test_randomized_svd_approximates_exact_singular_values(spark):
    texts = [f"{prose(i % 6, 14)} {prose(100 + i, 2)}" for i in range(300)]
    passages = latent.Passages.of(pa.array(texts), 16)
    df = table(spark, ((text, 1.0) for text in texts), "text string, scale double")
    frequencies = latent.term_frequencies(df, 16)
    assert (frequencies == passages.frequencies()).all()

    idf = np.sign(np.arange(latent.NUM_TERM_BUCKETS)).astype(np.float32)
    weights = latent.TermWeights(idf, np.flatnonzero(frequencies * idf))
    matrix = weights.vectors(passages.terms).times(
        np.eye(len(weights.indexed), dtype=np.float32)
    )
    basis = latent.randomized_svd(df, weights, 16, rank=6)
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-4)
    exact_values = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        exact_values, rel=0.02
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    rng = random.Random(2)
    words = WORDS[2000:2018]
    fits = []
    items = [" ".join(words[:9]), " ".join(words[9:])]
    texts = [" ".join([*rng.sample(words, 3), str(doc_id)]) for doc_id in range(50_000)]

    def svd_spy(df, weights, *args):
        fits.append((weights, latent.randomized_svd(df, weights, *args)))
        return fits[-1][1]

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    benchmark = make_benchmark(
        spark, ((item_id, text, None) for item_id, text in enumerate(items))
    )
    find_contamination(
        make_documents(spark, enumerate(texts)),
        benchmark,
        retrieval=RetrievalConfig(rank=2),
    )

    [(weights, basis)] = fits
    passages = latent.Passages.of(pa.array(items + texts), 32)
    matrix = weights.vectors(passages.terms).times(np.eye(len(words)))
    matrix[len(items) :] *= np.sqrt(len(items) / len(texts))
    exact_basis = np.linalg.svd(matrix, full_matrices=False)[2][:2]
    assert np.allclose(basis @ basis.T, exact_basis.T @ exact_basis, atol=1e-5)


def test_high_recall_against_brute_force_with_no_false_positives(spark):
    rng = random.Random(1)
    injected = [
        perturb_text(text, (0, 0.15, 0.3)[i % 3], rng)
        for i, text in enumerate(BENCHMARK_ITEMS)
    ]
    rows = [
        (i, f"{prose(i, i % 97)} {text} {prose(-i, i % 53)}")
        for i, text in enumerate(injected)
    ]
    rows += [(doc_id, prose(5000 + doc_id, 200)) for doc_id in range(300, 900)]
    benchmark = make_benchmark(
        spark, ((i, text, None) for i, text in enumerate(BENCHMARK_ITEMS))
    )
    result_df = find_contamination(make_documents(spark, rows), benchmark)
    leaks_by_doc = dict(collect_sorted(result_df, "doc_id", "leaks.item_id"))

    assert all(leaks in ([], [doc_id]) for doc_id, leaks in leaks_by_doc.items())
    assert all(leaks_by_doc[doc_id] for doc_id in range(0, 300, 3))
    lcs_ratios = [
        reference_lcs(a.split(), b.split()) / len(a.split())
        for a, b in zip(BENCHMARK_ITEMS, injected)
    ]
    leaked_ids = [doc_id for doc_id, ratio in enumerate(lcs_ratios) if ratio >= 0.6]
    assert (
        len(leaked_ids) == 300
        and sum(bool(leaks_by_doc[doc_id]) for doc_id in leaked_ids) >= 0.97 * 300
    )


def test_weak_match_requires_answer_and_reordered_words_are_not_flagged(spark):
    words = WORDS[2000:2020]
    paraphrase = " ".join(word if i % 2 else "ka" for i, word in enumerate(words))
    rows = [(1, f"{paraphrase}. Answer: Forty-two!"), (2, f"{paraphrase}. Answer: two")]
    rows += [(3, " ".join(reversed(words))), (4, " ".join(WORDS[3010:3023]))]
    rows += [(5, " ".join(WORDS[3000:3027:3] + WORDS[3027:3032]))]
    items = [(7, " ".join(words), "forty two"), (8, " ".join(WORDS[3000:3032]), "")]
    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), answer_col="answer"
    )
    assert collect_sorted(
        result_df, "doc_id", "leaks.item_id", "leaks.lcs_share", "leaks.answer_found"
    ) == [
        (1, [7], [0.5], [True]),
        (2, [], [], []),
        (3, [], [], []),
        (4, [8], [13 / 32], [False]),
        (5, [8], [14 / 32], [True]),
    ]


def test_handles_edge_case_rows_with_sharded_benchmark(spark):
    reformatted = "“" + BENCHMARK_ITEMS[20].upper().replace(" ", ",\n") + "”"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, reformatted),
        (4, reformatted),
        (None, BENCHMARK_ITEMS[21]),
    ]
    rows += [(5, f"{prose(5, 50_000)} {BENCHMARK_ITEMS[22]}")]
    items = [(item_id, BENCHMARK_ITEMS[item_id], None) for item_id in (20, 21, 22, 22)]
    items += [
        (90, BENCHMARK_ITEMS[20], None),
        (91, None, None),
        (92, "...", None),
        (93, "ka lo", None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result_df = find_contamination(
        docs, make_benchmark(spark, items), retrieval=RetrievalConfig(index_chars=400)
    )
    assert collect_sorted(
        result_df, "doc_id", "contaminated", "leaks.item_id", "_found0"
    ) == [
        (None, True, [21], "mine"),
        *((doc_id, False, [], "mine") for doc_id in (1, 2, 3)),
        *[(4, True, [20, 90], "mine")] * 2,
        (5, True, [22], "mine"),
    ]


def test_empty_tables(spark):
    docs = with_conflicting_columns(make_documents(spark, [(1, BENCHMARK_ITEMS[0])]))
    assert (
        drop_contaminated(docs, make_benchmark(spark, [])).collect() == docs.collect()
    )
    assert drop_contaminated(
        docs.limit(0), make_benchmark(spark, [(1, BENCHMARK_ITEMS[0], None)])
    ).isEmpty()
