"""Tests for substring deduplication against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from gpumeter.llm import debruijn
from gpumeter.llm.substrings import remove_repeated_spans
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_documents,
    sort_nulls_first,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_dedup(rows, k):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - k + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + k]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - k + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + k])] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + k)
        }
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text.decode()


def make_edge_case_corpus():
    """Build rows with exact and near duplicates, cycles, shared passages, nulls and duplicate IDs."""
    rng = random.Random(3)
    passage = prose(1, 60)
    long_text = prose(2, 30_000)
    rows = [
        (doc_id, f"{prose(doc_id, 20)} {passage} {prose(-doc_id, 5)}")
        for doc_id in range(100, 130)
    ]
    for doc_id in range(200, 240):
        words = prose(4, 80).split()
        words[rng.randrange(80)] = "edit"
        rows.append((doc_id, " ".join(words)))
    rows += [(doc_id, " ".join(rng.choices("ab", k=60))) for doc_id in range(300, 330)]
    rows += [(doc_id, "la " * doc_id) for doc_id in range(10, 20)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (-(2**62), long_text),
        (2**62, f"é {long_text[9000:]}"),
    ]
    rows += [
        (None, passage),
        (None, prose(5, 40)),
        (6, prose(5, 40)),
        (7, passage.upper()),
    ]
    rows += [(8, prose(8, 30)), (8, prose(8, 30)), (8, prose(9, 20)), (9, prose(9, 30))]
    rows += [
        (400, passage.replace(" ", "\r\n\x0b")),
        (400, passage.replace(" ", "\xa0")),
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("window", "key_bits"), [(13, 32), (13, 3), (1, 32)])
def test_dedup_matches_brute_force_despite_hash_collisions(spark, window, key_bits):
    rows = make_edge_case_corpus()
    result_df = remove_repeated_spans(
        make_documents(spark, rows), window, key_bits=key_bits
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_nulls_first(
        brute_force_dedup(rows, window)
    )


def test_multi_pass_edge_partitioning_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(debruijn, "BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(debruijn, "FAN_OUT", 4)
    rows = make_edge_case_corpus()
    result_df = remove_repeated_spans(make_documents(spark, rows))
    assert collect_sorted(result_df, *RESULT_COLUMNS) == sort_nulls_first(
        brute_force_dedup(rows, 13)
    )


def test_dedup_compares_original_text_and_preserves_other_columns(spark):
    rows = [(1, "a b c x a b c"), (2, "y a b c d"), (3, "b c d z a b")]
    result_df = remove_repeated_spans(
        with_conflicting_columns(make_documents(spark, rows)), window=3
    )
    assert collect_sorted(
        result_df, "doc_id", "removed", "kept_text", "doc", "_spans0"
    ) == [
        (1, [], "a b c x a b c", "mine", "mine"),
        (2, [(1, 4)], "y d", "mine", "mine"),
        (3, [(0, 3)], "z a b", "mine", "mine"),
    ]


def test_unitigs_end_at_branching_nodes(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f x"), (3, "y c d e f g h")]
    walks_df = debruijn.find_repeated_walks(
        make_documents(spark, rows).toDF("doc", "text"), k=3
    )
    assert collect_sorted(
        debruijn.build_unitigs(walks_df), "source", "start", "end", "walks"
    ) == [
        (1, 0, 2, 1),
        (1, 2, 4, 2),
        (1, 4, 6, 1),
    ]


def test_repeated_cycle_produces_one_row_per_document(spark):
    rows = [(1, "a b " * 3), (2, "a b " * 50_000)]
    walks_df = debruijn.find_repeated_walks(
        make_documents(spark, rows).toDF("doc", "text"), k=3
    )
    assert collect_sorted(walks_df.selectExpr("doc", "edges", "size(starts)")) == [
        (1, 2, 1),
        (2, 2, 49_999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            remove_repeated_spans(make_documents(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
