"""Round-trip tests for tokenization and sequence packing."""

from __future__ import annotations

import math
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gpumeter.llm.packing import assemble_sequences, best_fit, pack_pieces
from gpumeter.llm.tokens import Encoder, tokenize_and_chunk
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_documents,
    sort_nulls_first,
    prose,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "'s",
    ".",
    "?!",
    "É",
    "e\u0301",
    "İ",
    "Σ",
    "ß",
    "The",
    "7",
]


def tokenizer_file(name="word_bpe_49k"):
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def get_sequence_lengths(packed):
    """Return the sorted sequence lengths, asserting that each sequence's chunks are contiguous."""
    end_offsets = {}
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + (length or 0)
    return sorted(end_offsets.values())


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3))
    )
    def assert_token_ids_match(parts):
        text = "".join(parts)
        (ids,) = encoder.encode(pa.array([text]))
        assert (
            unpack_token_ids(ids)
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_best_fit_selects_tightest_bin():
    assert best_fit([5, 7, 3, 5, 11, 0], 10) == (
        [0, 1, 1, 0, 4, 0],
        [0, 0, 7, 5, 0, 10],
    )


def test_packed_sequences_round_trip_to_document_tokens(spark):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(1, 30)] + [
        (40, prose(0, 20_000))
    ]
    rows += [
        (41, None),
        (42, ""),
        (43, "a " * 63),
        (44, "a " * 64),
        (None, "b"),
        (1, prose(1, 1)),
    ]
    chunks = tokenize_and_chunk(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer_file(), 64
    )
    packed = pack_pieces(chunks, 64, group_items=100, fan_in=4)
    assert max(get_sequence_lengths(packed)) == 64
    boundary_df = packed.filter("doc_id IN (41, 43, 44)")
    assert collect_sorted(boundary_df, "doc_id", "piece", "start", "length") == [
        (41, 0, 0, 1),
        (43, 0, 0, 64),
        (44, 0, 0, 64),
        (44, 1, 64, 1),
    ]

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]
    actual = [
        (doc_id, ids.tolist())
        for row in assemble_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(unpack_token_ids(row.token_ids), row.offsets[1:])
        )
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)


def test_merging_underfull_bins_gives_near_optimal_bin_count(spark):
    lengths = random.Random(1).choices(range(1, 30), k=2000)
    chunks = table(spark, zip(lengths), "length long")
    sequence_lengths = get_sequence_lengths(
        pack_pieces(chunks, 1000, group_items=16, fan_in=8)
    )
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) <= 1000
    assert (
        len(sequence_lengths) <= 1.15 * math.ceil(sum(lengths) / 1000) < 2000 / 16 / 3
    )


def test_retains_bins_that_cannot_be_merged(spark):
    chunks = table(spark, [(6,)] * 200 + [(11,), (None,)], "length long")
    packed = pack_pieces(with_conflicting_columns(chunks), 10, group_items=32, fan_in=8)
    assert get_sequence_lengths(packed) == [6] * 200 + [11]
    assert collect_sorted(packed.select("row", "bin", "group", "_row0").distinct()) == [
        ("mine",) * 4
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_and_chunk(make_documents(spark, []), tokenizer_file())
    ).isEmpty()
