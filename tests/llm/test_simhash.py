"""Tests for SimHash connected components and Golay keys against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gpumeter.llm import golay, simhash
from tests.builders import collect_sorted
from tests.llm.corpora import (
    make_documents,
    sort_nulls_first,
    prose,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in set_bits)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def test_every_word_has_one_or_six_nearby_codewords():
    positions, indices = golay.nearby_codewords(np.arange(0, 1 << 23, 97))
    assert set(np.bincount(positions)) == {1, 6} and set(indices) == set(range(4096))


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    fingerprint = np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, 1)
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    keys, source_indices = golay.fuzzy_keys(
        fingerprint ^ np.array(masks, np.uint64).view(np.int64)
    )
    assert len(
        set(source_indices[np.isin(keys, golay.fuzzy_keys(fingerprint)[0])])
    ) == len(masks)


def test_key_collisions_are_rare_for_random_fingerprints():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 50


def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), 4))
        for _ in range(400)
    }
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = collect_sorted(simhash.link_fingerprints(fingerprints_df, bucket_limit=24))
    expected = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert (
        1
        < len({min(component) for component in expected.values()})
        < len(fingerprints) / 2
    )


@pytest.fixture(scope="module")
def rows():
    """Return near duplicates, exact duplicates, and empty, short and very long documents."""
    rng, rows = random.Random(5), []
    for doc_id in range(100, 220):
        words = prose(doc_id % 4, 300).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "ONE"),
        (6, "É a"),
        (7, "é\ta"),
    ]
    rows += [
        (8, prose(8, 20_000)),
        (9, "twice over"),
        (9, "twice over"),
        (9, "another text"),
    ]
    return [*rows, (None, "one"), (None, "no id"), (None, "no id")]


def expected_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    for doc_id, doc_fp in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, fp in doc_fingerprints
            if fp in components[doc_fp] and other_id is not None
        )
        yield doc_id, doc_fp, min(member_ids, default=None)


def test_components_match_brute_force(spark, rows):
    result_df = simhash.simhash_components(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_sorted(result_df) == sort_nulls_first(expected_components(rows))


def test_dedup_keeps_one_row_per_component(spark, rows):
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, fp)
        for doc_id, fp, min_id in expected_components(rows)
        if doc_id == min_id
    }
    assert collect_sorted(deduplicated_df, "doc_id") == sort_nulls_first(
        (doc_id,) for doc_id, _ in representatives
    )
    assert deduplicated_df.columns == docs_df.columns


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash.simhash_components(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        simhash.link_fingerprints(table(spark, [], "fingerprint long"), max_distance=4)
