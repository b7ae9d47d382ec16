"""Tests for top-k search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gpumeter.llm.mtree import MTree
from gpumeter.llm.search import top_inner_products
from tests.builders import collect_sorted
from tests.llm.corpora import table, with_conflicting_columns

LONG_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"
DOUBLE_EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(ids, vectors, query, k):
    scores = vectors @ query
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices].tolist(), scores[top_indices].tolist()


@pytest.mark.parametrize(("width", "spread"), [(1, 1), (3, 2), (3, 10**8), (64, 1000)])
def test_mtree_matches_brute_force_including_ties(width, spread):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (900, width))
    ids = rng.permutation(900)
    vectors[:300] = vectors[0]
    tree = MTree(ids, vectors, leaf_entries=7, fanout=4)
    for query in [*vectors[280:320], np.zeros(width, int)]:
        actual = tuple(array.tolist() for array in tree.search(query, 10))
        assert actual == brute_force_top_k(ids, vectors, query, 10)


def test_mtree_prunes_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 32)).repeat(200, axis=0) + rng.normal(
        0, 0.05, (10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(10_000)
    tree = MTree(ids, vectors, leaf_entries=32)
    for query in vectors[::100]:
        assert (
            tree.search(query, 10)[0].tolist()
            == brute_force_top_k(ids, vectors, query, 10)[0]
        )
    assert tree.computed < 0.15 * 100 * 10_000


def test_ranking_is_global_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (400, 4))
    ids = np.arange(-200, 200)
    vectors_df = table(
        spark, zip(ids.tolist(), vectors.tolist()), LONG_EMBEDDING_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = top_inner_products(
        vectors_df, queries_df, 5, shard_rows=90, block_rows=8
    )
    expected = []
    for query_id, query in zip(ids[::20].tolist(), vectors[::20]):
        neighbors = zip(
            *brute_force_top_k(ids[ids != query_id], vectors[ids != query_id], query, 5)
        )
        expected += [
            (query_id, rank, *neighbor) for rank, neighbor in enumerate(neighbors, 1)
        ]
    assert collect_sorted(result_df) == expected


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0])] * 2 + [
        (2, [0.5]),
        (3, []),
        (4, [9.0, 9.0]),
        (4, [0.0, -1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, DOUBLE_EMBEDDING_SCHEMA)
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert collect_sorted(result_df) == [
        (1, 1, 2, 0.5),
        (1, 2, 3, 0.0),
        (1, 3, 4, -2.0),
    ]
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
