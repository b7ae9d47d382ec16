"""Near-duplicate document detection using SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are deduplicated first, then bucketed by their :mod:`~gpumeter.llm.golay` keys. Each
bucket verifies Hamming distances and emits a spanning forest instead of all matching pairs.
Connected components over those edges give the final groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from gpumeter.llm import golay
from gpumeter.llm.batches import as_bytes, run_ids_and_positions, map_text_blocks
from gpumeter.llm.columns import unique_column_name
from gpumeter.operators.components import find_connected_components
from gpumeter.operators.joins import MAX_BROADCAST_ROWS, MAX_HOT_KEYS, join_spread
from gpumeter.runtime import union_all
from gpumeter.sources.scratch import materialize

SEED = 42

_VOTES_AT_ONCE = 1 << 14
_KEYED = "key long, fingerprint long"


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with
    fewer than ``shingle_words`` words forms a single shingle; a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Each input
    row produces one output row based on its own text, even if its id is null or duplicated. Other
    columns are dropped, and empty input produces an empty result.

    Returns:
        The id, its :func:`fingerprint`, and ``component_id``: the smallest id in the group, which
        is null only if all ids in the group are null.
    """
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped.select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_components` group, preserving all columns.

    The row with the smallest id is kept, nulls last. If that row is duplicated, one copy is kept.
    """
    key_col = unique_column_name(docs, "document")
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, id_col, text_col
    )
    representatives = (
        grouped.filter(col("document") == col("first")).select("first").toDF(key_col)
    )
    # Cast to the stored type up front; an implicit cast in the join would shuffle the texts again.
    join_key = _document_key(id_col, text_col).cast(
        representatives.schema[key_col].dataType
    )
    deduplicated = docs.withColumn(key_col, join_key).dropDuplicates([key_col])
    return deduplicated.join(representatives.distinct(), key_col, "left_semi").drop(
        key_col
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 2048
) -> DataFrame:
    """Build a sparse edge list connecting all distinct fingerprints within ``max_distance`` bits.

    Buckets larger than ``bucket_limit`` are split without losing matches: the bits that vary
    within a bucket are divided into ``max_distance + 1`` bands, so matching fingerprints agree on
    at least one whole band. Each split leaves fewer varying bits, so the loop terminates quickly.

    Returns:
        Edges from a ``child`` fingerprint to a smaller ``parent`` in the same connected component.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    bucket_limit = max(bucket_limit, 2**max_distance)
    is_oversized = col("members") > bucket_limit
    keyed = fingerprints.select("fingerprint").mapInArrow(_with_fuzzy_keys, _KEYED)
    buckets = []
    while True:
        shared_keys = materialize(_find_shared_keys(keyed), "simhash-buckets")
        hot_buckets = (
            shared_keys.filter(is_oversized)
            .orderBy(desc("members"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        members = _members(keyed, shared_keys, [bucket.key for bucket in hot_buckets])
        members = materialize(members, "simhash-members") if hot_buckets else members
        sorted_fingerprints = sort_array(collect_list("fingerprint")).alias(
            "fingerprints"
        )
        buckets.append(
            members.filter(~is_oversized).groupBy("key").agg(sorted_fingerprints)
        )
        if not hot_buckets:
            break
        keyed = members.filter(is_oversized).mapInArrow(
            lambda batches: _with_sub_bucket_keys(batches, max_distance + 1), _KEYED
        )
    # Similar fingerprints share many keys, so most buckets are duplicates.
    distinct_buckets = union_all(buckets).select("fingerprints").distinct()
    return distinct_buckets.mapInArrow(
        lambda batches: _spanning_links(batches, max_distance),
        "child long, parent long",
    )


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes texts with duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group's minimum key (``first``)."""

    def compute_fingerprints(texts: pa.Array) -> tuple[list[int]]:
        return ([fingerprint(text, shingle_words) for text in as_bytes(texts)],)

    texts = docs.select(_document_key(id_col, text_col), text_col).toDF(
        "document", "text"
    )
    hashed = map_text_blocks(
        texts, "text", compute_fingerprints, "fingerprint long"
    ).drop("text")
    hashed = materialize(hashed, "fingerprints")
    distinct_fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("document").alias("document")),
        "fingerprints",
    )
    roots = find_connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    members = materialize(
        distinct_fingerprints.join(
            roots, col("fingerprint") == col("child"), "left"
        ).select(
            "fingerprint", "document", coalesce("parent", "fingerprint").alias("root")
        ),
        "simhash-groups",
    )
    representatives = members.groupBy("root").agg(F.min("document").alias("first"))
    lookup = join_spread(
        members.drop("document"), representatives, "root", ["fingerprint"]
    ).drop("root")
    return join_spread(hashed, lookup, "fingerprint", ["document"])


def _with_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _find_shared_keys(keyed: DataFrame) -> DataFrame:
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    stats = keyed.groupBy("key").agg(
        count("*").alias("members"), varying_bits.alias("varying")
    )
    return stats.filter(col("members") > 1)


def _members(keyed: DataFrame, shared_keys: DataFrame, hot: list[int]) -> DataFrame:
    """Join fingerprints to their shared keys, choosing the join strategy by actual row count.

    Spark cannot estimate the key fan-out and might otherwise broadcast a table that is too large.
    """
    if shared_keys.count() <= MAX_BROADCAST_ROWS:
        return keyed.join(broadcast(shared_keys), "key")
    return join_spread(
        keyed, shared_keys.hint("merge"), "key", ["fingerprint"], hot=hot
    )


def _with_sub_bucket_keys(
    batches: Iterator[pa.RecordBatch], n_bands: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints, varying_bits = (
            batch[name].to_numpy() for name in ("key", "fingerprint", "varying")
        )
        masks = np.zeros((n_bands, len(keys)), np.int64)
        for i in range(64):
            lowest_bit = varying_bits & -varying_bits
            masks[i % n_bands] |= lowest_bit
            varying_bits = varying_bits ^ lowest_bit
        for mask in masks:
            fields = np.column_stack([keys, mask, fingerprints & mask])
            sub_keys = np.fromiter(
                map(xxhash.xxh3_64_intdigest, fields), np.uint64, len(fields)
            )
            yield pa.record_batch(
                {"key": sub_keys.view(np.int64), "fingerprint": fingerprints}
            )


def _spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket by increasing offset; yield a spanning forest of matches."""
    for batch in batches:
        members = batch["fingerprints"].flatten().to_numpy()
        sizes = batch["fingerprints"].value_lengths().to_numpy()
        bucket_ids, positions = run_ids_and_positions(sizes)
        max_offsets = sizes[bucket_ids] - positions - 1
        bits = members.view(np.uint64)
        roots = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[max_offsets[left] >= offset]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            _union_sets(roots, matches, matches + offset)
        children = np.flatnonzero(members != members[roots])
        yield pa.record_batch(
            {"child": members[children], "parent": members[roots[children]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths to the smallest element of each set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
