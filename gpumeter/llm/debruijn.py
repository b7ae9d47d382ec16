"""Find repeated paths in a corpus's word-level De Bruijn graph.

Every window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, so a document is a walk through the graph. An edge is identified by its source
coordinates: the lowest ID of a document containing it, and its first offset in that document.
Adjacent edges in a source have consecutive coordinates, so a path can be stored as an interval.

Edges are compared by hash, so walks are candidates that must be verified against the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, octet_length, pmod, row_number

from gpumeter.llm.batches import (
    EncodedWords,
    as_bytes,
    block_slices,
    run_ids_and_positions,
    run_starts,
)
from gpumeter.llm.shipping import ship_package
from gpumeter.runtime import shuffle_partitions
from gpumeter.sources.scratch import materialize

# Paths are split at multiples of this source word offset to limit the data per join key.
TILE_WORDS = 1024

# Target text size per bucket: about a million edges, regardless of corpus size. At this size,
# 32-bit hashes collide for about one in three thousand edges within a bucket.
BUCKET_TEXT_BYTES = 8 << 20

# Maximum number of parcels (compressed edge batches) per partitioning step. Without a limit,
# parcels would shrink to single edges as the corpus grows. If there are more buckets, edges are
# partitioned by bucket range first and then repartitioned.
FAN_OUT = 4096

_PARCELS = pa.schema(
    {"bucket": pa.int32(), "is_named": pa.bool_(), "content": pa.binary()}
)
_PARCELS_DDL = "bucket int, is_named boolean, content binary"
_WALKS_DDL = "doc long, source long, source_start long, edges long, starts array<long>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_walks(texts: DataFrame, k: int, key_bits: int = 32) -> DataFrame:
    """Find walks along edges shared by multiple documents, excluding the source occurrences.

    Duplicates are resolved map-side within each block, which emits an unresolved edge only for the
    lowest document ID containing it. Even a passage found in a third of all documents therefore
    reaches its bucket once per block. Edges are shuffled as compressed columns, at about six bytes
    each.

    Args:
        texts: DataFrame with non-null ``doc`` (integer) and ``text`` columns.
        k: Number of words per edge.
        key_bits: Number of hash bits that distinguish edges within a bucket, at most 32.

    Returns:
        One row per document and path. At each word offset in ``starts``, ``doc`` follows ``edges``
        consecutive edges beginning at ``source_start`` in ``source``. The path lies within a single
        ``tile`` of that source. Repeated traversals of a cycle therefore produce a single row.
    """
    spark = texts.sparkSession
    ship_package(spark)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitions = shuffle_partitions(spark)
    buckets = partitions * max(
        1, math.ceil(total_bytes / BUCKET_TEXT_BYTES / partitions)
    )
    ranges = [1]
    while ranges[0] * FAN_OUT < buckets:
        ranges.insert(0, ranges[0] * FAN_OUT)
    resolver = _EdgeSourceResolver(k, key_bits, buckets, ranges[0])

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        for current_range, next_range in pairwise(ranges):
            salted_groups = parcels.groupBy(
                "bucket", pmod(F.hash("content"), lit(current_range))
            )
            parcels = salted_groups.applyInArrow(
                resolver.dealer(next_range), _PARCELS_DDL
            )
        return parcels.repartitionById(partitions, "bucket").groupBy("bucket")

    edges = texts.select("doc", "text").mapInArrow(resolver.list_edges, _PARCELS_DDL)
    resolved = group_by_bucket(edges).applyInArrow(
        lambda parcels: resolver.name_edges(parcels), _PARCELS_DDL
    )
    walks = group_by_bucket(resolved).applyInArrow(_chain_edges, _WALKS_DDL)
    return walks.withColumn("tile", floor(col("source_start") / TILE_WORDS))


def junctions(walks: DataFrame) -> DataFrame:
    """Return the graph's branching nodes, identified by their offset in a ``source``.

    A walk ``joining`` a source's path adds an incoming edge to the node, and a walk ``leaving`` it
    adds an outgoing edge. All other nodes on a repeated path have in-degree and out-degree one.
    """

    def count_by_node(node: Column, count_col: str) -> DataFrame:
        return walks.groupBy("source", "tile", node.alias("node")).agg(
            count("*").alias(count_col)
        )

    start = col("source_start")
    incoming = count_by_node(start, "joining")
    outgoing = count_by_node(start + col("edges"), "leaving")
    return incoming.join(outgoing, ["source", "tile", "node"], "full").fillna(0)


def build_unitigs(walks: DataFrame) -> DataFrame:
    """Compact repeated edges into nonbranching paths by joining each junction to the next.

    Returns:
        One row per path with its ``source``, ``tile``, first and last node offsets (``start`` and
        ``end``), and the number of ``walks`` that traverse it.
    """
    window = Window.partitionBy("source", "tile").orderBy("node")
    ordered = junctions(walks).select(
        "source",
        "tile",
        "node",
        row_number().over(window).alias("number"),
        F.sum(col("joining") - col("leaving")).over(window).alias("walks"),
    )
    ordered = materialize(ordered, "junctions")
    start_nodes = ordered.where(col("walks") > 0).withColumnRenamed("node", "start")
    end_nodes = ordered.select("source", "tile", col("number") - 1, "node")
    join_keys = ["source", "tile", "number"]
    return start_nodes.join(end_nodes.toDF(*join_keys, "end"), join_keys).drop("number")


def distinct_texts(block: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows by ``doc`` and ``text`` to avoid redundant work."""
    if len(block["doc"].unique()) == len(block):
        return block
    rows = zip(block["doc"].to_pylist(), as_bytes(block["text"]))
    return block.take(list({row: index for index, row in enumerate(rows)}.values()))


@dataclass(frozen=True)
class _EdgeSourceResolver:
    """Resolves edges to their source coordinates, first per block and then per bucket.

    An unresolved edge is ``(doc, start, key)``, with its bucket stored in the key's upper 32 bits.
    A resolved edge (``is_named``) is ``(doc, start, source, source_start)`` and is bucketed by
    document. New parcels are partitioned into ranges of ``first_range`` buckets.
    """

    k: int
    key_bits: int
    buckets: int
    first_range: int

    def list_edges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in block_slices(batch["text"]):
                yield from self._edges_of_block(
                    distinct_texts(batch[rows]).sort_by("doc")
                )

    def _edges_of_block(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = EncodedWords.of(block["text"])
        text_idx, start = run_ids_and_positions(
            np.maximum(np.diff(words.bounds) - self.k + 1, 0)
        )
        doc, pos = block["doc"].to_numpy()[text_idx], words.bounds[text_idx] + start
        hashes = _window_hashes(words.hashes(), self.k)[pos]

        codes, _ = pd.factorize(hashes)
        first = run_starts(np.maximum.accumulate(codes))[codes]
        resolved = np.flatnonzero(doc > doc[first])
        for i in range(self.k):
            resolved = resolved[
                words.ids[pos[resolved] + i] == words.ids[pos[first[resolved]] + i]
            ]
        yield self._named(doc, start, resolved, first[resolved])

        doc, start, hashes = (
            np.delete(column, resolved) for column in (doc, start, hashes)
        )
        buckets = (hashes.astype(np.uint32) % self.buckets).astype(np.int64)
        keys = buckets << 32 | (hashes >> np.uint64(64 - self.key_bits)).astype(
            np.int64
        )
        yield self._deal(np.stack([doc, start, keys]), self.first_range)

    def dealer(self, bucket_range: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that repartitions serialized edges into smaller bucket ranges."""
        return lambda parcels: pa.Table.from_batches(
            self._deal(_deserialize_buckets(parcels, is_named), bucket_range)
            for is_named in (False, True)
        )

    def name_edges(self, parcels: pa.Table) -> pa.Table:
        edges = _deserialize_buckets(parcels, is_named=False)
        edges = edges[:, pd.Series(edges[2]).duplicated(keep=False).to_numpy()]
        doc, start, key = edges[:, np.lexsort((edges[1], edges[0], edges[2]))]
        group_starts = run_starts(key)
        sizes = np.diff(group_starts, append=len(key))
        first = np.repeat(group_starts, sizes)
        last = np.repeat(group_starts + sizes - 1, sizes)
        resolved = np.flatnonzero(
            (doc[last] > doc[first]) & (first != np.arange(len(key)))
        )
        already_resolved = (
            parcels.filter(pc.field("is_named")).cast(_PARCELS).to_batches()
        )
        return pa.Table.from_batches(
            [*already_resolved, self._named(doc, start, resolved, first[resolved])]
        )

    def _named(
        self,
        doc: np.ndarray,
        start: np.ndarray,
        edge_idx: np.ndarray,
        source_idx: np.ndarray,
    ) -> pa.RecordBatch:
        columns = np.stack(
            [doc[edge_idx], start[edge_idx], doc[source_idx], start[source_idx]]
        )
        return self._deal(
            columns[:, np.lexsort((columns[1], columns[0]))], self.first_range
        )

    def _deal(self, edges: np.ndarray, bucket_range: int) -> pa.RecordBatch:
        is_named = len(edges) == 4
        buckets = (
            pd.util.hash_array(edges[0]) % self.buckets if is_named else edges[2] >> 32
        )
        return _serialize_buckets(buckets // bucket_range, edges, is_named)


def _window_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - k + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(k):
        hashes *= _MIX
        hashes ^= word_hashes[offset : offset + num_windows]
    return hashes


def _chain_edges(parcels: pa.Table) -> pa.Table:
    """Merge each document's resolved edges into walks that are contiguous in their source."""
    edges = _deserialize_buckets(parcels, is_named=True)
    edges = edges[:, np.lexsort((edges[1], edges[0]))]
    edges = edges[:, np.append(True, np.diff(edges).any(axis=0))]
    is_start = edges[3] % TILE_WORDS == 0
    is_start[0] = True
    is_start[1:] |= (np.diff(edges) != np.array([[0], [1], [0], [1]])).any(axis=0)
    chain_starts = np.flatnonzero(is_start)
    chains = pa.table(
        [*edges[:, chain_starts], np.diff(chain_starts, append=len(is_start))],
        ["doc", "start", "source", "source_start", "edges"],
    )
    grouped = chains.group_by(
        ["doc", "source", "source_start", "edges"], use_threads=False
    )
    return grouped.aggregate([("start", "list")]).rename_columns(
        {"start_list": "starts"}
    )


def _serialize_buckets(
    buckets: np.ndarray, columns: np.ndarray, is_named: bool
) -> pa.RecordBatch:
    """Serialize edges to one row per bucket using XOR delta encoding, byte shuffling and zstd."""
    bucket_ids = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    compressor = zstandard.ZstdCompressor(1)
    payloads = []
    for rows in np.split(order, starts)[1:]:
        deltas = columns.take(rows, axis=1)
        deltas[:, 1:] ^= deltas[:, :-1].copy()
        planes = deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
        payloads.append(compressor.compress(planes.tobytes()))
    values = [
        bucket_ids[order[starts]].astype(np.int32),
        [is_named] * len(starts),
        payloads,
    ]
    return pa.record_batch(values, schema=_PARCELS)


def _deserialize_buckets(parcels: pa.Table, is_named: bool) -> np.ndarray:
    width = 4 if is_named else 3
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((width, 0), np.int64)]
    for payload in as_bytes(
        parcels.filter(pc.field("is_named") == is_named)["content"]
    ):
        planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            width, 8, -1
        )
        deltas = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
        parts.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.concatenate(parts, axis=1)
