"""Pack document chunks into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are finalised. Underfilled bins carry over to the next level of a
tree of groups, where each is repacked as a single item, until only one group remains.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gpumeter.llm.columns import unique_column_name
from gpumeter.llm.shipping import ship_package
from gpumeter.runtime import union_all
from gpumeter.sources.scratch import materialize

# A chunk's current placement. A bin's id is the row id of its first chunk.
_PLACEMENT_SCHEMA = (
    "row long, length long, bin long, offset long, group long, is_final boolean"
)


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, opening a new bin if needed.

    Returns:
        Each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    free_capacities: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = [], []
    for item_idx, size in enumerate(sizes):
        best_idx = bisect_left(free_capacities, size)
        free_space, bin_id = capacity, item_idx
        if best_idx < len(free_capacities):
            free_space = free_capacities[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_capacities[best_idx]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            insort(free_capacities, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets


@dataclass(frozen=True)
class _PackingLevel:
    """Packs one group, leaving open up to ``handed_on`` of the emptiest bins below ``full_from``."""

    capacity: int
    full_from: float
    handed_on: int

    def pack(self, placements: pd.DataFrame) -> pd.DataFrame:
        item_sizes = (
            placements.groupby("bin")["length"]
            .sum()
            .sort_values(ascending=False, kind="stable")
        )
        bin_ids, offsets = map(np.array, best_fit(item_sizes.tolist(), self.capacity))
        item_idx = item_sizes.index.get_indexer(placements["bin"])
        placements = placements.assign(
            bin=item_sizes.index[bin_ids[item_idx]],
            offset=placements.offset + offsets[item_idx],
        )
        bin_sizes = placements.groupby("bin")["length"].sum()
        open_bins = (
            bin_sizes[bin_sizes < self.full_from].nsmallest(self.handed_on).index
        )
        return placements.assign(is_final=~placements["bin"].isin(open_bins))


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int = 2048,
    length_col: str = "length",
    fill_threshold: float = 0.99,
    group_items: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Packing uses only row ids and lengths. Best fit leaves at most one half-empty bin per group,
    and any merge needs such a bin. Carrying over only the emptiest ``group_items / fan_in`` bins
    therefore bounds the group size with negligible loss of packing efficiency.

    Every row is placed, including duplicates, and ties in length follow storage order. Null or
    negative lengths are treated as 0, and a chunk longer than ``capacity`` gets its own sequence.
    Existing columns with an output name are overwritten. Empty input returns no rows.

    Args:
        chunks_df: Rows with a length, such as the output of :func:`~.tokens.tokenize_and_chunk`.
        capacity: Maximum number of tokens per sequence.
        length_col: Name of the length column.
        fill_threshold: Fraction of ``capacity`` at which a bin is finalised.
        group_items: Approximate number of items a task packs at a time.
        fan_in: Number of groups whose underfilled bins feed one group at the next level.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    ship_package(chunks_df.sparkSession)
    row_id_col = unique_column_name(chunks_df, "row")
    indexed_df = chunks_df.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, "pieces")
    num_groups = max(1, math.ceil(materialized_df.count() / group_items))
    placements_df = materialized_df.select(
        col(row_id_col).alias("row"),
        greatest(col(length_col).cast("long"), lit(0)).alias("length"),
        col(row_id_col).alias("bin"),
        lit(0).cast("long").alias("offset"),
        xxhash64(row_id_col).alias("group"),
    )
    final_dfs = []
    while num_groups:
        max_open_bins = max(1, group_items // fan_in) if num_groups > 1 else 0
        packed_df = _pack_groups(
            placements_df,
            num_groups,
            _PackingLevel(capacity, fill_threshold * capacity, max_open_bins),
        )
        final_dfs.append(packed_df.where("is_final"))
        placements_df = packed_df.where(~col("is_final"))
        num_groups = math.ceil(num_groups / fan_in) if max_open_bins else 0

    assignments_df = (
        union_all(final_dfs)
        .select("row", "bin", "offset")
        .toDF(row_id_col, "sequence_id", "offset")
    )
    return materialized_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Concatenate the ``token_ids`` of packed chunks into one row per sequence for a data loader.

    Returns:
        ``sequence_id``, ``length``, ``token_ids``, and the ordered ``doc_ids`` and ``offsets`` of
        the chunks. Attention must not cross chunk boundaries.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "token_ids", col(id_col).alias("id")))
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("token_ids"),
            col("parts.id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_groups(
    placements_df: DataFrame, num_groups: int, level: _PackingLevel
) -> DataFrame:
    grouped = placements_df.withColumn("group", pmod("group", lit(num_groups))).groupBy(
        "group"
    )
    return materialize(
        grouped.applyInPandas(lambda group: level.pack(group), _PLACEMENT_SCHEMA),
        "bins",
    )
