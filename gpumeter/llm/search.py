"""Exact top-k inner product search using one M-tree per shard of vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from gpumeter.llm.mtree import MTree
from gpumeter.llm.shipping import ship_package
from gpumeter.sources.scratch import materialize

# Squared norms below these limits guarantee that inner products do not overflow the score type.
_MAX_SQUARED_NORM = {"long": 2.0**63 * (1 - 1e-9), "double": 1e300}


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, or all of them if there are fewer.

    Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew, and
    queries are partitioned into blocks. Each task loads one shard into an :class:`MTree` and runs
    one block of queries, so neither table is broadcast and task size is independent of table size.

    Scores are exact integers if both tables have integer vectors, and doubles otherwise. Rows are
    dropped if the id or vector is null, a component is null or non-finite, or the norm is large
    enough for a score to overflow. Vectors with fewer dimensions are zero-padded. Duplicate ids
    keep the lexicographically smallest vector. Other columns are ignored, and the result is empty
    if either input is empty.

    Args:
        vectors: Candidate vectors, with an integer id column and a numeric array column.
        queries: Query vectors, with the same two columns.
        k: Number of candidates to return per query.
        id_col: Name of the id column.
        vector_col: Name of the vector column.
        exclude_own_id: Whether to exclude the candidate with the same id as the query.
        shard_rows: Approximate number of vectors per tree.
        block_rows: Approximate number of queries per task.

    Returns:
        ``query_id``, 1-based ``rank``, the candidate id and ``score``. Ties go to the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (vectors, queries)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    vectors, queries = (
        materialize(_prepare_vectors(df, id_col, vector_col, score_type), "vectors")
        for df in (vectors, queries)
    )
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        keyed = df.select("*", shard.alias("shard"), block.alias("block"))
        return keyed.repartition(n_shards, "shard", "block").groupBy("shard", "block")

    candidates = (
        group_by_tile(
            vectors, _hash_partition_id(n_shards), _explode_partition_ids(n_blocks)
        )
        .cogroup(
            group_by_tile(
                queries, _explode_partition_ids(n_shards), _hash_partition_id(n_blocks)
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, exclude_own_id),
            f"query_id long, id long, score {score_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.filter(col("rank") <= k)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, score_type: str
) -> DataFrame:
    """Keep one valid vector per id. The norm check also rejects null or non-finite components."""
    components = col(vector_col).cast("array<double>")
    squared_norm = aggregate(components, lit(0.0), lambda acc, x: acc + x * x)
    return (
        df.filter(
            col(id_col).isNotNull() & (squared_norm < _MAX_SQUARED_NORM[score_type])
        )
        .groupBy(col(id_col).cast("long").alias("id"))
        .agg(F.min(col(vector_col).cast(f"array<{score_type}>")).alias("vector"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(F.hash("id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims), components.dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    score_type = shard.schema.field("vector").type.value_type
    schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": score_type})
    if not shard.num_rows or not block.num_rows:
        return schema.empty_table()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    tree = MTree(shard["id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
    results = []
    for query_id, query in zip(
        block["id"].to_numpy(), _to_matrix(block["vector"], n_dims)
    ):
        ids, scores = tree.search(query, k + exclude_own_id)
        top_indices = np.flatnonzero((ids != query_id) | (not exclude_own_id))[:k]
        results.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=schema)
