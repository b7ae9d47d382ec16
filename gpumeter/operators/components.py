"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    when,
)

from gpumeter.operators.joins import find_hot_keys, join_spread
from gpumeter.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find each component's minimum vertex, given edges from ``child`` to a smaller ``parent``.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows, and a chain of n
    vertices converges in about log n iterations. Each iteration is materialized to truncate the
    plan, and salts high-degree vertices, such as the root of a giant component, to avoid skew.

    Returns:
        One row per non-root vertex, with its root as ``parent``.
    """
    edges = materialize(edges.select("child", "parent").distinct(), "links")
    while True:
        hot_keys = find_hot_keys(
            edges.select(explode(array("child", "parent")).alias("end")), "end"
        )
        observation = Observation()
        updated_edges = _small_star(_large_star(edges, hot_keys), hot_keys)
        observed_edges = updated_edges.observe(
            observation, count_if("moved").alias("moved")
        )
        edges = materialize(observed_edges.drop("moved"), "links")
        if not observation.get["moved"]:
            return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: Sequence) -> DataFrame:
    """Point each edge at its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    return join_spread(
        edges, grandparents, "parent", ["child"], "left", hot_keys
    ).select(
        "child",
        coalesce("lowest", "parent").alias("parent"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, hot_keys: Sequence) -> DataFrame:
    """Connect each vertex and its other parents to that vertex's minimum parent."""
    is_min_parent = col("parent") == col("lowest")
    vertex = when(is_min_parent, col("child")).otherwise(col("parent"))
    return (
        join_spread(edges, _min_parents(edges), "child", ["parent"], hot=hot_keys)
        .groupBy(vertex.alias("vertex"), "lowest")
        .agg(bool_or(col("moved") | ~is_min_parent).alias("moved"))
        .withColumnsRenamed({"vertex": "child", "lowest": "parent"})
    )
