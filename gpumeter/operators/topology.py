"""Connected components of nodes linked by shared jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gpumeter.functions.ids import is_real_job
from gpumeter.operators.components import find_connected_components
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import join_spread
from gpumeter.sources.scratch import materialize


def linked_node_groups(samples: DataFrame) -> DataFrame:
    """Group nodes transitively connected by shared jobs, since they must be drained or moved together.

    Each job links its nodes to the one with the smallest ID, so a job on n nodes produces n - 1
    edges instead of all pairs. Very large jobs and groups are spread across all tasks to avoid skew.

    Returns:
        One row per node, with its ``group_id`` (the group's smallest node ID) and the group's
        counts of nodes and real jobs.
    """
    real_job_id = when(is_real_job(col("job_id")), col("job_id")).alias("job_id")
    placements = materialize(
        filter_not_null(samples, "node_id").select("node_id", real_job_id).distinct(),
        "placements",
    )
    job_nodes = filter_not_null(placements, "job_id")
    min_node_per_job = job_nodes.groupBy("job_id").agg(F.min("node_id").alias("parent"))
    edges = (
        join_spread(job_nodes, min_node_per_job, "job_id", ["node_id"])
        .filter(col("node_id") != col("parent"))
        .withColumnRenamed("node_id", "child")
    )
    roots = find_connected_components(edges).withColumnRenamed("child", "node_id")

    # Each job belongs to exactly one group, so count it once, on its node with the smallest ID.
    nodes = (
        placements.select("node_id", lit(0).alias("jobs"))
        .unionByName(
            min_node_per_job.select(
                col("parent").alias("node_id"), lit(1).alias("jobs")
            )
        )
        .groupBy("node_id")
        .agg(F.sum("jobs").alias("jobs"))
        .join(roots, "node_id", "left")
        .select("node_id", "jobs", coalesce("parent", "node_id").alias("group_id"))
    )
    members = materialize(nodes, "group-members")
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_nodes"), F.sum("jobs").alias("group_jobs")
    )
    return join_spread(members, group_stats, "group_id", ["node_id"]).select(
        "node_id", *group_stats.columns
    )
