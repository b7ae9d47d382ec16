"""Usage profiles that the data suggests, as an alternative to fixed utilization thresholds.

This is k-means on each job's mean utilization and memory. It starts from the groups that the
thresholds give, so it can only fit better than they do, and with exact sums it finds the same
profiles on any cluster. MLlib's k-means offers neither, as its start depends on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from gpumeter.config import Fleet, WorkloadRules
from gpumeter.functions.ids import is_real_job
from gpumeter.functions.numeric import exact_mean
from gpumeter.functions.workload import WORKLOAD_TYPES, workload_type
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.metrics import rollup
from gpumeter.sources.scratch import materialize

NUM_PROFILES = len(WORKLOAD_TYPES)
MAX_ITERATIONS = 500

# A job's utilization and memory, each as a share of what a GPU has.
Point = tuple[float, float]
_FEATURE_COLUMNS = ("util_share", "memory_share")


def assign_job_profiles(
    facts: DataFrame,
    fleet: Fleet = Fleet(),
    rules: WorkloadRules = WorkloadRules(),
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign every real job with both readings to the nearest of four profile centres.

    There are fewer profiles only if there are fewer distinct jobs.

    Args:
        facts: The facts.
        fleet: Gives the memory that a share of 1 stands for.
        rules: The thresholds to start from.
        tolerance: How far a centre may lie from the mean of its jobs.
    """
    readings = ["avg_utilization", "avg_memory_gb"]
    means = rollup(facts.filter(is_real_job(col("job_id"))), ["job_id"], readings)
    points = filter_not_null(means, *readings).select(
        "job_id",
        (col("avg_utilization") / 100).alias("util_share"),
        (col("avg_memory_gb") / fleet.memory_total_gb).alias("memory_share"),
        workload_type(col("avg_utilization"), rules).alias("job_type"),
    )
    jobs = materialize(points, "job-points")
    return _assign_nearest_centroid(jobs, _fit_centroids(jobs, tolerance)).drop(
        "job_type", "distance"
    )


def _fit_centroids(jobs: DataFrame, tolerance: float) -> list[Point]:
    """Move each centre to the mean of its jobs until none would move beyond ``tolerance``."""
    mean = struct(*(exact_mean(col(axis)) for axis in _FEATURE_COLUMNS)).alias("mean")
    centres = sorted(
        tuple(row.mean) for row in jobs.groupBy("job_type").agg(mean).collect()
    )
    if not centres:
        return [(0.0, 0.0)]
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_nearest_centroid(jobs, centres).groupBy("profile_id")
        profiles = sorted(
            assigned.agg(mean, F.max("distance").alias("radius")).collect()
        )
        centres = [centres[profile.profile_id] for profile in profiles]
        means = [tuple(profile.mean) for profile in profiles]
        if len(centres) < NUM_PROFILES and any(
            profile.radius > 0 for profile in profiles
        ):
            centres.append(_find_farthest_point(jobs, centres))
        elif max(map(math.dist, centres, means)) <= tolerance:
            return centres
        else:
            centres = means
    raise RuntimeError(f"job profiles did not settle within {MAX_ITERATIONS} passes")


def _assign_nearest_centroid(jobs: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the nearest centre and the distance to it. Ties go to the lower profile."""
    util_share, memory_share = map(col, _FEATURE_COLUMNS)
    options = [
        struct(
            hypot(util_share - x, memory_share - y).alias("distance"),
            lit(number).alias("profile_id"),
            lit(x).alias("center_util"),
            lit(y).alias("center_memory"),
        )
        for number, (x, y) in enumerate(centres)
    ]
    nearest = jobs.withColumn("nearest", array_min(array(*options)))
    return nearest.select(*jobs.columns, "nearest.*")


def _find_farthest_point(jobs: DataFrame, centres: Sequence[Point]) -> Point:
    """The point that the centres describe worst."""
    worst = (
        _assign_nearest_centroid(jobs, centres)
        .agg(F.max(struct("distance", *_FEATURE_COLUMNS)))
        .first()[0]
    )
    return worst.util_share, worst.memory_share
