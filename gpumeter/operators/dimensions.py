"""Node and job dimensions: deduplication, default rows for new keys, and lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, lower, trim

from gpumeter.config import (
    DEFAULT_CLUSTER,
    DEFAULT_JOB_TYPE,
    DEFAULT_USER,
    NODE_NAME_PREFIX,
    UNKNOWN,
)
from gpumeter.functions.periods import utc_literal
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import align_join_key_type, join_skewed, join_spread
from gpumeter.operators.keyed import first_per_key, last_per_key
from gpumeter.schemas import DEVICE_KEY, JOB_SCHEMA, NODE_SCHEMA


def deduplicate_nodes(nodes: DataFrame) -> DataFrame:
    """Deduplicate node rows appended by multiple loads, keeping one row per node."""
    return first_per_key(
        filter_not_null(nodes, "node_id").select(NODE_SCHEMA.names), ["node_id"]
    )


def deduplicate_jobs(jobs: DataFrame) -> DataFrame:
    """Deduplicate job rows appended by multiple loads, keeping each job's earliest submission."""
    order_by = ["submission_time", "user_name", "job_type"]
    return first_per_key(
        filter_not_null(jobs, "job_id").select(JOB_SCHEMA.names), ["job_id"], order_by
    )


def _distinct_ids(samples: DataFrame, key: str) -> DataFrame:
    return filter_not_null(samples, key).select(key).distinct()


def build_default_nodes(samples: DataFrame) -> DataFrame:
    """Build a default dimension row for each node in the samples."""
    return _distinct_ids(samples, "node_id").select(
        "node_id",
        concat(lit(NODE_NAME_PREFIX), "node_id").alias("node_name"),
        lit(DEFAULT_CLUSTER).alias("cluster_name"),
    )


def build_default_jobs(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Build a default dimension row for each job in the samples, with submission time ``as_of``."""
    return _distinct_ids(samples, "job_id").select(
        "job_id",
        lit(DEFAULT_USER).alias("user_name"),
        lit(DEFAULT_JOB_TYPE).alias("job_type"),
        utc_literal(as_of).alias("submission_time"),
    )


def first_submissions(submissions: DataFrame) -> DataFrame:
    """Return each job's first complete record in a batch, ordered by ``seq_no``."""
    complete = filter_not_null(submissions, *JOB_SCHEMA.names)
    return first_per_key(complete, ["job_id"], ["seq_no"]).select(JOB_SCHEMA.names)


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return each job's latest complete record in a batch, ordered by ``seq_no``."""
    complete = filter_not_null(submissions, *JOB_SCHEMA.names)
    return last_per_key(complete, ["job_id"], ["seq_no"]).select(JOB_SCHEMA.names)


def declared_types(jobs: DataFrame) -> DataFrame:
    """Return each job's ``declared_type``, trimmed and lowercased."""
    return deduplicate_jobs(jobs).select(
        "job_id", lower(trim("job_type")).alias("declared_type")
    )


def with_cluster(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``cluster_name`` of each row's node, defaulting to ``unknown``.

    Even a summary can be skewed, since a busy node has a row per job and hour. The dimension is
    therefore counted first to choose between a broadcast join and a salted join.
    """
    clusters = align_join_key_type(
        deduplicate_nodes(nodes).drop("node_name"), rows, "node_id"
    )
    joined = join_skewed(rows, clusters, "node_id", nodes.count(), "left")
    return joined.fillna(UNKNOWN, "cluster_name")


def with_submitter(summary: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the ``user_name`` that submitted each row's job, defaulting to ``unknown``.

    The summary must be grouped by at least job and device. It is read twice and should be
    materialized. Job 0, null job ids and jobs spanning many devices are hot keys and are salted.
    """
    users = align_join_key_type(
        deduplicate_jobs(jobs).select("job_id", "user_name"), summary, "job_id"
    )
    return join_spread(summary, users, "job_id", DEVICE_KEY, "left").fillna(
        UNKNOWN, "user_name"
    )
