"""Usage rollups by node, job, device, cluster and user.

Each rollup accepts facts or a pre-aggregated summary from :mod:`gpumeter.operators.summaries`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format

from gpumeter.config import UNKNOWN
from gpumeter.functions.periods import month_start
from gpumeter.operators.dimensions import with_cluster, with_submitter
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.metrics import get_required_measures, metric_columns, rollup
from gpumeter.operators.summaries import build_agg_exprs, pre_aggregate
from gpumeter.schemas import DEVICE_KEY
from gpumeter.sources.scratch import materialize

READING_METRICS = (
    "gpu_utilization_percent_mean",
    "gpu_utilization_percent_max",
    "gpu_utilization_percent_min",
    "memory_used_gb_mean",
    "memory_used_gb_max",
    "memory_used_gb_sum",
    "duration_seconds_sum",
)
HOURS_METRICS = ("gpu_hours", "effective_gpu_hours")

_EFFICIENCY_METRICS = (
    "gpu_id_nunique",
    "gpu_efficiency_ratio_mean",
    *HOURS_METRICS,
    "memory_hours",
)
NODE_METRICS = (*READING_METRICS, "job_id_nunique", *_EFFICIENCY_METRICS)
JOB_METRICS = (*READING_METRICS, "node_id_nunique", *_EFFICIENCY_METRICS)
DEVICE_METRICS = (*READING_METRICS, "job_id_nunique", *HOURS_METRICS, "memory_gb_hours")
GROUP_METRICS = (
    *READING_METRICS,
    "job_id_nunique",
    "node_id_nunique",
    "device_count",
    *HOURS_METRICS,
    "memory_gb_hours",
)
LIFESPAN_METRICS = (
    "timestamp_min",
    "timestamp_max",
    "gpu_utilization_percent_mean",
    "memory_used_gb_mean",
    "job_type",
    "node_id_nunique",
    "gpu_id_nunique",
    "duration_hours",
)

# Optional metrics for the node and job rollups. These require enriched facts.
NODE_WORKLOAD_METRICS = ("memory_per_utilization_mean", "job_type")
JOB_WORKLOAD_METRICS = (*NODE_WORKLOAD_METRICS, "is_work_hours_mean")


def usage_by_node(facts: DataFrame, extra_metrics: Sequence[str] = ()) -> DataFrame:
    """Aggregate utilization, memory, GPU hours and any ``extra_metrics`` per node."""
    return rollup(
        filter_not_null(facts, "node_id"), ["node_id"], [*NODE_METRICS, *extra_metrics]
    )


def usage_by_job(facts: DataFrame, extra_metrics: Sequence[str] = ()) -> DataFrame:
    """Aggregate utilization, memory, GPU hours and any ``extra_metrics`` per job, including job 0."""
    return rollup(
        filter_not_null(facts, "job_id"), ["job_id"], [*JOB_METRICS, *extra_metrics]
    )


def usage_by_device(facts: DataFrame) -> DataFrame:
    """Aggregate utilization, memory and GPU hours per physical GPU."""
    return rollup(filter_not_null(facts, *DEVICE_KEY), DEVICE_KEY, DEVICE_METRICS)


def usage_by_cluster(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate usage per cluster. Samples with no match in ``nodes`` are grouped under ``unknown``."""
    node_summary = pre_aggregate(
        facts, ["node_id"], get_required_measures(GROUP_METRICS)
    )
    return rollup(with_cluster(node_summary, nodes), ["cluster_name"], GROUP_METRICS)


def usage_by_user(facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate usage per submitter. Samples with no match in ``jobs`` are grouped under ``unknown``."""
    job_summary = materialize(
        pre_aggregate(facts, ["job_id"], get_required_measures(GROUP_METRICS)),
        "job-summary",
    )
    return rollup(with_submitter(job_summary, jobs), ["user_name"], GROUP_METRICS)


def job_lifespans(enriched_facts: DataFrame) -> DataFrame:
    """Compute each job's time range, mean usage, most frequent type, and node and GPU ID counts."""
    return rollup(
        filter_not_null(enriched_facts, "job_id"), ["job_id"], LIFESPAN_METRICS
    )


def usage_cube(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate usage by month, cluster and usage category, with all subtotals and the grand total.

    Missing dimension values become ``unknown``, so null always marks a subtotal. The cube replicates
    its input rows, so samples are first pre-aggregated to one row per job and device in each cell.
    """
    dimension_cols = ["usage_month", "cluster_name", "usage_category"]
    metrics = ["gpu_hours", "used_gpu_hours"]
    measures = [*get_required_measures(metrics), "jobs", "devices"]
    monthly = facts.withColumn("month", month_start(col("ts")))
    summary = (
        with_cluster(
            pre_aggregate(monthly, ["month", "usage_category"], measures), nodes
        )
        .withColumn("usage_month", date_format("month", "yyyy-MM"))
        .fillna(UNKNOWN, dimension_cols)
    )
    totals = summary.cube(*dimension_cols).agg(*build_agg_exprs(summary, measures))
    return totals.select(*dimension_cols, *metric_columns(metrics), "jobs", "devices")
