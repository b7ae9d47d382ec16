"""Capacity and maintenance planning queries: idle time, peak load, job runs and node groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gpumeter.operators import activity, topology
from gpumeter.queries.fragments import (
    CLUSTERED_CTE,
    DEVICE_COUNT,
    GPU_HOURS,
    SAMPLES_CTE,
)
from gpumeter.sources.dataset import Dataset


def idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GPU idle streaks of at least 15 minutes, with the minutes allocated to a job in each."""
    return activity.idle_streaks(Dataset(spark, data_dir).facts())


IDLE_STREAKS_SQL = f"""
WITH {SAMPLES_CTE}, idle AS (
    SELECT node_id, gpu_id, date_trunc('minute', ts) AS slot, bool_or(job_id != 0) AS held
    FROM samples WHERE node_id IS NOT NULL AND gpu_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2, 3 HAVING max(util) < 5)
SELECT node_id, gpu_id, min(slot) AS streak_start, max(slot) + INTERVAL 1 MINUTE AS streak_end,
    count(*) AS idle_minutes, count(*) FILTER (held) AS held_minutes
FROM (
    SELECT *,
        slot - to_minutes(row_number() OVER (PARTITION BY node_id, gpu_id ORDER BY slot)) AS anchor
    FROM idle)
GROUP BY node_id, gpu_id, anchor HAVING count(*) >= 15"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of busy GPUs and concurrent jobs per cluster and day."""
    dataset = Dataset(spark, data_dir)
    return activity.peak_concurrency(dataset.facts(), dataset.read("nodes_dim"))


PEAK_CONCURRENCY_SQL = f"""
WITH {SAMPLES_CTE}, {CLUSTERED_CTE}
SELECT cluster_name, slot::DATE AS usage_date, max(gpus) AS peak_gpus,
    first(slot ORDER BY gpus DESC, slot) AS peak_minute, max(jobs) AS peak_jobs
FROM (
    SELECT cluster_name, date_trunc('minute', ts) AS slot, {DEVICE_COUNT} AS gpus,
        count(DISTINCT job_id) AS jobs
    FROM clustered
    WHERE node_id IS NOT NULL AND gpu_id IS NOT NULL AND ts IS NOT NULL AND job_id != 0
    GROUP BY 1, 2)
GROUP BY 1, 2"""


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each job's samples into runs, splitting on gaps longer than ten minutes."""
    return activity.job_runs(Dataset(spark, data_dir).facts())


JOB_RUNS_SQL = f"""
WITH {SAMPLES_CTE}, marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY job_id ORDER BY ts) + INTERVAL 10 MINUTE AS resumed
    FROM samples WHERE job_id != 0 AND ts IS NOT NULL)
SELECT job_id, min(ts) AS run_start, max(ts) AS run_end, {GPU_HOURS} AS gpu_hours,
    avg(util) AS avg_utilization
FROM (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY job_id ORDER BY ts) AS run FROM marked)
GROUP BY job_id, run"""


def linked_node_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of nodes that share jobs and must be drained or moved together."""
    return topology.linked_node_groups(Dataset(spark, data_dir).samples())


LINKED_NODE_GROUPS_SQL = """
WITH RECURSIVE placements AS (
    SELECT DISTINCT node_id, nullif(job_id, 0) AS job_id FROM gpu_samples
    WHERE node_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.node_id, b.node_id AS other
    FROM placements a JOIN placements b USING (job_id)),
reach (origin, node_id) AS (
    SELECT node_id, node_id FROM placements
    UNION SELECT origin, other FROM reach JOIN links USING (node_id)),
members AS (SELECT node_id, min(origin) AS group_id FROM reach GROUP BY node_id)
SELECT node_id, group_id, group_nodes, group_jobs
FROM members JOIN (
    SELECT group_id, count(DISTINCT node_id) AS group_nodes, count(DISTINCT job_id) AS group_jobs
    FROM members JOIN placements USING (node_id) GROUP BY group_id) USING (group_id)"""
