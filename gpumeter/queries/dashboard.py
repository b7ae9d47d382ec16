"""Queries for the usage dashboard's KPIs, filters and tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gpumeter.config import DEFAULT_CLUSTER
from gpumeter.functions.workload import INFERENCE, TRAINING
from gpumeter.operators import filters, kpis, workloads
from gpumeter.plans import report
from gpumeter.queries.fragments import (
    BILL,
    DOMINANT_TYPE,
    GPU_HOURS,
    REGISTERED_JOBS_CTE,
    SAMPLES_CTE,
    mean,
    round2_sql,
    total,
)
from gpumeter.sources.dataset import Dataset
from gpumeter.sources.scratch import create_scratch_folder

_UTILIZATION = f"{round2_sql(mean('util'))} AS gpu_utilization_percent_mean"
_MEMORY = f"{round2_sql(mean('mem'))} AS memory_used_gb_mean"
_JOBS = "count(DISTINCT job_id) AS job_id_nunique"


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample with its workload type, work-hours flag, date parts and memory ratio."""
    return Dataset(spark, data_dir).enriched().select(*report.DETAIL_COLUMNS)


ENRICHED_FACT_SQL = f"""
WITH {SAMPLES_CTE}
SELECT job_id, node_id, gpu_id, ts, util AS gpu_utilization_percent, mem AS memory_used_gb,
    row_type AS job_type, at_work AS is_work_hours, hour(ts)::INTEGER AS hour_of_day,
    dayname(ts) AS day_of_week, mem_per_util AS memory_per_utilization
FROM samples"""


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven dashboard datasets and return their row counts by workload type."""
    datasets = report.build_report_datasets(Dataset(spark, data_dir).facts())
    tables = report.publish_report(datasets, create_scratch_folder(spark, "report"))
    return report.count_by_type({name: table.read() for name, table in tables.items()})


REPORT_BUNDLE_SQL = f"""
WITH {SAMPLES_CTE},
entries (dataset, job_type) AS (
    SELECT 'fact', coalesce(row_type, 'Unknown') FROM samples
    UNION ALL
    SELECT 'nodes', {DOMINANT_TYPE} FROM samples WHERE node_id IS NOT NULL GROUP BY node_id
    UNION ALL
    SELECT unnest(['jobs', 'billing', 'job_persistence']), {DOMINANT_TYPE}
    FROM samples WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT dataset, job_type, count(*) AS row_count FROM entries GROUP BY ALL
UNION ALL
SELECT 'hourly', 'all', date_diff('hour', min(ts), max(ts)) + 1 FROM samples HAVING count(ts) > 0
UNION ALL
SELECT 'daily', 'all', date_diff('day', min(ts), max(ts)) + 1 FROM samples HAVING count(ts) > 0"""


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide GPU hours, utilization, cost, job count and job duration in one row."""
    return kpis.fleet_kpis(Dataset(spark, data_dir).enriched())


FLEET_KPIS_SQL = f"""
WITH {SAMPLES_CTE}, jobs AS (
    SELECT {BILL} AS bill, (epoch_us(max(ts)) - epoch_us(min(ts))) / 36e8 AS hours
    FROM samples WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT {GPU_HOURS} AS total_gpu_hours, {mean('util')} AS avg_utilization,
    {mean('util')} - 50 AS utilization_delta, (SELECT {total('bill')} FROM jobs) AS total_cost,
    count(DISTINCT job_id) AS active_jobs, avg(util) FILTER (at_work) AS work_hours_utilization,
    count(*) FILTER (util >= 80) / nullif(count(*), 0) * 100 AS training_percentage,
    {mean('mem_per_util')} AS avg_memory_per_utilization,
    (SELECT avg(hours) FROM jobs) AS avg_job_duration_hours
FROM samples"""


def usage_slice(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = date(2026, 1, 5),
    last_date: date | None = date(2026, 1, 27),
    job_types: Collection[str] | None = (TRAINING, INFERENCE),
    cluster: str | None = DEFAULT_CLUSTER,
    jobs: filters.Selection = None,
) -> DataFrame:
    """Return daily usage by workload type for the filtered samples. ``None`` disables a filter."""
    dataset = Dataset(spark, data_dir)
    nodes = None
    if cluster is not None:
        nodes = dataset.read("nodes_dim").filter(col("cluster_name") == cluster)
    usage_filter = filters.UsageFilter(first_date, last_date, job_types, nodes, jobs)
    return workloads.daily_type_usage(usage_filter.apply(dataset.enriched()))


USAGE_SLICE_SQL = f"""
WITH {SAMPLES_CTE}
SELECT ts::DATE AS usage_date, row_type AS job_type, {GPU_HOURS} AS gpu_hours, {_UTILIZATION},
    {_MEMORY}, {_JOBS}
FROM samples
WHERE ts::DATE BETWEEN '2026-01-05' AND '2026-01-27' AND row_type IN ('Training', 'Inference')
    AND node_id IN (SELECT node_id FROM nodes_dim WHERE cluster_name = 'Cluster-1')
GROUP BY 1, 2"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's filter options: date bounds, workload types and nodes."""
    return filters.filter_domains(Dataset(spark, data_dir).enriched())


FILTER_DOMAINS_SQL = f"""
WITH {SAMPLES_CTE}, domains (dimension, domain_value) AS (
    SELECT 'first_date', min(ts)::DATE::VARCHAR FROM samples
    UNION SELECT 'last_date', max(ts)::DATE::VARCHAR FROM samples
    UNION SELECT 'node_id', node_id::VARCHAR FROM samples
    UNION SELECT 'job_type', row_type FROM samples)
SELECT * FROM domains WHERE domain_value IS NOT NULL"""


def sample_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for all samples with the job-assigned, work-hours and training subsets."""
    return kpis.compare_subsets(Dataset(spark, data_dir).enriched())


SAMPLE_FILTERS_SQL = f"WITH {SAMPLES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{subset}' AS subset, count(*) AS samples, avg(util) AS avg_utilization,
        count(DISTINCT job_id) AS jobs FROM samples WHERE {predicate}"""
    for subset, predicate in [
        ("all", "true"),
        ("with_job", "job_id != 0"),
        ("work_hours", "at_work"),
        ("training", "util >= 80"),
    ]
)


def top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs by GPU hours."""
    return workloads.top_jobs(Dataset(spark, data_dir).enriched())


TOP_JOBS_SQL = f"""
WITH {SAMPLES_CTE}
SELECT job_id, (row_number() OVER (ORDER BY count(*) DESC, job_id))::INTEGER AS job_rank,
    {GPU_HOURS} AS gpu_hours, {_UTILIZATION}, {DOMINANT_TYPE} AS job_type
FROM samples WHERE job_id IS NOT NULL GROUP BY job_id QUALIFY job_rank <= 10"""


def job_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of samples for each workload type."""
    return workloads.type_distribution(Dataset(spark, data_dir).enriched())


JOB_TYPE_DISTRIBUTION_SQL = f"""
WITH {SAMPLES_CTE}
SELECT row_type AS job_type, count(*) AS samples, count(*) / sum(count(*)) OVER () AS share
FROM samples WHERE row_type IS NOT NULL GROUP BY 1"""


def job_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean utilization, memory and memory per utilization by workload type."""
    return workloads.type_performance(Dataset(spark, data_dir).enriched())


JOB_TYPE_PERFORMANCE_SQL = f"""
WITH {SAMPLES_CTE}
SELECT row_type AS job_type, {_UTILIZATION}, {_MEMORY},
    {round2_sql(mean('mem_per_util'))} AS memory_per_utilization_mean
FROM samples WHERE row_type IS NOT NULL GROUP BY 1"""


def work_hours_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean utilization and active job count during and outside work hours."""
    return workloads.work_hours_comparison(Dataset(spark, data_dir).enriched())


WORK_HOURS_COMPARISON_SQL = f"""
WITH {SAMPLES_CTE} SELECT at_work AS is_work_hours, {_UTILIZATION}, {_JOBS} FROM samples GROUP BY 1"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean utilization and active job count by hour of day."""
    return workloads.hour_of_day_profile(Dataset(spark, data_dir).enriched())


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {SAMPLES_CTE}
SELECT hour(ts)::INTEGER AS hour_of_day, {_UTILIZATION}, {_JOBS}
FROM samples WHERE ts IS NOT NULL GROUP BY 1"""


def declared_vs_observed_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate jobs by their declared type and the type inferred from utilization."""
    dataset = Dataset(spark, data_dir)
    return workloads.declared_vs_observed(dataset.enriched(), dataset.read("jobs_dim"))


DECLARED_VS_OBSERVED_TYPE_SQL = f"""
WITH {SAMPLES_CTE}, {REGISTERED_JOBS_CTE}
SELECT coalesce(lower(trim(job_type, ' ')), 'unregistered') AS declared_type, observed_type,
    count(*) AS jobs, sum(n) / 60 AS gpu_hours
FROM (
    SELECT job_id, count(*) AS n, {DOMINANT_TYPE} AS observed_type
    FROM samples WHERE job_id != 0 GROUP BY job_id)
LEFT JOIN registered_jobs USING (job_id) GROUP BY 1, 2"""
