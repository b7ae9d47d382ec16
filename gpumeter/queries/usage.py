"""Usage aggregations by period, node, job, device, cluster and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gpumeter.operators import rollups, sketches, timeseries
from gpumeter.queries.fragments import (
    CLUSTERED_CTE,
    DEVICE_COUNT,
    DOMINANT_TYPE,
    GPU_HOURS,
    READING_COLUMNS,
    REGISTERED_JOBS_CTE,
    SAMPLES_CTE,
    USAGE_HOURS,
    usage_category_sql,
    mean,
    round2_sql,
    total,
)
from gpumeter.sources.dataset import Dataset
from gpumeter.sources.scratch import create_scratch_folder
from gpumeter.sources.tables import Table

# Maps each interval to its calendar unit and the SQL label for the period starting at ``period``.
_PERIODS = {
    "hourly": ("hour", "period"),
    "daily": ("day", "period"),
    "weekly": ("week", "period + INTERVAL 6 DAY"),
    "monthly": ("month", "last_day(period)::TIMESTAMP"),
}
_WORK_SHARE = f"{round2_sql('avg(at_work::INTEGER)')} AS is_work_hours_mean"
_WORKLOAD = f"{round2_sql(mean('mem_per_util'))} AS memory_per_utilization_mean, {DOMINANT_TYPE} AS job_type"


def _usage_by_period_sql(interval: str, extra: str = "") -> str:
    unit, label_expr = _PERIODS[interval]
    start = f"date_trunc('{unit}', ts)::TIMESTAMP"
    return f"""
    SELECT {label_expr} AS time_period, {READING_COLUMNS},
        count(DISTINCT job_id) AS job_id_nunique, count(DISTINCT node_id) AS node_id_nunique,
        count(DISTINCT gpu_id) AS gpu_id_nunique, {USAGE_HOURS}, {extra}
    FROM (
        SELECT unnest(generate_series(min({start}), max({start}), INTERVAL 1 {unit})) AS period
        FROM samples)
    LEFT JOIN samples ON period = {start}
    GROUP BY period"""


def _usage_by_id_sql(key: str, count_col: str, extra: str = "") -> str:
    return f"""
    WITH {SAMPLES_CTE}
    SELECT {key}, {READING_COLUMNS},
        count(DISTINCT {count_col}) AS {count_col}_nunique, count(DISTINCT gpu_id) AS gpu_id_nunique,
        {round2_sql(mean('util / 100'))} AS gpu_efficiency_ratio_mean, {USAGE_HOURS},
        memory_used_gb_sum * gpu_hours AS memory_hours, {extra}
    FROM samples WHERE {key} IS NOT NULL GROUP BY {key}"""


_GROUP_FIGURES = f"""{READING_COLUMNS},
    count(DISTINCT job_id) AS job_id_nunique, count(DISTINCT node_id) AS node_id_nunique,
    {DEVICE_COUNT} AS device_count, {USAGE_HOURS}, {total('mem')} / 60 AS memory_gb_hours"""


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization, memory, active jobs and GPU hours by hour, including empty hours."""
    return timeseries.usage_by_period(Dataset(spark, data_dir).facts(), "hourly")


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the :func:`hourly_usage` metrics by day."""
    return timeseries.usage_by_period(Dataset(spark, data_dir).facts(), "daily")


def weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the :func:`hourly_usage` metrics by week, labelled by the week-ending Sunday."""
    return timeseries.usage_by_period(Dataset(spark, data_dir).facts(), "weekly")


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the :func:`hourly_usage` metrics by month, labelled by the month-end date."""
    return timeseries.usage_by_period(Dataset(spark, data_dir).facts(), "monthly")


HOURLY_USAGE_SQL = f"WITH {SAMPLES_CTE} {_usage_by_period_sql('hourly')}"
DAILY_USAGE_SQL = f"WITH {SAMPLES_CTE} {_usage_by_period_sql('daily')}"
WEEKLY_USAGE_SQL = f"WITH {SAMPLES_CTE} {_usage_by_period_sql('weekly')}"
MONTHLY_USAGE_SQL = f"WITH {SAMPLES_CTE} {_usage_by_period_sql('monthly')}"


def time_usage_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by hour, day, week and month, with the share of samples in work hours."""
    enriched_df = Dataset(spark, data_dir).enriched()
    return timeseries.usage_by_all_periods(
        enriched_df, timeseries.ENRICHED_PERIOD_METRICS
    )


TIME_USAGE_ENRICHED_SQL = f"WITH {SAMPLES_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS grain, * FROM ({_usage_by_period_sql(name, _WORK_SHARE)})"
    for name in _PERIODS
)


def usage_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly utilization, memory and active jobs, with a work-hours flag."""
    return timeseries.hourly_usage_with_work_flag(Dataset(spark, data_dir).enriched())


USAGE_TIMESERIES_SQL = f"""
WITH {SAMPLES_CTE}
SELECT time_period, gpu_utilization_percent_mean, memory_used_gb_mean, job_id_nunique,
    coalesce(is_work_hours_mean > 0.5, false) AS is_work_bucket
FROM ({_usage_by_period_sql('hourly', _WORK_SHARE)})"""


def time_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series per node, filling gaps with zero counts and null utilization."""
    metrics = ["samples", "gpu_hours", "gpu_utilization_percent_mean"]
    facts = Dataset(spark, data_dir).facts()
    return timeseries.usage_by_period(facts, "hourly", metrics, keys=["node_id"])


TIME_GAP_FILL_SQL = f"""
WITH {SAMPLES_CTE}, hours AS (SELECT *, date_trunc('hour', ts) AS time_period FROM samples)
SELECT node_id, time_period, count(ts) AS samples, count(ts) / 60 AS gpu_hours,
    {round2_sql(mean('util'))} AS gpu_utilization_percent_mean
FROM (
    SELECT node_id,
        unnest(generate_series(min(time_period), max(time_period), INTERVAL 1 HOUR)) AS time_period
    FROM hours WHERE node_id IS NOT NULL GROUP BY node_id)
LEFT JOIN hours USING (node_id, time_period)
GROUP BY node_id, time_period"""


def rolling_node_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day GPU hours and utilization for each node."""
    return timeseries.rolling_node_usage(Dataset(spark, data_dir).facts())


ROLLING_NODE_UTILIZATION_SQL = f"""
WITH {SAMPLES_CTE}
SELECT days.node_id, usage_date,
    count(*) FILTER (ts::DATE = usage_date) / 60 AS gpu_hours,
    avg(util) FILTER (ts::DATE = usage_date) AS avg_utilization,
    {GPU_HOURS} AS gpu_hours_7d, avg(util) AS avg_utilization_7d
FROM (SELECT DISTINCT node_id, ts::DATE AS usage_date FROM samples) AS days
JOIN samples ON samples.node_id = days.node_id AND ts::DATE BETWEEN usage_date - 6 AND usage_date
GROUP BY days.node_id, usage_date"""


def node_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization, memory and GPU hours by node over the full history."""
    return rollups.usage_by_node(Dataset(spark, data_dir).facts())


def node_usage_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend :func:`node_usage` with memory per utilization and the dominant workload type."""
    return rollups.usage_by_node(
        Dataset(spark, data_dir).enriched(), rollups.NODE_WORKLOAD_METRICS
    )


NODE_USAGE_SQL = _usage_by_id_sql("node_id", "job_id")
NODE_USAGE_ENRICHED_SQL = _usage_by_id_sql("node_id", "job_id", _WORKLOAD)


def job_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization, memory and GPU hours by job over the full history."""
    return rollups.usage_by_job(Dataset(spark, data_dir).facts())


def job_usage_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend :func:`job_usage` with memory per utilization, dominant type and work-hours share."""
    return rollups.usage_by_job(
        Dataset(spark, data_dir).enriched(), rollups.JOB_WORKLOAD_METRICS
    )


JOB_USAGE_SQL = _usage_by_id_sql("job_id", "node_id")
JOB_USAGE_ENRICHED_SQL = _usage_by_id_sql(
    "job_id", "node_id", f"{_WORKLOAD}, {_WORK_SHARE}"
)


def job_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's duration, mean usage, dominant workload type and distinct node count."""
    return rollups.job_lifespans(Dataset(spark, data_dir).enriched())


JOB_PERSISTENCE_SQL = f"""
WITH {SAMPLES_CTE}
SELECT job_id, min(ts) AS timestamp_min, max(ts) AS timestamp_max,
    {round2_sql(mean('util'))} AS gpu_utilization_percent_mean, {round2_sql(mean('mem'))} AS memory_used_gb_mean,
    {DOMINANT_TYPE} AS job_type, count(DISTINCT node_id) AS node_id_nunique,
    count(DISTINCT gpu_id) AS gpu_id_nunique,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 36e8 AS duration_hours
FROM samples WHERE job_id IS NOT NULL GROUP BY job_id"""


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization, memory and GPU hours by physical GPU."""
    return rollups.usage_by_device(Dataset(spark, data_dir).facts())


DEVICE_USAGE_SQL = f"""
WITH {SAMPLES_CTE}
SELECT node_id, gpu_id, {READING_COLUMNS}, count(DISTINCT job_id) AS job_id_nunique, {USAGE_HOURS},
    {total('mem')} / 60 AS memory_gb_hours
FROM samples WHERE node_id IS NOT NULL AND gpu_id IS NOT NULL GROUP BY node_id, gpu_id"""


def usage_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the node dimension and aggregate utilization, memory and GPU hours by cluster."""
    data = Dataset(spark, data_dir)
    return rollups.usage_by_cluster(data.facts(), data.read("nodes_dim"))


USAGE_BY_CLUSTER_SQL = f"""
WITH {SAMPLES_CTE}, {CLUSTERED_CTE}
SELECT cluster_name, {_GROUP_FIGURES} FROM clustered GROUP BY cluster_name"""


def usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the job dimension and aggregate utilization, memory and GPU hours by submitting user."""
    data = Dataset(spark, data_dir)
    return rollups.usage_by_user(data.facts(), data.read("jobs_dim"))


USAGE_BY_USER_SQL = f"""
WITH {SAMPLES_CTE}, {REGISTERED_JOBS_CTE}
SELECT coalesce(user_name, 'unknown') AS user_name, {_GROUP_FIGURES}
FROM samples LEFT JOIN registered_jobs USING (job_id) GROUP BY 1"""


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by month, cluster and category, with all subtotals and the grand total."""
    data = Dataset(spark, data_dir)
    return rollups.usage_cube(data.facts(), data.read("nodes_dim"))


USAGE_CUBE_SQL = f"""
WITH {SAMPLES_CTE}, {CLUSTERED_CTE}
SELECT usage_month, cluster_name, usage_category, {GPU_HOURS} AS gpu_hours,
    {total('util')} / 6000 AS used_gpu_hours, count(DISTINCT job_id) AS jobs, {DEVICE_COUNT} AS devices
FROM (
    SELECT *, coalesce(strftime(ts, '%Y-%m'), 'unknown') AS usage_month,
        coalesce({usage_category_sql('util')}, 'unknown') AS usage_category
    FROM clustered)
GROUP BY CUBE (usage_month, cluster_name, usage_category) HAVING count(*) > 0"""


def active_jobs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct jobs and devices per day, week and month from stored daily sketches."""
    sketch_df = sketches.build_daily_sketches(Dataset(spark, data_dir).samples())
    table = Table(
        spark,
        f"{create_scratch_folder(spark, 'activity')}/daily_sketches",
        sketch_df.schema,
    )
    table.append(sketch_df)
    return sketches.estimate_activity(table.read())
