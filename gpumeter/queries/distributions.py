"""Histograms, box plots and scatter data by workload type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gpumeter.operators import distributions
from gpumeter.operators.facts import enrich, to_facts
from gpumeter.queries.fragments import DOMINANT_TYPE, REGISTERED_JOBS_CTE, SAMPLES_CTE
from gpumeter.sources.dataset import Dataset

_JOB_MICROS = f"""
    SELECT job_id, {DOMINANT_TYPE} AS job_type, epoch_us(max(ts)) - epoch_us(min(ts)) AS x
    FROM samples WHERE job_id IS NOT NULL GROUP BY job_id HAVING x IS NOT NULL"""


def _box_plot_sql(values: str, divisor: str) -> str:
    return f"""
    WITH {SAMPLES_CTE}, points AS (SELECT job_type, x::DOUBLE AS x FROM ({values}) WHERE x IS NOT NULL),
    boxes AS (SELECT job_type, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM points GROUP BY 1)
    SELECT job_type, count(*) AS n, min(x) / {divisor} AS min_value, q[1] / {divisor} AS q1,
        q[2] / {divisor} AS median_value, q[3] / {divisor} AS q3, max(x) / {divisor} AS max_value,
        min(x) FILTER (inside) / {divisor} AS whisker_low,
        max(x) FILTER (inside) / {divisor} AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM points JOIN boxes USING (job_type))
    GROUP BY job_type, q"""


def job_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of job durations by dominant type, with and without job 0."""
    durations = distributions.job_durations(Dataset(spark, data_dir).enriched())
    return distributions.job_duration_histogram(durations)


JOB_DURATION_HISTOGRAM_SQL = f"""
WITH {SAMPLES_CTE}, jobs AS ({_JOB_MICROS}),
ranged AS (
    SELECT *, min(x) OVER whole AS low, max(x) OVER whole - min(x) OVER whole AS span
    FROM (
        SELECT 'all' AS population, * FROM jobs
        UNION ALL SELECT 'real', * FROM jobs WHERE job_id != 0)
    WINDOW whole AS (PARTITION BY population))
SELECT population, job_type,
    if(span = 0, 1, least((x - low) * 20 // nullif(span, 0) + 1, 20))::INTEGER AS bin_no,
    (low + (bin_no - 1) * span / 20) / 36e8 AS lo, (low + bin_no * span / 20) / 36e8 AS hi,
    count(*) AS jobs
FROM ranged GROUP BY ALL"""


def job_duration_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for job duration in hours, by dominant type."""
    durations = distributions.job_durations(Dataset(spark, data_dir).enriched())
    return distributions.job_duration_box(durations)


JOB_DURATION_BOX_SQL = _box_plot_sql(_JOB_MICROS, "36e8")


def queue_wait_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for queue wait time in minutes, by dominant type."""
    dataset = Dataset(spark, data_dir)
    return distributions.queue_wait_box(dataset.enriched(), dataset.read("jobs_dim"))


_KNOWN_WAITS = _box_plot_sql(
    f"""
    WITH {REGISTERED_JOBS_CTE}
    SELECT {DOMINANT_TYPE} AS job_type, epoch_us(min(ts)) - epoch_us(min(submission_time)) AS x
    FROM samples JOIN registered_jobs USING (job_id)
    WHERE job_id != 0 GROUP BY job_id HAVING x >= 0""",
    "6e7",
)

QUEUE_WAIT_BOX_SQL = f"""
WITH {SAMPLES_CTE}, jobs AS (
    SELECT {DOMINANT_TYPE} AS job_type FROM samples WHERE job_id != 0 GROUP BY job_id)
SELECT * EXCLUDE (total) REPLACE (coalesce(boxes.n, 0) AS n, coalesce(outliers, 0) AS outliers),
    total - coalesce(boxes.n, 0) AS unknown_waits
FROM (SELECT job_type, count(*) AS total FROM jobs GROUP BY 1)
LEFT JOIN ({_KNOWN_WAITS}) AS boxes USING (job_type)"""


def memory_efficiency_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for memory per utilization over all samples, by type."""
    return distributions.memory_efficiency_box_stats(
        Dataset(spark, data_dir).enriched()
    )


MEMORY_EFFICIENCY_BOX_SQL = _box_plot_sql(
    "SELECT row_type AS job_type, mem_per_util AS x FROM samples", "1"
)


def memory_efficiency_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of memory per utilization for each type in a single pass."""
    return distributions.memory_efficiency_quartiles(
        Dataset(spark, data_dir).enriched()
    )


def memory_vs_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of memory against utilization for each type, with their correlation."""
    return distributions.memory_utilization_grid(Dataset(spark, data_dir).enriched())


MEMORY_VS_UTILIZATION_SQL = f"""
WITH {SAMPLES_CTE}, points AS (
    SELECT row_type AS job_type, util, mem FROM samples WHERE util IS NOT NULL AND mem IS NOT NULL)
SELECT job_type, floor(util / 5)::BIGINT AS util_bin, floor(mem)::BIGINT AS mem_bin,
    count(*) AS samples, correlation
FROM points JOIN (
    SELECT job_type,
        if(min(util) < max(util) AND min(mem) < max(mem), corr(util, mem), NULL) AS correlation
    FROM points GROUP BY job_type) USING (job_type)
GROUP BY ALL"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 random rows per type for plotting. Deterministic for the same input files."""
    samples = Dataset(spark, data_dir).read_with_row_ids("gpu_samples")
    return distributions.sample_per_workload_type(enrich(to_facts(samples)), "row_id")
