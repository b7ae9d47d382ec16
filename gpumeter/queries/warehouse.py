"""Warehouse maintenance queries: dimension refreshes, the aggregation job and table statistics.

Input datasets are read-only. Queries that write data run against temporary tables and return
the resulting table contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gpumeter.operators.dimensions import deduplicate_jobs, deduplicate_nodes
from gpumeter.plans import aggregation, dimensions
from gpumeter.queries.fragments import (
    BILL,
    GPU_HOURS,
    REGISTERED_JOBS_CTE,
    SAMPLES_CTE,
    total,
)
from gpumeter.sources import warehouse
from gpumeter.sources.dataset import Dataset
from gpumeter.sources.scratch import create_scratch_folder
from gpumeter.sources.tables import KeyedTable

_COMPLETE_SUBMISSIONS = """
    SELECT job_id, user_name, job_type, submission_time FROM job_submissions
    WHERE COLUMNS(*) IS NOT NULL"""


def _create_keyed_table(rows: DataFrame, key: str) -> KeyedTable:
    spark = rows.sparkSession
    table = KeyedTable(
        spark, f"{create_scratch_folder(spark, 'dimension')}/rows", [key], rows.schema
    )
    table.replace(rows)
    return table


def _create_jobs_table(data: Dataset) -> KeyedTable:
    return _create_keyed_table(deduplicate_jobs(data.read("jobs_dim")), "job_id")


def _flag_new_rows(dimension: DataFrame) -> DataFrame:
    flagged_df = dimension.withColumn("is_new", col("outcome") == "inserted")
    return flagged_df.drop("previous", "outcome")


def nodes_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated node dimension after inserting new nodes from the samples."""
    dataset = Dataset(spark, data_dir)
    nodes_table = _create_keyed_table(
        deduplicate_nodes(dataset.read("nodes_dim")), "node_id"
    )
    return _flag_new_rows(dimensions.refresh_nodes(nodes_table, dataset.samples()))


NODES_DIM_REFRESH_SQL = """
SELECT DISTINCT node_id, node_name, cluster_name, false AS is_new
FROM nodes_dim WHERE node_id IS NOT NULL
UNION
SELECT node_id, 'Node-' || node_id, 'Cluster-1', true
FROM gpu_samples ANTI JOIN nodes_dim USING (node_id) WHERE node_id IS NOT NULL"""


def jobs_dim_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 2, 6)
) -> DataFrame:
    """Return the deduplicated job dimension after inserting new jobs from the samples."""
    dataset = Dataset(spark, data_dir)
    return _flag_new_rows(
        dimensions.refresh_jobs(_create_jobs_table(dataset), dataset.samples(), as_of)
    )


JOBS_DIM_REFRESH_SQL = f"""
WITH {REGISTERED_JOBS_CTE}
SELECT *, false AS is_new FROM registered_jobs
UNION
SELECT job_id, 'demo_user', 'training', TIMESTAMP '2026-02-06', true
FROM gpu_samples ANTI JOIN jobs_dim USING (job_id) WHERE job_id IS NOT NULL"""


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job dimension after inserting the first complete submission for each new job."""
    dataset = Dataset(spark, data_dir)
    return _flag_new_rows(
        dimensions.register_jobs(
            _create_jobs_table(dataset), dataset.read("job_submissions")
        )
    )


DIM_UPSERT_SQL = f"""
WITH {REGISTERED_JOBS_CTE}, batch AS (
    {_COMPLETE_SUBMISSIONS} QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq_no) = 1)
SELECT *, false AS is_new FROM registered_jobs
UNION ALL
SELECT *, true FROM batch ANTI JOIN registered_jobs USING (job_id)"""


def dim_merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job dimension after upserting the latest complete submission for each job."""
    dataset = Dataset(spark, data_dir)
    merged_df = dimensions.upsert_jobs(
        _create_jobs_table(dataset), dataset.read("job_submissions")
    )
    return merged_df.drop("previous")


DIM_MERGE_LATEST_SQL = f"""
WITH {REGISTERED_JOBS_CTE}, batch AS (
    {_COMPLETE_SUBMISSIONS}
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq_no DESC) = 1)
SELECT *, 'unchanged' AS outcome FROM registered_jobs ANTI JOIN batch USING (job_id)
UNION ALL
SELECT batch.*,
    CASE WHEN stored.job_id IS NULL THEN 'inserted' WHEN batch = stored THEN 'unchanged'
        ELSE 'updated' END
FROM batch LEFT JOIN registered_jobs AS stored ON batch.job_id = stored.job_id"""


def aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and export the five aggregates, then return a summary of the exports."""
    scratch_dir = create_scratch_folder(spark, "aggregation")
    scratch_warehouse = warehouse.Warehouse(spark, f"{scratch_dir}/warehouse")
    facts_df = Dataset(spark, data_dir).facts()
    exports = aggregation.aggregate(
        facts_df, scratch_warehouse, f"{scratch_dir}/exports", run_id=1
    )
    return aggregation.summarize_exports(spark, exports)


AGGREGATION_JOB_SQL = f"""
WITH {SAMPLES_CTE}, bills AS (
    SELECT {GPU_HOURS} AS hours, {BILL} AS bill FROM samples WHERE job_id IS NOT NULL GROUP BY job_id),
summary (aggregate_name, row_count, gpu_hours, total_cost) AS (
    SELECT 'billing', count(*), sum(hours), {total('bill')} FROM bills
    UNION ALL SELECT 'hourly_usage', date_diff('hour', min(ts), max(ts)) + 1, count(ts) / 60, NULL
        FROM samples
    UNION ALL SELECT 'daily_usage', date_diff('day', min(ts), max(ts)) + 1, count(ts) / 60, NULL
        FROM samples
    UNION ALL SELECT 'node_usage', count(DISTINCT node_id), count(node_id) / 60, NULL FROM samples
    UNION ALL SELECT 'job_usage', count(DISTINCT job_id), count(job_id) / 60, NULL FROM samples)
SELECT * FROM summary WHERE row_count > 0"""


def table_stats(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("gpu_samples", "nodes_dim", "jobs_dim", "ingestion_log"),
) -> DataFrame:
    """Return the row count, columns and location of each named table, skipping unknown names."""
    dataset = Dataset(spark, data_dir)
    existing_tables = {
        name: (dataset.location(name), dataset.read_as_stored(name))
        for name in names
        if dataset.has(name)
    }
    return warehouse.table_stats(spark, existing_tables)
