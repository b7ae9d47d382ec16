"""Data quality checks on the loaded samples, the ingestion ledger and the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gpumeter.operators import quality
from gpumeter.queries.fragments import SAMPLES_CTE
from gpumeter.sources.dataset import Dataset

_KEYED = "node_id IS NOT NULL AND gpu_id IS NOT NULL AND ts IS NOT NULL"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by device and timestamp, keeping the first loaded and counting copies."""
    return quality.deduplicate_samples(Dataset(spark, data_dir).samples())


DEDUP_BY_KEY_SQL = f"""
WITH {SAMPLES_CTE}
SELECT node_id, gpu_id, ts, job_id, util AS usage_percent, memory_mb, file_name, loaded_at,
    count(*) OVER (PARTITION BY node_id, gpu_id, ts) AS copies
FROM samples WHERE {_KEYED}
QUALIFY row_number() OVER (
    PARTITION BY node_id, gpu_id, ts ORDER BY loaded_at, file_name, job_id, util, memory_mb) = 1"""


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed versus expected minutes and the longest sampling gap for each GPU."""
    return quality.device_completeness(Dataset(spark, data_dir).samples())


DATA_COMPLETENESS_SQL = f"""
SELECT node_id, gpu_id, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT slot) AS observed_slots,
    date_diff('minute', min(slot), max(slot)) + 1 AS expected_slots,
    observed_slots / expected_slots AS completeness,
    coalesce(max(gap), 0) / 1e6 AS longest_gap_seconds
FROM (
    SELECT *, date_trunc('minute', ts) AS slot,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY node_id, gpu_id ORDER BY ts) AS gap
    FROM gpu_samples WHERE {_KEYED})
GROUP BY node_id, gpu_id"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volumes and counts of incomplete, out-of-range, late and duplicate rows."""
    return quality.load_quality(Dataset(spark, data_dir).samples())


DATA_QUALITY_REPORT_SQL = f"""
WITH {SAMPLES_CTE}
SELECT loaded_at::DATE AS load_date, count(DISTINCT file_name) AS files, count(*) AS samples,
    count(*) FILTER (job_id IS NULL OR NOT ({_KEYED})) AS missing_key,
    count(*) FILTER (util IS NULL OR mem IS NULL) AS missing_reading,
    count(*) FILTER (util < 0 OR util > 100 OR memory_mb < 0 OR memory_mb > 24576) AS out_of_range,
    count(*) FILTER (loaded_at > ts + INTERVAL 2 HOUR) AS late_samples,
    count(*) FILTER ({_KEYED} AND arrival > 1) AS repeated_samples
FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id, gpu_id, ts ORDER BY loaded_at) AS arrival
    FROM samples)
GROUP BY 1"""


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of samples loaded within 1, 2, 6, 24 and 168 hours of their event time."""
    return quality.load_delays(Dataset(spark, data_dir).samples())


LOAD_DELAY_PROFILE_SQL = """
SELECT list_filter([1, 2, 6, 24, 168], lambda h: loaded_at <= ts + to_hours(h))[1] AS within_hours,
    count(*) AS samples,
    sum(count(*)) OVER (ORDER BY within_hours) / sum(count(*)) OVER () AS cumulative_share
FROM gpu_samples WHERE ts IS NOT NULL GROUP BY 1"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger and sample counts to find missing, partial, duplicate and unlogged loads."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_ledger(data.samples(), data.read("ingestion_log"))


LEDGER_RECONCILIATION_SQL = """
SELECT file_name, coalesce(entries, 0) AS ledger_entries, logged_rows,
    coalesce(stored, 0) AS stored_rows,
    CASE WHEN entries IS NULL THEN 'unlogged' WHEN stored_rows = logged_rows THEN 'ok'
        WHEN stored_rows < logged_rows THEN 'short' ELSE 'excess' END AS finding
FROM (
    SELECT file_name, count(*) AS entries,
        last(records_ingested ORDER BY ingested_at, records_ingested) AS logged_rows
    FROM ingestion_log GROUP BY file_name)
FULL JOIN (SELECT file_name, count(*) AS stored FROM gpu_samples GROUP BY 1) USING (file_name)"""


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate, conflicting, unused and orphan keys in the node and job dimensions."""
    data = Dataset(spark, data_dir)
    node_report, job_report = (
        quality.check_dimension_integrity(data.samples(), data.read(name), key, name)
        for name, key in [("nodes_dim", "node_id"), ("jobs_dim", "job_id")]
    )
    return node_report.unionByName(job_report)


DIMENSION_INTEGRITY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, count(*) AS dim_rows, count(*) - count({key}) AS null_keys,
        count(DISTINCT {key}) AS distinct_keys,
        (SELECT count({key}) FROM (
            SELECT {key} FROM {name} GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
        (SELECT count({key}) FROM (
            SELECT {key} FROM (SELECT DISTINCT * FROM {name})
            GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys,
        (SELECT count(DISTINCT {key}) FROM {name} ANTI JOIN gpu_samples USING ({key}))
            AS unused_keys,
        (SELECT count(DISTINCT {key}) FROM gpu_samples ANTI JOIN {name} USING ({key}))
            AS orphan_keys,
        (SELECT count({key}) FROM gpu_samples ANTI JOIN {name} USING ({key})) AS orphan_samples
    FROM {name}""" for name, key in [("nodes_dim", "node_id"), ("jobs_dim", "job_id")])
