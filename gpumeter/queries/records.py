"""Queries on raw records that have not been loaded yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gpumeter.operators import records
from gpumeter.operators.facts import to_facts
from gpumeter.plans.validation import validate_records
from gpumeter.queries.fragments import FACT_COLUMNS, typed_records_cte
from gpumeter.sources.dataset import Dataset
from gpumeter.sources.scratch import create_scratch_folder
from gpumeter.sources.tables import Table

_TYPED = typed_records_cte("raw_samples")


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's timestamp to UTC and detect its format: epoch, ISO or month-first."""
    return records.parse_times(Dataset(spark, data_dir).read("raw_samples"))


TIMESTAMP_PARSE_SQL = f"""
WITH {_TYPED}
SELECT file_name, line_no, ts, if(ts IS NULL, 'unreadable', shape) AS time_form FROM typed"""


def usage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert records to the fact schema. Unparseable values become null; no rows are dropped."""
    return to_facts(records.to_samples(Dataset(spark, data_dir).read("raw_samples")))


USAGE_FACT_SQL = f"WITH {_TYPED} SELECT file_name, line_no, {FACT_COLUMNS} FROM typed"


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into valid and quarantine tables, and return rejected rows with reasons."""
    folder = create_scratch_folder(spark, "validation")
    samples = Table(spark, f"{folder}/samples")
    quarantine = Table(spark, f"{folder}/quarantine")
    validate_records(
        Dataset(spark, data_dir).read("raw_samples"), samples, quarantine, "raw"
    )
    return quarantine.read().select("file_name", "line_no", "reasons")


SCHEMA_VALIDATION_SQL = f"""
WITH {_TYPED} SELECT file_name, line_no, reasons FROM typed WHERE reasons != ''"""


def raw_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, mean utilization, active jobs and time range of each raw file."""
    return records.profile_files(Dataset(spark, data_dir).read("raw_samples"))


RAW_BATCH_SUMMARY_SQL = f"""
WITH {_TYPED}
SELECT file_name, count(*) AS records, avg(util) AS avg_utilization,
    count(DISTINCT nullif(job_id, '0')) AS active_jobs, min(ts) AS first_ts, max(ts) AS last_ts
FROM typed GROUP BY file_name"""


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, malformed values and affected files for each rejected field."""
    checked_df = records.check_required_fields(
        Dataset(spark, data_dir).read("raw_samples")
    )
    return records.summarize_rejections(records.rejected(checked_df))


REJECTION_SUMMARY_SQL = f"""
WITH {_TYPED}, failures AS (
    SELECT *, unnest(string_split(reasons, ',')) AS field FROM typed WHERE reasons != '')
SELECT field, count(*) AS records, count(DISTINCT file_name) AS files,
    count(CASE field WHEN 'ts_text' THEN ts_text WHEN 'usage_percent' THEN usage_percent
        WHEN 'memory_mb' THEN memory_mb END) AS malformed,
    records - malformed AS missing
FROM failures GROUP BY field"""
