"""Clustering, classification, regression, forecasting and anomaly detection on the samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gpumeter.models import anomalies, faults, forecast, job_types, profiles, sizing
from gpumeter.operators.facts import to_facts
from gpumeter.queries.fragments import SAMPLES_CTE
from gpumeter.sources.dataset import Dataset
from gpumeter.sources.scratch import materialize

log = logging.getLogger(__name__)


def job_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into four usage profiles by mean utilization and memory."""
    return profiles.assign_job_profiles(Dataset(spark, data_dir).facts())


def _classify_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return job_types.classify_jobs(dataset.facts(), dataset.read("jobs_dim"))


def job_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's declared and predicted type, and log the test accuracy."""
    predictions = _classify_jobs(spark, data_dir)
    log.info("job types: %s", job_types.held_out_accuracy(predictions).first().asDict())
    return predictions.drop("threshold_type", "predictor")


def job_type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the held-out accuracy of :func:`job_type_model` with the threshold baseline."""
    return job_types.held_out_accuracy(_classify_jobs(spark, data_dir))


def memory_utilization_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of memory on utilization per workload type, for memory sizing."""
    return sizing.fit_memory_regressions(Dataset(spark, data_dir).enriched())


MEMORY_UTILIZATION_FIT_SQL = f"""
WITH {SAMPLES_CTE}, points AS (
    SELECT row_type AS job_type, util, mem FROM samples WHERE util IS NOT NULL AND mem IS NOT NULL),
lines AS (
    SELECT job_type, if(min(util) < max(util), regr_slope(mem, util), NULL) AS slope,
        avg(mem) - slope * avg(util) AS intercept
    FROM points GROUP BY job_type)
SELECT job_type, count(*) AS samples, slope, intercept,
    if(min(mem) < max(mem), 1 - avg(residual ^ 2) / var_pop(mem), NULL) AS r_squared,
    sqrt(avg(residual ^ 2)) AS rmse
FROM (SELECT *, mem - intercept - slope * util AS residual FROM points JOIN lines USING (job_type))
GROUP BY job_type, slope, intercept"""


def _load_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.hourly_demand(Dataset(spark, data_dir).facts())


def gpu_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted hourly GPU demand for the latest week, and log forecast error."""
    backtest = materialize(
        forecast.backtest(_load_hourly_demand(spark, data_dir)), "backtest"
    )
    log.info("demand forecast: %s", forecast.backtest_error(backtest).first().asDict())
    return backtest.drop("baseline_gpu_hours")


def gpu_demand_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of :func:`gpu_demand_forecast` with the hour-of-week mean baseline."""
    return forecast.backtest_error(
        forecast.backtest(_load_hourly_demand(spark, data_dir))
    )


def gpu_demand_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly GPU demand for the week after the last sample."""
    return forecast.forecast_next_week(
        materialize(_load_hourly_demand(spark, data_dir), "demand")
    )


def device_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a GPU's utilization or memory was anomalous for its job's type."""
    return anomalies.detect_device_anomalies(Dataset(spark, data_dir).enriched())


def gpu_fault_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fault intervals on monitored GPUs.

    Covers stalls, throttling, runaway utilization, memory leaks and memory drops.
    """
    return faults.detect_fault_intervals(
        to_facts(Dataset(spark, data_dir).read("monitored_samples"))
    )
