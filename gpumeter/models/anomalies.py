"""Detect hours in which a GPU deviates from others running the same workload type.

The baseline depends on the workload: 3% utilization is normal for an idle GPU but indicates a stall
in a training job. Each GPU's hourly means are therefore compared with those of all hours with the
same dominant job type. GPUs without a job form a separate type, since even an idle job holds memory.
Baselines use the median and interquartile range, because outliers would inflate a mean and standard
deviation. Each metric is scored independently, with a wider tolerance for means based on fewer
readings.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from gpumeter.functions.ids import is_real_job
from gpumeter.operators.distributions import QUARTILES
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import join_spread
from gpumeter.operators.metrics import get_required_measures, metric_columns, rollup
from gpumeter.operators.quantiles import exact_quantiles
from gpumeter.operators.summaries import pre_aggregate_hourly
from gpumeter.runtime import create_dataframe, run_concurrently
from gpumeter.schemas import DEVICE_KEY, DOUBLE, TEXT, build_schema
from gpumeter.sources.scratch import materialize

# Job type for hours in which a GPU had no job.
UNASSIGNED = "Unassigned"

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

# A mean of this many readings is allowed twice the variance of a large-sample mean.
_NOISY_READINGS = 10


class _MetricSpec(NamedTuple):
    """A metric to score. The ``least_spread`` floor avoids flagging jitter in steady workloads."""

    name: str
    measure: str
    finding: str
    least_spread: float


_METRIC_SPECS = (
    _MetricSpec("utilization", "util_sum", "utilization", 2.0),
    _MetricSpec("memory_gb", "memory_sum", "memory", 0.5),
)

_MEAN_COLUMNS = ("samples", "avg_utilization", "avg_memory_gb")


def detect_device_anomalies(enriched: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the :func:`score_hours` rows where a metric's absolute score exceeds ``threshold``.

    Each row has a ``finding``, such as ``low_utilization`` or ``high_memory``.
    """
    findings = concat_ws(
        ",", *(_anomaly_label(spec, threshold) for spec in _METRIC_SPECS)
    )
    return (
        score_hours(enriched)
        .withColumn("finding", findings)
        .filter(col("finding") != "")
    )


def score_hours(enriched: DataFrame) -> DataFrame:
    """Return observed and expected utilization and memory per device, hour and job.

    Each metric gets a signed robust z-score, which is null only if the hour has no readings for
    it. Samples without a job id are included; those without a device or timestamp are dropped.
    """
    hours = materialize(_hourly_means(enriched), "device-job-hours")
    baselines = run_concurrently(
        hours.sparkSession,
        [partial(_compute_baselines, hours, spec) for spec in _METRIC_SPECS],
    )
    scored = hours
    for spec, baseline in zip(_METRIC_SPECS, baselines, strict=True):
        spread_factor = sqrt(
            1 + try_divide(lit(_NOISY_READINGS), f"{spec.name}_readings")
        )
        score = (col(f"avg_{spec.name}") - col("median")) / (
            col("spread") * spread_factor
        )
        scored = scored.join(broadcast(baseline), "job_type", "left").select(
            *scored.drop(f"{spec.name}_readings").columns,
            col("median").alias(f"expected_{spec.name}"),
            score.alias(f"{spec.name}_score"),
        )
    return scored


def _anomaly_label(reading: _MetricSpec, threshold: float) -> Column:
    score = col(f"{reading.name}_score")
    high_label = when(score > threshold, f"high_{reading.finding}")
    return high_label.when(score < -threshold, f"low_{reading.finding}")


def _hourly_means(enriched: DataFrame) -> DataFrame:
    """Average readings per device, hour and job, and add the job's all-time dominant type."""
    measures = get_required_measures([*_MEAN_COLUMNS, "job_type"])
    hourly = pre_aggregate_hourly(
        filter_not_null(enriched, *DEVICE_KEY, "ts"), [*DEVICE_KEY, "job_id"], measures
    )
    summary = materialize(
        hourly.withColumns(dict(zip(_MEAN_COLUMNS, metric_columns(_MEAN_COLUMNS)))),
        "device-job-summary",
    )
    job_hours = filter_not_null(summary, "job_id")
    job_type = when(is_real_job(col("job_id")), col("job_type")).otherwise(UNASSIGNED)
    job_types = rollup(job_hours, ["job_id"], ["job_type"]).withColumn(
        "job_type", job_type
    )
    labelled = join_spread(job_hours, job_types, "job_id", [*DEVICE_KEY, "ts"])
    return labelled.unionByName(
        _impute_job_type(summary.filter(isnull("job_id")), labelled)
    ).select(
        *DEVICE_KEY,
        col("ts").alias("time_period"),
        "job_id",
        "job_type",
        *_MEAN_COLUMNS,
        *(
            col(f"{spec.measure}.n").alias(f"{spec.name}_readings")
            for spec in _METRIC_SPECS
        ),
    )


def _impute_job_type(unlabelled: DataFrame, labelled: DataFrame) -> DataFrame:
    """Impute the type of rows without a job id from the job closest in utilization.

    Candidates share the GPU and hour. Falls back to the dominant type of such rows per GPU and day.
    """
    hour_keys = [*DEVICE_KEY, "ts"]
    day_keys = [*DEVICE_KEY, "day"]
    candidates = labelled.select(
        *hour_keys, "job_type", col("avg_utilization").alias("theirs")
    )
    distance = zeroifnull(F.abs(col("avg_utilization") - col("theirs")))
    nearest_types = (
        unlabelled.join(candidates, hour_keys)
        .groupBy(hour_keys)
        .agg(F.min(struct(distance, "job_type"))["job_type"].alias("alike_type"))
    )
    with_day = unlabelled.withColumn("day", to_date("ts"))
    return (
        with_day.join(rollup(with_day, day_keys, ["job_type"]), day_keys)
        .join(nearest_types, hour_keys, "left")
        .withColumn("job_type", coalesce("alike_type", "job_type"))
        .drop("day", "alike_type")
    )


def _compute_baselines(hours: DataFrame, reading: _MetricSpec) -> DataFrame:
    """Compute a metric's ``median`` and robust ``spread`` for each workload type."""
    quartiles = exact_quantiles(hours, "job_type", f"avg_{reading.name}", QUARTILES)
    rows = [
        (job_type, median, max((q3 - q1) / _IQR_PER_SIGMA, reading.least_spread))
        for job_type, (_, (q1, median, q3)) in quartiles.items()
    ]
    return create_dataframe(
        hours.sparkSession,
        rows,
        build_schema(job_type=TEXT, median=DOUBLE, spread=DOUBLE),
    )
