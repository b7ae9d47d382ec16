"""Fleet-level KPIs.

All KPIs are aggregated from a per-job summary. Samples with a null job id form their own group in
that summary. They contribute to hours and means, but not to job counts or cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from gpumeter.config import Tariff
from gpumeter.functions.ids import is_real_job
from gpumeter.functions.numeric import exact_mean, mean_of, merge_sums, sum_money
from gpumeter.functions.periods import SECOND, hours, in_units
from gpumeter.functions.workload import TRAINING
from gpumeter.operators.billing import PRICE_MEASURES, with_price
from gpumeter.operators.metrics import rollup
from gpumeter.operators.summaries import TYPE_COUNTS, summarize
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import TEXT, build_schema

# Baseline utilization percentage for ``utilization_delta``.
TARGET_UTILIZATION = 50

KPI_MEASURES = (
    *PRICE_MEASURES,
    "samples",
    "work_util_sum",
    "memory_per_util_sum",
    TYPE_COUNTS[TRAINING],
    "first_ts",
    "last_ts",
)


def fleet_kpis(enriched: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Compute GPU hours, utilization, cost, job count and duration, and training share."""
    jobs = with_price(summarize(enriched, ["job_id"], KPI_MEASURES), tariff)
    job_duration = _when_job_present(in_units(col("last_ts") - col("first_ts"), SECOND))
    kpis = jobs.agg(
        hours(F.sum("seconds")).alias("total_gpu_hours"),
        _merged_mean("util_sum").alias("avg_utilization"),
        count("job_id").alias("active_jobs"),
        sum_money(_when_job_present(col("total_cost"))).alias("total_cost"),
        _merged_mean("work_util_sum").alias("work_hours_utilization"),
        (F.sum(TYPE_COUNTS[TRAINING]) / F.sum("samples") * 100).alias(
            "training_percentage"
        ),
        _merged_mean("memory_per_util_sum").alias("avg_memory_per_utilization"),
        (exact_mean(job_duration) / 3600).alias("avg_job_duration_hours"),
    )
    return kpis.select(
        "total_gpu_hours",
        "avg_utilization",
        (col("avg_utilization") - TARGET_UTILIZATION).alias("utilization_delta"),
        "total_cost",
        "active_jobs",
        "work_hours_utilization",
        "training_percentage",
        "avg_memory_per_utilization",
        "avg_job_duration_hours",
    )


def _merged_mean(measure: str) -> Column:
    return mean_of(merge_sums(col(measure)))


def _when_job_present(value: Column) -> Column:
    return when(isnotnull("job_id"), value)


def compare_subsets(enriched: DataFrame) -> DataFrame:
    """Compute sample count, mean utilization and job count for each subset of samples.

    The subsets are ``all``, ``with_job``, ``work_hours`` and ``training``. They overlap, so samples
    are summarized first and only summary rows are exploded by subset. Empty subsets still appear.
    """
    subsets = {
        "all": lit(True),
        "with_job": is_real_job(col("job_id")),
        "work_hours": col("is_work_hours"),
        "training": col("is_training"),
    }
    flagged = enriched.withColumn("is_training", col("job_type") == TRAINING)
    summary = summarize(
        flagged, ["job_id", "is_work_hours", "is_training"], ["samples", "util_sum"]
    )
    memberships = array_compact(
        array(*(when(cond, name) for name, cond in subsets.items()))
    )
    exploded = summary.withColumn("subset", explode(memberships))
    subset_metrics = rollup(
        exploded, ["subset"], ["samples", "avg_utilization", "job_id_nunique"]
    )
    subset_names = create_dataframe(
        enriched.sparkSession, ([name] for name in subsets), build_schema(subset=TEXT)
    )
    return (
        subset_names.join(subset_metrics, "subset", "left")
        .withColumnRenamed("job_id_nunique", "jobs")
        .fillna(0, ["samples", "jobs"])
    )
