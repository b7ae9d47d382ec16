"""Fleet usage by workload type and time of day. All operators take enriched facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, to_date

from gpumeter.functions.ids import id_sort_keys, is_real_job
from gpumeter.functions.periods import hours
from gpumeter.operators.dimensions import declared_types
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import look_up
from gpumeter.operators.metrics import METRICS, get_required_measures, rollup
from gpumeter.operators.summaries import summarize

_ACTIVITY_METRICS = ("gpu_utilization_percent_mean", "job_id_nunique")


def type_distribution(enriched_facts: DataFrame) -> DataFrame:
    """Compute each workload type's sample count and share of all classified samples."""
    type_counts = filter_not_null(
        rollup(enriched_facts, ["job_type"], ["samples"]), "job_type"
    )
    # The unpartitioned window contains only one row per workload type.
    return type_counts.withColumn(
        "share", col("samples") / F.sum("samples").over(Window.partitionBy())
    )


def type_performance(enriched_facts: DataFrame) -> DataFrame:
    """Compute mean utilization, memory and memory-to-utilization ratio per workload type."""
    metrics = [
        "gpu_utilization_percent_mean",
        "memory_used_gb_mean",
        "memory_per_utilization_mean",
    ]
    return rollup(filter_not_null(enriched_facts, "job_type"), ["job_type"], metrics)


def daily_type_usage(enriched_facts: DataFrame) -> DataFrame:
    """Compute GPU hours, mean utilization, mean memory and distinct jobs per day and workload type."""
    dated_facts = enriched_facts.withColumn("usage_date", to_date("ts"))
    metrics = [
        "gpu_hours",
        "gpu_utilization_percent_mean",
        "memory_used_gb_mean",
        "job_id_nunique",
    ]
    return rollup(dated_facts, ["usage_date", "job_type"], metrics)


def work_hours_comparison(enriched_facts: DataFrame) -> DataFrame:
    """Compute mean utilization and distinct jobs during and outside work hours."""
    return rollup(enriched_facts, ["is_work_hours"], _ACTIVITY_METRICS)


def hour_of_day_profile(enriched_facts: DataFrame) -> DataFrame:
    """Compute mean utilization and distinct jobs per hour of the day, across all dates."""
    return rollup(
        filter_not_null(enriched_facts, "ts"), ["hour_of_day"], _ACTIVITY_METRICS
    )


def top_jobs(enriched_facts: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top ``n`` jobs by GPU hours, breaking ties by ascending numeric job ID."""
    metrics = ["gpu_hours", "gpu_utilization_percent_mean", "job_type"]
    order_cols = [desc("gpu_hours"), *id_sort_keys(col("job_id"))]
    top_n = (
        rollup(filter_not_null(enriched_facts, "job_id"), ["job_id"], metrics)
        .orderBy(*order_cols)
        .limit(n)
    )
    rank = row_number().over(Window.orderBy(*order_cols))
    return top_n.select("job_id", rank.alias("job_rank"), *metrics)


def declared_vs_observed(enriched_facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate job counts and GPU hours by declared and observed workload type."""
    real_job_facts = enriched_facts.filter(is_real_job(col("job_id")))
    observed_types = summarize(
        real_job_facts, ["job_id"], get_required_measures(["job_type", "gpu_hours"])
    ).select("job_id", "seconds", METRICS["job_type"].column().alias("observed_type"))
    return (
        look_up(
            observed_types,
            declared_types(jobs),
            "job_id",
            "declared_type",
            "unregistered",
        )
        .groupBy("declared_type", "observed_type")
        .agg(count("*").alias("jobs"), hours(F.sum("seconds")).alias("gpu_hours"))
    )
