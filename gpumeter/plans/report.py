"""Build the usage dashboard's datasets from a single snapshot of the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from gpumeter.config import Tariff, WorkloadRules
from gpumeter.functions.workload import UNKNOWN_TYPE
from gpumeter.operators import costs, distributions, kpis, rollups, workloads
from gpumeter.operators.billing import BILL_MEASURES, bill_jobs
from gpumeter.operators.facts import enrich
from gpumeter.operators.filters import UsageFilter, filter_domains
from gpumeter.operators.metrics import get_required_measures
from gpumeter.operators.summaries import pre_aggregate_hourly
from gpumeter.operators.timeseries import (
    ENRICHED_PERIOD_METRICS,
    usage_by_period,
    hourly_usage_with_work_flag,
)
from gpumeter.runtime import run_concurrently, union_all
from gpumeter.sources.scratch import materialize
from gpumeter.sources.tables import Table

# Sample-level columns shown in the dashboard.
DETAIL_COLUMNS = (
    "job_id",
    "node_id",
    "gpu_id",
    "ts",
    "gpu_utilization_percent",
    "memory_used_gb",
    "job_type",
    "is_work_hours",
    "hour_of_day",
    "day_of_week",
    "memory_per_utilization",
)

_METRICS = (
    *ENRICHED_PERIOD_METRICS,
    *rollups.NODE_METRICS,
    *rollups.JOB_METRICS,
    *rollups.JOB_WORKLOAD_METRICS,
    *rollups.LIFESPAN_METRICS,
)


def build_report_datasets(
    facts: DataFrame,
    usage_filter: UsageFilter = UsageFilter(),
    tariff: Tariff = Tariff(),
    rules: WorkloadRules = WorkloadRules(),
) -> dict[str, DataFrame]:
    """Return the filtered, enriched facts and six rollups that share a single scan of them."""
    enriched = usage_filter.apply(enrich(facts, rules))
    measures = [*get_required_measures(_METRICS), *BILL_MEASURES]
    summary = materialize(
        pre_aggregate_hourly(enriched, [], measures), "report-summary"
    )
    return {
        "fact": enriched.select(*DETAIL_COLUMNS),
        "hourly": usage_by_period(summary, "hourly", ENRICHED_PERIOD_METRICS),
        "daily": usage_by_period(summary, "daily", ENRICHED_PERIOD_METRICS),
        "nodes": rollups.usage_by_node(summary, rollups.NODE_WORKLOAD_METRICS),
        "jobs": rollups.usage_by_job(summary, rollups.JOB_WORKLOAD_METRICS),
        "billing": bill_jobs(summary, tariff, extra=["job_type"]),
        "job_persistence": rollups.job_lifespans(summary),
    }


def build_chart_datasets(
    facts: DataFrame,
    usage_filter: UsageFilter = UsageFilter(),
    tariff: Tariff = Tariff(),
    rules: WorkloadRules = WorkloadRules(),
) -> dict[str, DataFrame]:
    """Return the fleet KPIs, one small dataset per chart, and the filter options.

    Job and time-based charts share a materialized pre-aggregate by hour and job. Only datasets
    that need sample-level data rescan the facts.
    """
    unfiltered = enrich(facts, rules)
    enriched = usage_filter.apply(unfiltered)
    group_keys = ["job_id", "is_work_hours", "hour_of_day"]
    measures = [
        *kpis.KPI_MEASURES,
        *get_required_measures(["job_type", "is_work_hours_mean"]),
    ]
    summary = materialize(
        pre_aggregate_hourly(enriched, group_keys, measures), "chart-summary"
    )
    durations = distributions.job_durations(summary)
    return {
        "filter_domains": filter_domains(unfiltered),
        "fleet_kpis": kpis.fleet_kpis(summary, tariff),
        "usage_timeseries": hourly_usage_with_work_flag(summary),
        "work_hours_comparison": workloads.work_hours_comparison(summary),
        "hour_of_day_profile": workloads.hour_of_day_profile(summary),
        "top_jobs": workloads.top_jobs(summary),
        "cost_by_job_type": costs.cost_by_job_type(summary, tariff),
        "cost_trend": costs.cost_trend(summary, tariff),
        "job_duration_histogram": distributions.job_duration_histogram(durations),
        "job_duration_box": distributions.job_duration_box(durations),
        "job_type_distribution": workloads.type_distribution(enriched),
        "job_type_performance": workloads.type_performance(enriched),
        "memory_efficiency_box": distributions.memory_efficiency_box_stats(enriched),
        "memory_vs_utilization": distributions.memory_utilization_grid(enriched),
    }


def publish_report(
    datasets: Mapping[str, DataFrame], output_dir: str
) -> dict[str, Table]:
    """Overwrite each dataset's table under ``output_dir``."""
    spark = next(iter(datasets.values())).sparkSession
    tables = {
        name: Table(spark, f"{output_dir.rstrip('/')}/{name}", df.schema)
        for name, df in datasets.items()
    }
    run_concurrently(
        spark,
        [partial(table.replace, datasets[name]) for name, table in tables.items()],
    )
    return tables


def count_by_type(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count each dataset's rows by workload type, or under ``all`` if it has no type column."""
    labelled_dfs = []
    for name, df in datasets.items():
        has_job_type = "job_type" in df.columns
        label = coalesce("job_type", lit(UNKNOWN_TYPE)) if has_job_type else lit("all")
        labelled_dfs.append(
            df.select(lit(name).alias("dataset"), label.alias("job_type"))
        )
    return (
        union_all(labelled_dfs)
        .groupBy("dataset", "job_type")
        .agg(count("*").alias("row_count"))
    )
