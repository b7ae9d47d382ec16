"""Convert samples to facts and enrich them. Both steps are narrow transformations."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, isnotnull, lit, try_divide

from gpumeter.config import Fleet, WorkloadRules
from gpumeter.functions.numeric import finite_or_null
from gpumeter.functions.periods import day_name
from gpumeter.functions.workload import is_work_hours, usage_category, workload_type
from gpumeter.schemas import MEMORY, UTILIZATION

MB_PER_GB = 1024


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this can be pushed down."""
    return df.filter(all_not_null(*columns))


def nullify_non_finite_usage(samples: DataFrame) -> DataFrame:
    """Replace NaN and infinite usage with null, since Spark sorts NaN above every number."""
    return samples.withColumn("usage_percent", finite_or_null(col("usage_percent")))


def to_facts(samples: DataFrame, fleet: Fleet = Fleet()) -> DataFrame:
    """Convert samples to reporting units and add duration, usage category and ratios.

    No rows are dropped and no values are clamped or rounded. Output readings are finite or null,
    which all downstream operators rely on. Ids, timestamps and any other columns pass through.
    """
    utilization = finite_or_null(col("usage_percent").cast("double"))
    memory = finite_or_null(col("memory_mb").cast("double") / MB_PER_GB)
    converted = samples.withColumns(
        {
            UTILIZATION: utilization,
            MEMORY: memory,
            "memory_total_gb": lit(float(fleet.memory_total_gb)),
            "duration_seconds": lit(float(fleet.sample_seconds)),
            "usage_category": usage_category(utilization),
            "memory_efficiency": memory / fleet.memory_total_gb,
            "gpu_efficiency_ratio": utilization / 100,
        }
    )
    return converted.drop("usage_percent", "memory_mb")


def enrich(facts: DataFrame, rules: WorkloadRules = WorkloadRules()) -> DataFrame:
    """Add the workload type, work-hours flag, date parts and memory per utilization.

    ``memory_per_utilization`` is memory usage in GB, linearly extrapolated to 100% utilization.
    It is null at zero utilization so that its averages stay finite.
    """
    return facts.withColumns(
        {
            "job_type": workload_type(col(UTILIZATION), rules),
            "is_work_hours": is_work_hours(col("ts"), rules),
            "hour_of_day": hour("ts"),
            "day_of_week": day_name(col("ts")),
            "memory_per_utilization": finite_or_null(
                try_divide(MEMORY, UTILIZATION) * 100
            ),
        }
    )
