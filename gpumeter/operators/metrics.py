"""Usage report metrics, each defined once in terms of summary measures.

For groups with no values and periods with no rows, sums and counts are 0 and the rest are null.
Columns with a ``_mean``, ``_max``, ``_min`` or ``_sum`` suffix are rounded to two decimal places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, zeroifnull

from gpumeter.functions.numeric import mean_of, round2, exact_sum_to_double
from gpumeter.functions.periods import HOUR, MICROSECOND, hours, in_units, whole_units
from gpumeter.functions.workload import dominant_type
from gpumeter.operators.summaries import TYPE_COUNTS, summarize


class Metric:
    """A report column defined by a formula and its input measures."""

    def __init__(self, formula: Callable[..., Column], *measures: str) -> None:
        self.formula = formula
        self.measures = measures

    def column(self) -> Column:
        """Apply the formula to a summary's measure columns."""
        return self.formula(*map(col, self.measures))


def _identity(value: Column) -> Column:
    return value


def _rounded_mean(exact: Column) -> Column:
    return round2(mean_of(exact))


def _rounded_total(exact: Column) -> Column:
    return round2(exact_sum_to_double(exact))


def _effective_hours(seconds: Column, utilization: Column) -> Column:
    return hours(seconds) * (_rounded_mean(utilization) / 100)


def _memory_times_hours(seconds: Column, memory: Column) -> Column:
    """Multiply memory and hour totals for existing reports. GB-hours are ``memory_gb_hours``."""
    return _rounded_total(memory) * hours(seconds)


def _lifespan_micros(first: Column, last: Column) -> Column:
    return whole_units(last - first, MICROSECOND)


def _lifespan_hours(first: Column, last: Column) -> Column:
    return in_units(last - first, HOUR)


def _dominant_type_from_counts(*counts: Column) -> Column:
    return dominant_type(dict(zip(TYPE_COUNTS, counts, strict=True)))


METRICS = {
    "samples": Metric(zeroifnull, "samples"),
    "high_samples": Metric(zeroifnull, "high_samples"),
    "job_id_nunique": Metric(zeroifnull, "jobs"),
    "node_id_nunique": Metric(zeroifnull, "nodes"),
    "gpu_id_nunique": Metric(zeroifnull, "slots"),
    "device_count": Metric(zeroifnull, "devices"),
    "gpu_utilization_percent_mean": Metric(_rounded_mean, "util_sum"),
    "gpu_utilization_percent_max": Metric(round2, "util_max"),
    "gpu_utilization_percent_min": Metric(round2, "util_min"),
    "memory_used_gb_mean": Metric(_rounded_mean, "memory_sum"),
    "memory_used_gb_max": Metric(round2, "memory_max"),
    "memory_used_gb_sum": Metric(_rounded_total, "memory_sum"),
    "duration_seconds_sum": Metric(
        lambda seconds: round2(zeroifnull(seconds)), "seconds"
    ),
    "gpu_efficiency_ratio_mean": Metric(_rounded_mean, "ratio_sum"),
    "memory_per_utilization_mean": Metric(_rounded_mean, "memory_per_util_sum"),
    "is_work_hours_mean": Metric(
        lambda work, total: round2(work / total), "work_samples", "samples"
    ),
    "avg_utilization": Metric(mean_of, "util_sum"),
    "max_utilization": Metric(_identity, "util_max"),
    "avg_memory_gb": Metric(mean_of, "memory_sum"),
    "gpu_hours": Metric(hours, "seconds"),
    "effective_gpu_hours": Metric(_effective_hours, "seconds", "util_sum"),
    "used_gpu_hours": Metric(
        lambda minutes: exact_sum_to_double(minutes) / 6000, "util_minutes"
    ),
    "memory_hours": Metric(_memory_times_hours, "seconds", "memory_sum"),
    "memory_gb_hours": Metric(
        lambda minutes: exact_sum_to_double(minutes) / 60, "memory_minutes"
    ),
    "timestamp_min": Metric(_identity, "first_ts"),
    "timestamp_max": Metric(_identity, "last_ts"),
    "duration_micros": Metric(_lifespan_micros, "first_ts", "last_ts"),
    "duration_hours": Metric(_lifespan_hours, "first_ts", "last_ts"),
    "job_type": Metric(_dominant_type_from_counts, *TYPE_COUNTS.values()),
}


def get_required_measures(metrics: Iterable[str]) -> list[str]:
    """Return the distinct summary measures required to compute ``metrics``."""
    return list(
        dict.fromkeys(measure for name in metrics for measure in METRICS[name].measures)
    )


def metric_columns(metrics: Iterable[str]) -> list[Column]:
    """Return the column expressions that compute ``metrics`` from a summary."""
    return [METRICS[name].column().alias(name) for name in metrics]


def rollup(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Group facts or a finer-grained summary by ``keys`` and compute the named :data:`METRICS`."""
    return summarize(df, keys, get_required_measures(metrics)).select(
        *keys, *metric_columns(metrics)
    )
