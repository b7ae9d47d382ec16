"""Mergeable summaries of facts.

A *measure* is a count, exact sum, minimum or maximum that can be computed by merging partial
aggregates. A *summary* holds measures by key. Because summaries merge losslessly, the same
definition gives bit-identical results for a direct rollup, multiple rollups over a shared scan,
an incremental refresh and streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from gpumeter.functions.numeric import exact_sum, merge_sums
from gpumeter.functions.periods import hour_start
from gpumeter.functions.workload import WORKLOAD_TYPES
from gpumeter.schemas import DEVICE_KEY, MEMORY, UTILIZATION


class Measure(NamedTuple):
    """An aggregate over facts, paired with the aggregate that merges its partial results."""

    of_facts: Callable[[], Column]
    merge: Callable[[Column], Column]


def _simple_measure(agg_fn: Callable[[Column], Column], column: str) -> Measure:
    return Measure(lambda: agg_fn(col(column)), agg_fn)


def _count_if_measure(condition_fn: Callable[[], Column]) -> Measure:
    return Measure(lambda: count_if(condition_fn()), F.sum)


def _label_count_measure(column: str, label: str) -> Measure:
    return _count_if_measure(lambda: col(column) == label)


def _exact_sum_measure(value_fn: Callable[[], Column]) -> Measure:
    return Measure(lambda: exact_sum(value_fn()), merge_sums)


def _weight_by_minutes(column: str) -> Column:
    return col(column) * (col("duration_seconds") / 60)


# Maps each workload type to its count measure. Four counters allow hash aggregation, whereas
# ``mode`` would need an object buffer per group.
TYPE_COUNTS = {
    label: f"{label.lower().replace(' ', '_')}_samples" for label in WORKLOAD_TYPES
}

MEASURES = {
    "samples": Measure(lambda: count("*"), F.sum),
    "seconds": _simple_measure(F.sum, "duration_seconds"),
    "first_ts": _simple_measure(F.min, "ts"),
    "last_ts": _simple_measure(F.max, "ts"),
    "util_min": _simple_measure(F.min, UTILIZATION),
    "util_max": _simple_measure(F.max, UTILIZATION),
    "memory_max": _simple_measure(F.max, MEMORY),
    "util_sum": _exact_sum_measure(lambda: col(UTILIZATION)),
    "memory_sum": _exact_sum_measure(lambda: col(MEMORY)),
    "ratio_sum": _exact_sum_measure(lambda: col("gpu_efficiency_ratio")),
    "util_minutes": _exact_sum_measure(lambda: _weight_by_minutes(UTILIZATION)),
    "memory_minutes": _exact_sum_measure(lambda: _weight_by_minutes(MEMORY)),
    "high_samples": _label_count_measure("usage_category", "high"),
    # The remaining measures require enriched facts.
    "memory_per_util_sum": _exact_sum_measure(lambda: col("memory_per_utilization")),
    "work_samples": _count_if_measure(lambda: col("is_work_hours")),
    "work_util_sum": _exact_sum_measure(
        lambda: when(col("is_work_hours"), col(UTILIZATION))
    ),
    **{
        name: _label_count_measure("job_type", label)
        for label, name in TYPE_COUNTS.items()
    },
}

# Maps each exact distinct count to its ID columns. Distinct counts are not mergeable, so a summary
# that will be re-aggregated must keep these columns in its grouping keys.
DISTINCT_COUNTS = {
    "jobs": ("job_id",),
    "nodes": ("node_id",),
    "slots": ("gpu_id",),
    "devices": DEVICE_KEY,
}


def build_agg_exprs(df: DataFrame, measures: Iterable[str]) -> list[Column]:
    """Build expressions that merge the ``measures`` already in ``df`` and compute the rest from facts."""
    existing_cols = set(df.columns)

    def build_expr(name: str) -> Column:
        if name in DISTINCT_COUNTS:
            return count_distinct(*DISTINCT_COUNTS[name])
        return (
            MEASURES[name].merge(col(name))
            if name in existing_cols
            else MEASURES[name].of_facts()
        )

    return [build_expr(name).alias(name) for name in dict.fromkeys(measures)]


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate facts or a summary to the coarsest grain that still supports ``measures``.

    The result is grouped by ``keys`` and the ID columns of any distinct counts. It can be joined
    to a dimension, stored, or passed to :func:`summarize` with any subset of its keys.
    """
    id_cols = [column for name in measures for column in DISTINCT_COUNTS.get(name, ())]
    mergeable = [name for name in measures if name not in DISTINCT_COUNTS] or [
        "samples"
    ]
    return df.groupBy(*dict.fromkeys([*keys, *id_cols])).agg(
        *build_agg_exprs(df, mergeable)
    )


def pre_aggregate_hourly(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Apply :func:`pre_aggregate` with ``ts`` truncated to the hour as an additional key."""
    hourly = facts.withColumn("hour", hour_start(col("ts")))
    return pre_aggregate(hourly, ["hour", *keys], measures).withColumnRenamed(
        "hour", "ts"
    )


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute the given measures and distinct counts per key, including null keys.

    With multiple distinct counts, Spark replicates every input row once per count, so facts are
    pre-aggregated first to reduce the number of replicated rows.

    Args:
        df: Facts, or a finer-grained summary with the measures and the ID columns to count.
        keys: Columns to group by.
        measures: Names from :data:`MEASURES` and :data:`DISTINCT_COUNTS`.
    """
    is_summary = not MEASURES.keys().isdisjoint(df.columns)
    if len(DISTINCT_COUNTS.keys() & measures) > 1 and not is_summary:
        df = pre_aggregate(df, keys, measures)
    return df.groupBy(*keys).agg(*build_agg_exprs(df, measures))
