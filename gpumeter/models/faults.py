"""Detect GPU fault intervals: stalls, throttling, runaway utilization, memory leaks and unloads.

:mod:`gpumeter.models.anomalies` compares whole hours with other jobs of the same type, which misses
faults that last minutes or stay within the type's wide range. A long job's own history is a much
tighter baseline: here each time slot of a few minutes is compared with the median of the same job
on the same GPU, and adjacent slots that deviate in the same direction are merged into one interval.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from gpumeter.functions.periods import tumbling_window_start
from gpumeter.operators.facts import filter_not_null
from gpumeter.schemas import DEVICE_KEY, UTILIZATION

# The standard deviation of a normal distribution, in median absolute deviations.
_SIGMA_PER_MAD = 1.4826

# A utilization drop to below this percentage is a stall; any other drop is throttling.
_STALL_THRESHOLD = 5.0

_SERIES_KEYS = (*DEVICE_KEY, "job_id", "reading")


def detect_fault_intervals(
    facts: DataFrame,
    slot_duration: timedelta = timedelta(minutes=5),
    threshold: float = 4.0,
    min_delta: float = 10.0,
) -> DataFrame:
    """Find intervals in which a job's utilization or memory on a GPU deviates from its baseline.

    Readings outside 0 to 100% are collector errors rather than GPU faults, so they are dropped, as
    are samples without a job id, device or timestamp. Each slot's most extreme reading is excluded,
    since healthy jobs dip while checkpointing and a single outlier is not a fault. A fault that
    lasts for most of a job becomes its baseline. Samples are aggregated into slots before the
    shuffle, so a window partition holds one row per slot.

    Args:
        facts: The fact table.
        slot_duration: The time resolution of the intervals.
        threshold: Outlier threshold, in robust standard deviations from the median.
        min_delta: Lower bound on that threshold in percentage points, however steady the job is.

    Returns:
        The device, ``job_id``, the ``finding`` (``stall``, ``throttled``, ``runaway``,
        ``memory_leak`` or ``memory_unloaded``), ``spell_start``, ``spell_end``, ``samples``,
        and the ``observed_percent`` and ``expected_percent`` of the GPU's compute or memory.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    delta = col("observed") - col("expected")
    tolerance = greatest(threshold * _SIGMA_PER_MAD * col("deviation"), lit(min_delta))
    mean = col("total") / col("samples")
    extreme = when(mean > col("expected"), col("highest")).otherwise(col("lowest"))
    outliers = (
        _slot_means(facts, slot_duration)
        .withColumn("expected", median(mean).over(series_window))
        .withColumn(
            "deviation", median(F.abs(mean - col("expected"))).over(series_window)
        )
        .withColumn("observed", try_divide(col("total") - extreme, col("samples") - 1))
        .filter(F.abs(delta) > tolerance)
        .withColumn("finding", _fault_label(delta > 0))
    )

    # A single slot that is missing or within tolerance does not end an interval.
    window = Window.partitionBy(*_SERIES_KEYS, delta > 0).orderBy("slot")
    is_start = coalesce(
        col("slot") - lag("slot").over(window) > 2 * slot_duration, lit(True)
    )
    return (
        outliers.withColumn("spell", F.sum(is_start.cast("int")).over(window))
        .groupBy(*_SERIES_KEYS, delta > 0, "spell")
        .agg(
            F.max(struct(F.abs(delta), "finding"))["finding"].alias("finding"),
            F.min("slot").alias("spell_start"),
            (F.max("slot") + slot_duration).alias("spell_end"),
            F.sum("samples").alias("samples"),
            (F.sum(col("observed") * col("samples")) / F.sum("samples")).alias(
                "observed"
            ),
            F.max("expected").alias("expected"),
        )
        .select(
            *_SERIES_KEYS[:-1],
            "finding",
            "spell_start",
            "spell_end",
            "samples",
            *(
                F.round(name, 2).alias(f"{name}_percent")
                for name in ("observed", "expected")
            ),
        )
    )


def _slot_means(facts: DataFrame, slot_duration: timedelta) -> DataFrame:
    keys = [*_SERIES_KEYS[:-1], "slot"]
    return (
        filter_not_null(facts, *DEVICE_KEY, "job_id", "ts")
        .withColumn("slot", tumbling_window_start(col("ts"), slot_duration))
        .withColumn("memory", col("memory_efficiency") * 100)
        .unpivot(keys, [UTILIZATION, "memory"], "reading", "percent")
        .filter(col("percent").between(0, 100))
        .groupBy(*keys, "reading")
        .agg(
            count("*").alias("samples"),
            F.sum("percent").alias("total"),
            F.min("percent").alias("lowest"),
            F.max("percent").alias("highest"),
        )
    )


def _fault_label(is_above_baseline: Column) -> Column:
    memory_label = when(is_above_baseline, "memory_leak").otherwise("memory_unloaded")
    return (
        when(col("reading") == "memory", memory_label)
        .when(is_above_baseline, "runaway")
        .when(col("observed") < _STALL_THRESHOLD, "stall")
        .otherwise("throttled")
    )
