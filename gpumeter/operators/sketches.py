"""Approximate distinct counts of jobs and devices from small, mergeable daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    next_day,
    to_date,
    when,
    xxhash64,
)

from gpumeter.operators.facts import all_not_null, filter_not_null
from gpumeter.schemas import DEVICE_KEY

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error under 1%.
SKETCH_BITS = 14


def build_daily_sketches(samples: DataFrame) -> DataFrame:
    """Compute the exact sample count and HyperLogLog sketches of jobs and devices per ``usage_date``."""
    device_hash = when(all_not_null(*DEVICE_KEY), xxhash64(*DEVICE_KEY))
    return (
        filter_not_null(samples, "ts")
        .groupBy(to_date("ts").alias("usage_date"))
        .agg(
            count("*").alias("samples"),
            hll_sketch_agg("job_id", SKETCH_BITS).alias("jobs"),
            hll_sketch_agg(device_hash, SKETCH_BITS).alias("devices"),
        )
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Count samples and estimate distinct jobs and devices per day, week and month.

    The input may have several rows per day, one for each load that included samples from that day.
    """
    period_ends = {
        "daily": col("usage_date"),
        "weekly": next_day(date_sub("usage_date", 1), "Sunday"),
        "monthly": last_day("usage_date"),
    }
    return (
        sketches.withColumns(period_ends)
        .unpivot(
            ["samples", "jobs", "devices"], list(period_ends), "grain", "period_end"
        )
        .groupBy("grain", "period_end")
        .agg(
            F.sum("samples").alias("samples"),
            hll_sketch_estimate(hll_union_agg("jobs")).alias("jobs_approx"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("devices_approx"),
        )
    )
