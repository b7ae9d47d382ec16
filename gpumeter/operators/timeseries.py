"""Usage time series. Gaps are filled, so an outage appears as empty periods, not missing rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    sequence,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from gpumeter.functions.numeric import mean_of, merge_sums
from gpumeter.functions.periods import GRAINS, Grain, get_grain, hours
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.metrics import get_required_measures, metric_columns
from gpumeter.operators.rollups import HOURS_METRICS, READING_METRICS
from gpumeter.operators.summaries import pre_aggregate_hourly, summarize

PERIOD_METRICS = (
    *READING_METRICS,
    "job_id_nunique",
    "node_id_nunique",
    "gpu_id_nunique",
    *HOURS_METRICS,
)
ENRICHED_PERIOD_METRICS = (*PERIOD_METRICS, "is_work_hours_mean")

# Gaps are filled in chunks of this many periods, since a bad clock can create a gap of centuries.
_GAP_CHUNK_SIZE = 10_000


def fill_gaps(series: DataFrame, step: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for every missing ``period`` between each key's first and last period.

    Each row generates the missing periods that follow it, avoiding a second scan for the bounds.
    The window contains one row per period, so it scales with the time range, not the fleet size.

    Args:
        series: One row per key and ``period``, where ``period`` is the start of the period.
        step: The interval from one period to the next.
        keys: Columns that identify each series.
    """
    period = col("period")
    chunk_start = col("piece")
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    chunk_end = least(chunk_start + step * (_GAP_CHUNK_SIZE - 1), "gap_end")
    is_original_row = col("filled") == period
    value_cols = [name for name in series.columns if name not in (*keys, "period")]
    return (
        series.withColumn("gap_end", coalesce(next_period - step, period))
        .withColumn(
            "piece", explode(sequence(period, "gap_end", step * _GAP_CHUNK_SIZE))
        )
        .withColumn("filled", explode(sequence(chunk_start, chunk_end, step)))
        .select(
            *keys,
            col("filled").alias("period"),
            *(when(is_original_row, col(name)).alias(name) for name in value_cols),
        )
    )


def report_periods(
    summary: DataFrame, interval: str, metrics: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, ``time_period`` label and metrics from a summary grouped by ``period``."""
    label = get_grain(interval).label(col("period")).alias("time_period")
    return summary.select(*keys, label, *metric_columns(metrics))


def usage_by_period(
    facts: DataFrame,
    interval: str = "hourly",
    metrics: Sequence[str] = PERIOD_METRICS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate usage for every period from the first sample to the last.

    Args:
        facts: Facts or an hourly summary. Rows with a null timestamp or key are excluded.
        interval: ``hourly``, ``daily``, ``weekly`` or ``monthly``.
        metrics: The columns to report.
        keys: Columns that identify each series, such as ``node_id``.
    """
    grain = get_grain(interval)
    periods = filter_not_null(facts, "ts", *keys).withColumn(
        "period", grain.start(col("ts"))
    )
    summary = summarize(periods, [*keys, "period"], get_required_measures(metrics))
    return report_periods(
        fill_gaps(summary, grain.step(), keys), interval, metrics, keys
    )


def usage_by_all_periods(
    facts: DataFrame, metrics: Sequence[str] = PERIOD_METRICS
) -> DataFrame:
    """Compute :func:`usage_by_period` for every interval in one scan, labeled by ``grain``."""
    measures = get_required_measures(metrics)
    hourly = pre_aggregate_hourly(filter_not_null(facts, "ts"), [], measures)
    period_starts = hourly
    for name, grain in GRAINS.items():
        period_starts = period_starts.withColumn(name, grain.start(col("ts")))
    periods = period_starts.unpivot(hourly.columns, list(GRAINS), "grain", "period")
    summary = summarize(periods, ["grain", "period"], measures)
    gap_filled = fill_gaps(summary, _value_for_grain(Grain.step), ["grain"])
    label = _value_for_grain(lambda grain: grain.label(col("period")))
    return gap_filled.select(
        "grain", label.alias("time_period"), *metric_columns(metrics)
    )


def _value_for_grain(value_fn: Callable[[Grain], Column]) -> Column:
    """Build an expression that selects the result of ``value_fn`` for each row's ``grain``."""
    grain_col = col("grain")
    return coalesce(
        *(when(grain_col == name, value_fn(grain)) for name, grain in GRAINS.items())
    )


def hourly_usage_with_work_flag(enriched_facts: DataFrame) -> DataFrame:
    """Compute hourly utilization, memory and job counts, flagging hours with mostly work-hours samples."""
    metrics = ["gpu_utilization_percent_mean", "memory_used_gb_mean", "job_id_nunique"]
    hourly = usage_by_period(enriched_facts, "hourly", [*metrics, "is_work_hours_mean"])
    is_work_bucket = zeroifnull("is_work_hours_mean") > 0.5
    return hourly.select(
        "time_period", *metrics, is_work_bucket.alias("is_work_bucket")
    )


def rolling_node_usage(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compute each node's GPU hours and mean utilization per day and over the trailing ``days`` days.

    The rolling metrics merge daily sums, so all samples are weighted equally and the window
    contains one row per day regardless of the node's sample volume.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    keys = ["node_id", "usage_date"]
    dated_facts = filter_not_null(facts, "node_id", "ts").withColumn(
        "usage_date", to_date("ts")
    )
    node_window = Window.partitionBy("node_id").orderBy(unix_date("usage_date"))
    trailing_window = node_window.rangeBetween(1 - days, 0)
    daily = summarize(dated_facts, keys, ["seconds", "util_sum"]).withColumns(
        {
            "trailing_seconds": F.sum("seconds").over(trailing_window),
            "trailing_util": merge_sums(col("util_sum"), trailing_window),
        }
    )
    return daily.select(
        *keys,
        *metric_columns(["gpu_hours", "avg_utilization"]),
        hours(col("trailing_seconds")).alias(f"gpu_hours_{days}d"),
        mean_of(col("trailing_util")).alias(f"avg_utilization_{days}d"),
    )
