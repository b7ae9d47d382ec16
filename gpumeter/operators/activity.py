"""Activity over time: job runs, GPU idle streaks and peak concurrency.

None of these operators sorts raw samples. Samples are first aggregated to one row per key and time
bucket, so the size of a window partition is bounded by the time range, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    getbit,
    lit,
    min_by,
    sequence,
    shiftleft,
    struct,
    to_date,
    when,
)

from gpumeter.config import WorkloadRules
from gpumeter.functions.ids import is_real_job
from gpumeter.functions.periods import (
    MINUTE,
    tumbling_window_start,
    hour_start,
    minute_bit,
)
from gpumeter.operators.dimensions import with_cluster
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.metrics import metric_columns
from gpumeter.operators.summaries import summarize
from gpumeter.schemas import DEVICE_KEY, UTILIZATION

# A gap longer than this between a job's samples starts a new run.
RUN_GAP = timedelta(minutes=10)

_RUN_MEASURES = ("first_ts", "last_ts", "seconds", "util_sum")


def job_runs(facts: DataFrame, max_gap: timedelta = RUN_GAP) -> DataFrame:
    """Split each job into runs, so that pauses and reused ids do not inflate its duration."""
    return report_runs(summarize_runs(facts, max_gap))


def summarize_runs(facts: DataFrame, max_gap: timedelta = RUN_GAP) -> DataFrame:
    """Build a mergeable summary of each real job's runs.

    No gap within a tumbling window of length ``max_gap`` can end a run, so samples are
    pre-aggregated into such windows before sessionization.
    """
    if max_gap <= timedelta(0):
        raise ValueError("max_gap must be positive")
    windowed = (
        filter_not_null(facts, "ts")
        .filter(is_real_job(col("job_id")))
        .withColumn("stretch", tumbling_window_start(col("ts"), max_gap))
    )
    return merge_runs(
        summarize(windowed, ["job_id", "stretch"], _RUN_MEASURES), max_gap
    )


def merge_runs(partial_runs: DataFrame, max_gap: timedelta = RUN_GAP) -> DataFrame:
    """Merge each job's partial run summaries that overlap or are at most ``max_gap`` apart."""
    sessionized = _sessionize(partial_runs, ["job_id"], max_gap)
    return summarize(sessionized, ["job_id", "chain"], _RUN_MEASURES).drop("chain")


def report_runs(runs: DataFrame) -> DataFrame:
    """Return the start, end, GPU hours and mean utilization of each summarized run."""
    return runs.select(
        "job_id",
        col("first_ts").alias("run_start"),
        col("last_ts").alias("run_end"),
        *metric_columns(["gpu_hours", "avg_utilization"]),
    )


def idle_streaks(
    facts: DataFrame, min_minutes: int = 15, rules: WorkloadRules = WorkloadRules()
) -> DataFrame:
    """Find each GPU's streaks of idle minutes, and how many of them were allocated to a job.

    A minute is idle if it has a reading and all of its readings are idle. Any other minute ends
    the streak, including one without samples.
    """
    is_busy = col(UTILIZATION) >= rules.processing_from
    not_busy_mask = bitwise_not(_minute_mask_where(is_busy))
    masks = (
        _with_minute_bit(facts)
        .groupBy(*DEVICE_KEY, "hour")
        .agg(
            _minute_mask_where(~is_busy).bitwiseAND(not_busy_mask).alias("idle"),
            _minute_mask_where(is_real_job(col("job_id"))).alias("held"),
        )
    )
    return (
        _sessionize(_extract_idle_intervals(masks), DEVICE_KEY, timedelta(0))
        .groupBy(*DEVICE_KEY, "chain")
        .agg(
            F.min("first_ts").alias("streak_start"),
            F.max("last_ts").alias("streak_end"),
            F.sum("idle_minutes").alias("idle_minutes"),
            F.sum("held_minutes").alias("held_minutes"),
        )
        .filter(col("idle_minutes") >= min_minutes)
        .drop("chain")
    )


def _extract_idle_intervals(masks: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive idle minutes within an hour."""
    idle_mask, minute = col("idle"), col("minute")
    # An interval starts at an idle minute not preceded by another. Adding 1 at that bit carries
    # through the interval and clears exactly its bits.
    start_mask = idle_mask.bitwiseAND(bitwise_not(shiftleft(idle_mask, 1)))
    interval_mask = idle_mask.bitwiseAND(bitwise_not(idle_mask + minute_bit(minute)))
    length = bit_count(interval_mask)
    return _explode_minutes(masks.filter(idle_mask != 0), start_mask).select(
        *DEVICE_KEY,
        length.alias("idle_minutes"),
        bit_count(interval_mask.bitwiseAND(col("held"))).alias("held_minutes"),
        (col("hour") + minute * MINUTE).alias("first_ts"),
        (col("hour") + (minute + length) * MINUTE).alias("last_ts"),
    )


def peak_concurrency(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each cluster's daily peak of busy GPUs and running jobs, at minute granularity.

    A distinct count per minute would shuffle nearly every sample twice. Instead, each GPU and
    each job gets one minute bitmask per hour, and the counts are plain sums over set bits.
    """
    masks = (
        _with_minute_bit(facts.filter(is_real_job(col("job_id"))))
        .groupBy(*DEVICE_KEY, "job_id", "hour")
        .agg(bit_or("bit").alias("busy"))
    )
    keys = ["cluster_name", "hour"]
    gpu_and_job_masks = (
        with_cluster(masks, nodes)
        .groupingSets(
            [[*keys, *DEVICE_KEY], [*keys, "job_id"]], *keys, *DEVICE_KEY, "job_id"
        )
        .agg(bit_or("busy").alias("busy"))
    )
    minute_counts = (
        _explode_minutes(gpu_and_job_masks, col("busy"))
        .groupBy(*keys, "minute")
        .agg(count("gpu_id").alias("gpus"), count("job_id").alias("jobs"))
        .withColumn("start", col("hour") + col("minute") * MINUTE)
    )
    return minute_counts.groupBy(
        "cluster_name", to_date("hour").alias("usage_date")
    ).agg(
        F.max("gpus").alias("peak_gpus"),
        min_by("start", struct(-col("gpus"), "start")).alias("peak_minute"),
        F.max("jobs").alias("peak_jobs"),
    )


def _with_minute_bit(facts: DataFrame) -> DataFrame:
    """Add the ``hour`` and minute ``bit`` columns, dropping rows without a device or timestamp."""
    valid = filter_not_null(facts, *DEVICE_KEY, "ts")
    return valid.withColumns(
        {"hour": hour_start(col("ts")), "bit": minute_bit(F.minute("ts"))}
    )


def _minute_mask_where(condition: Column) -> Column:
    """Aggregate an hour's rows into a bitmask of the minutes where any row meets ``condition``."""
    return bit_or(when(condition, col("bit")).otherwise(0))


def _explode_minutes(hourly: DataFrame, mask: Column) -> DataFrame:
    """Explode an hourly bitmask into one row per set bit, with its ``minute``."""
    minutes = hourly.withColumn("minute", explode(sequence(lit(0), lit(59))))
    return minutes.filter(getbit(mask, "minute") == 1)


def _sessionize(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Assign one ``chain`` id to intervals (``first_ts`` to ``last_ts``) within ``max_gap``."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    max_prev_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", when(col("first_ts") - max_prev_end <= max_gap, 0).otherwise(1)
        )
        .withColumn("chain", F.sum("opens").over(window))
        .drop("opens")
    )
