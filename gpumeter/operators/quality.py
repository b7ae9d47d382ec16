"""Data quality checks on loaded samples: duplicates, gaps, invalid readings and ledger mismatches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    minute,
    struct,
    to_date,
    when,
    zeroifnull,
)

from gpumeter.config import Fleet
from gpumeter.functions.numeric import exact_mean, exact_sum, exact_sum_to_double
from gpumeter.functions.periods import (
    MINUTE,
    SECOND,
    hour_start,
    in_units,
    minute_bit,
    whole_units,
)
from gpumeter.operators.facts import (
    MB_PER_GB,
    all_not_null,
    filter_not_null,
    nullify_non_finite_usage,
)
from gpumeter.operators.joins import align_join_key_type, prefilter_by_keys
from gpumeter.operators.keyed import first_per_key_in_blocks
from gpumeter.schemas import DEVICE_KEY, MEMORY
from gpumeter.sources.scratch import materialize

SAMPLE_KEY = (*DEVICE_KEY, "ts")
_DEVICE_HOUR = (*DEVICE_KEY, "hour")


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the first loaded sample per device and timestamp, with the key's row count in ``copies``."""
    keyed_samples = nullify_non_finite_usage(filter_not_null(samples, *SAMPLE_KEY))
    order_cols = ["loaded_at", "file_name", "job_id", "usage_percent", "memory_mb"]
    node_hour = ["node_id", hour_start(col("ts"))]
    deduped = first_per_key_in_blocks(
        keyed_samples, SAMPLE_KEY, node_hour, order_cols, count_as="copies"
    )
    return deduped.select(
        *SAMPLE_KEY, *(name for name in deduped.columns if name not in SAMPLE_KEY)
    )


def device_completeness(samples: DataFrame) -> DataFrame:
    """Compute the fraction of minutes with a sample and the longest reporting gap for each GPU.

    Samples are aggregated to one row per device and hour using a bitmask of observed minutes. This
    gives the counts and the gaps between hours. It also bounds the gaps within each hour, so
    individual samples are sorted only for the hours that could contain a longer gap.
    """
    timestamps = filter_not_null(samples, *SAMPLE_KEY).select(
        *SAMPLE_KEY, hour_start(col("ts")).alias("hour")
    )
    device_hours = materialize(_aggregate_device_hours(timestamps), "device-hours")
    candidates = device_hours.filter("may_hide_longer_gap")
    intra_hour_gaps = _gaps_within_hours(
        prefilter_by_keys(timestamps, candidates, _DEVICE_HOUR, candidates.count())
    )
    device_stats = (
        device_hours.unionByName(intra_hour_gaps, allowMissingColumns=True)
        .groupBy(*DEVICE_KEY)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            (F.max("hour") - F.min("hour")).alias("hours_apart"),
            F.sum("minutes").alias("observed_slots"),
            zeroifnull(F.max("gap")).alias("longest_gap_seconds"),
        )
    )
    minutes_apart = whole_units(col("hours_apart"), MINUTE)
    expected_slots = minutes_apart + minute("last_ts") - minute("first_ts") + 1
    return device_stats.select(
        *DEVICE_KEY,
        "first_ts",
        "last_ts",
        "observed_slots",
        expected_slots.alias("expected_slots"),
        (col("observed_slots") / expected_slots).alias("completeness"),
        "longest_gap_seconds",
    )


def _aggregate_device_hours(timestamps: DataFrame) -> DataFrame:
    """Count observed minutes per device and hour, with the ``gap`` in seconds before its first sample."""
    device_window = Window.partitionBy(*DEVICE_KEY)
    gap_interval = col("first_ts") - lag("last_ts").over(device_window.orderBy("hour"))
    missing_minutes = minute("last_ts") - minute("first_ts") + 1 - col("minutes")
    max_known_gap = zeroifnull(F.max("gap").over(device_window))
    return (
        timestamps.groupBy(*_DEVICE_HOUR)
        .agg(
            bit_count(bit_or(minute_bit(minute("ts")))).alias("minutes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("gap", in_units(gap_interval, SECOND))
        .withColumn("may_hide_longer_gap", (missing_minutes + 2) * 60 > max_known_gap)
    )


def _gaps_within_hours(timestamps: DataFrame) -> DataFrame:
    """Compute the ``gap`` in seconds between consecutive distinct timestamps per device and hour."""
    prev_ts = lag("ts").over(Window.partitionBy(*_DEVICE_HOUR).orderBy("ts"))
    return timestamps.distinct().select(
        *DEVICE_KEY, in_units(col("ts") - prev_ts, SECOND).alias("gap")
    )


def load_quality(
    samples: DataFrame,
    fleet: Fleet = Fleet(),
    late_threshold: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Count files and total, incomplete, out-of-range, late and duplicate samples per load date.

    For each device and timestamp, every sample after the first loaded is a duplicate. A date's
    duplicate count is therefore its samples with non-null keys minus the keys first seen on that
    date, so only keys are shuffled.
    """
    loads = nullify_non_finite_usage(samples).withColumn(
        "load_date", to_date("loaded_at")
    )
    usage_in_range = col("usage_percent").between(0, 100)
    memory_in_range = col("memory_mb").between(0, fleet.memory_total_gb * MB_PER_GB)
    conditions = {
        "samples": lit(True),
        "missing_key": ~all_not_null("job_id", *SAMPLE_KEY),
        "missing_reading": ~all_not_null("usage_percent", "memory_mb"),
        "out_of_range": ~(usage_in_range & memory_in_range),
        "late_samples": col("loaded_at") - col("ts") > late_threshold,
        "keyed": all_not_null(*SAMPLE_KEY),
    }
    daily_counts = loads.groupBy("load_date").agg(
        count_distinct("file_name").alias("files"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    new_key_counts = (
        filter_not_null(loads, *SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("new_keys"))
    )
    return (
        daily_counts.join(new_key_counts, "load_date", "left")
        .withColumn("repeated_samples", col("keyed") - zeroifnull("new_keys"))
        .drop("keyed", "new_keys")
    )


def load_delays(
    samples: DataFrame, thresholds: Sequence[int] = (1, 2, 6, 24, 168)
) -> DataFrame:
    """Compute the ingestion latency distribution, which shows how long to wait before closing a month.

    Args:
        samples: The loaded samples. Rows with a null timestamp are excluded.
        thresholds: Inclusive upper bounds of the latency buckets, in hours.

    Returns:
        One row per non-empty bucket. ``within_hours`` is the lowest threshold its samples meet, or
        null if they meet none. ``cumulative_share`` is the fraction loaded within that threshold.
    """
    delay = col("loaded_at") - col("ts")
    bucket_exprs = (
        when(delay <= timedelta(hours=bound), bound) for bound in sorted(thresholds)
    )
    # The unpartitioned windows contain only one row per bucket.
    running_total = F.sum("samples").over(
        Window.orderBy(asc_nulls_last("within_hours"))
    )
    return (
        filter_not_null(samples, "ts")
        .groupBy(coalesce(*bucket_exprs).alias("within_hours"))
        .agg(count("*").alias("samples"))
        .withColumn(
            "cumulative_share",
            running_total / F.sum("samples").over(Window.partitionBy()),
        )
    )


def partition_volumes(facts: DataFrame) -> DataFrame:
    """Compute row count, file count, total memory and time range per ``event_date`` partition."""
    return facts.groupBy("event_date").agg(
        count("*").alias("samples"),
        count_distinct("file_name").alias("files"),
        exact_sum_to_double(exact_sum(col(MEMORY))).alias("memory_used_gb_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ratio_coverage(samples: DataFrame) -> DataFrame:
    """Report data volume and coverage of the optional ``gpu_efficiency_ratio`` column per node.

    The column is null in rows written before it was added to the schema, so this shows how much
    of a table's history can be used for efficiency reports.
    """
    return (
        filter_not_null(samples, "node_id")
        .groupBy("node_id")
        .agg(
            count("*").alias("samples"),
            count_distinct("job_id").alias("jobs"),
            zeroifnull(F.sum("memory_mb")).alias("memory_mb_sum"),
            count("gpu_efficiency_ratio").alias("samples_with_ratio"),
            exact_mean(col("gpu_efficiency_ratio")).alias("gpu_efficiency_ratio_mean"),
        )
    )


def reconcile_ledger(samples: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each file's stored row count with its latest ledger entry.

    ``finding`` is ``ok``, ``short`` (rows were lost), ``excess`` (rows were loaded twice) or
    ``unlogged`` (the file would be loaded again).
    """
    stored_counts = samples.groupBy("file_name").agg(count("*").alias("stored_rows"))
    latest_entry = F.max(struct("ingested_at", "records_ingested"))
    ledger_counts = ledger.groupBy("file_name").agg(
        count("*").alias("ledger_entries"),
        latest_entry["records_ingested"].alias("logged_rows"),
    )
    row_count_diff = col("stored_rows") - col("logged_rows")
    finding = (
        when(col("ledger_entries") == 0, "unlogged")
        .when(row_count_diff < 0, "short")
        .when(row_count_diff > 0, "excess")
        .otherwise("ok")
    )
    return (
        ledger_counts.join(stored_counts, "file_name", "full")
        .fillna(0, ["ledger_entries", "stored_rows"])
        .withColumn("finding", finding)
    )


def check_dimension_integrity(
    samples: DataFrame, dimension: DataFrame, key: str, dim_name: str
) -> DataFrame:
    """Return one row counting a dimension's null, duplicate, conflicting, unused and orphan keys.

    Orphan keys appear in the samples but not in the dimension. Both sides are aggregated to one
    row per key before the join.
    """
    dim_counts = (
        dimension.groupBy(*dimension.columns)
        .agg(count("*").alias("copies"))
        .groupBy(key)
        .agg(F.sum("copies").alias("rows"), count("*").alias("variants"))
    )
    samples_per_key = (
        filter_not_null(samples, key).groupBy(key).agg(count("*").alias("samples"))
    )
    has_key = isnotnull(key)
    row_count = col("rows")
    sample_count = col("samples")
    return dim_counts.join(
        align_join_key_type(samples_per_key, dim_counts, key), key, "full"
    ).agg(
        lit(dim_name).alias("dimension"),
        zeroifnull(F.sum(row_count)).alias("dim_rows"),
        zeroifnull(F.sum(when(~has_key, row_count))).alias("null_keys"),
        count_if(has_key & (row_count > 0)).alias("distinct_keys"),
        count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        count_if(has_key & (col("variants") > 1)).alias("conflicting_keys"),
        count_if(has_key & sample_count.isNull()).alias("unused_keys"),
        count_if(row_count.isNull()).alias("orphan_keys"),
        zeroifnull(F.sum(when(row_count.isNull(), sample_count))).alias(
            "orphan_samples"
        ),
    )
